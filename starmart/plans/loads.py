"""Warehouse load jobs: full, incremental and per-dimension sync.

A load fixes ``now``, the batch id and every entity's window end before it
stages anything, then runs: stage -> validate customers -> quality gate ->
merge dimensions -> calendar -> append fact lines -> write watermarks. Each
step writes a table and reads it back, which cuts lineage at every step and
means a lost executor recomputes at most one step. Only counts, the gate's
one-row verdict and watermark marks ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import business_key
from starmart.operators.calendar import build_calendar
from starmart.operators.changes import high_water_marks, version_window
from starmart.operators.dimensions import (
    initial_dimension,
    insert_customers,
    lookup_split,
    scd1_merge,
    scd2_merge,
    seed_summary,
)
from starmart.operators.facts import FACT_COLUMNS, new_fact_lines, order_corrections, resolve_fact_lines, unloaded_orders
from starmart.operators.quality import (
    GATE_MESSAGES,
    GATE_STEP,
    ROW_RULES_STEP,
    KNOWN_COUNTRIES,
    QualityGateFailed,
    gate_findings,
    gate_verdict,
    rejected_rows,
    validate_rows,
)
from starmart.operators.staging import (
    reconcile_extract,
    shared_customer_ids,
    stage_customers,
    stage_employees,
    stage_orders,
    stage_products,
    stage_replace_by_key,
    stage_shippers,
    staged_sources,
)
from starmart.plans.warehouse import ENTITIES, RunLog, Warehouse

# Root source table of each load entity; its row_version drives the window.
ROOT_TABLE = {
    "customers": "customers",
    "employees": "employees",
    "products": "products",
    "shippers": "shippers",
    "orders": "order_headers",
}
DIM_OF_ENTITY = {"customers": "customer", "employees": "employee", "products": "product", "shippers": "shipper"}


@dataclass
class LoadResult:
    batch_id: int
    fact_rows: int = 0
    gate: dict = field(default_factory=dict)
    processed: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)


def load_time(now: datetime | None = None) -> datetime:
    """The batch's single ``now``: given, or the wall clock to the second."""
    return (now or datetime.now()).replace(microsecond=0)


def _stage_entity(entity: str, src: Mapping[str, DataFrame], root: DataFrame) -> DataFrame:
    """Stage the rows ``root`` of the entity's root table; what they refer to comes from all of ``src``."""
    if entity == "customers":
        return stage_customers(root, src["customer_customer_demo"], src["customer_demographics"])
    if entity == "employees":
        return stage_employees(root, src["employee_territories"], src["territories"], src["employees"])
    if entity == "products":
        return stage_products(root, src["categories"], src["suppliers"])
    if entity == "shippers":
        return stage_shippers(root)
    return stage_orders(root, src["order_details"])


def _orders_to_stage(src: Mapping[str, DataFrame], wh: Warehouse, start: int, end: int) -> DataFrame:
    """Ids of the orders whose header changed in the window, or that have a line not yet in the fact.

    A line counts whatever its version is, so one that was saved before the last load but arrived after it is not lost.
    """
    changed = version_window(src["order_headers"], start, end).select("order_id")
    return changed.unionByName(unloaded_orders(src["order_headers"], src["order_details"], wh.loaded_lines()))


def log_rejected_customers(log: RunLog, validated: DataFrame, extracted: int | None = None) -> int:
    """Log one error per customer that the row rules reject, and return how many there are."""
    with log.step(ROW_RULES_STEP, "staging/customers") as st:
        st.rows_rejected = log.log_error_frame(ROW_RULES_STEP, st.execution_id, rejected_rows(validated))
        st.rows_extracted = extracted
        st.status = "WARNING" if st.rows_rejected else "SUCCESS"
    return st.rows_rejected


def log_quality_gate(
    log: RunLog, staged: Mapping[str, DataFrame], dims: Mapping[str, DataFrame], now: datetime, fail_on_error: bool = False
) -> dict:
    """Run the batch quality gate, log one error per fired check, and return the verdict with its findings.

    With ``fail_on_error``, fired error checks raise ``QualityGateFailed``.
    """
    with log.step(GATE_STEP, "staging") as st:
        findings = gate_findings(staged, dims, now)
        verdict = gate_verdict(findings)
        fired = [(message, None, None, name) for name, message in GATE_MESSAGES.items() if findings[name] > 0]
        log.log_errors(GATE_STEP, st.execution_id, fired)
        st.rows_rejected = verdict["error_count"]
        st.status = "WARNING" if fired else "SUCCESS"
        st.notes = f"{verdict['validation_result']}: {verdict['error_count']} errors, {verdict['warning_count']} warnings"
        if fail_on_error and verdict["error_count"] > 0:
            raise QualityGateFailed(f"{GATE_STEP}: Validation errors found. ETL halted.")
    return {**verdict, "findings": findings}


def validate_customers(src: Mapping[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Stage all customers, apply the row rules, log the rejected ones, and return all with their verdicts."""
    batch_id = wh.next_batch_id()
    log = RunLog(wh, batch_id)
    customers = stage_customers(src["customers"], src["customer_customer_demo"], src["customer_demographics"])
    total = wh.write_snapshot("staging/customers", validate_rows(customers), batch_id)
    validated = wh.read_snapshot("staging/customers", batch_id)
    log_rejected_customers(log, validated, total)
    log.flush()
    return validated


def check_staging(src: Mapping[str, DataFrame], wh: Warehouse, now: datetime | None = None, fail_on_error: bool = False) -> dict:
    """Stage all tables once and run the quality gate over them, without loading anything."""
    batch_id = wh.next_batch_id()
    log = RunLog(wh, batch_id)
    frames = {name: df for name, df in staged_sources(src).items() if name != "shipper"}

    def store(name: str) -> DataFrame:
        wh.write_snapshot(f"staging/{name}s", frames[name], batch_id)
        return wh.read_snapshot(f"staging/{name}s", batch_id)

    staged = dict(zip(frames, _concurrently(store, list(frames))))
    dims = {d: wh.dimension(d) for d in DIM_OF_ENTITY.values()}
    verdict = log_quality_gate(log, staged, dims, load_time(now), fail_on_error)
    log.flush()
    return verdict


def run_batch(
    src: Mapping[str, DataFrame],
    wh: Warehouse,
    starts: Mapping[str, int],
    now: datetime | None = None,
    batch_id: int | None = None,
    fail_on_error: bool = False,
    allowed_countries: Sequence[str] = KNOWN_COUNTRIES,
    micro_batch_id: int | None = None,
    run_gate: bool = True,
    changed_keys: Mapping[str, DataFrame] | None = None,
    entities: Sequence[str] = ENTITIES,
    changed_orders: Mapping[str, DataFrame] | None = None,
) -> LoadResult:
    """Load one batch for those of ``entities`` whose window ``start < version <= end`` is not empty.

    ``starts`` gives each entity's stored watermark; ends are the tables'
    current maxima, fixed before staging. Orders with a line that is not yet in
    the fact are loaded too. With ``changed_keys``, one frame of key values per entity, exactly those
    rows are staged whatever their version, so rows that arrive late count. Then ``changed_orders`` can name smaller
    header and line tables that hold all rows of the changed orders.
    """
    spark = wh.spark
    order_tables = changed_orders or src
    now = load_time(now)
    batch_id = int(batch_id if batch_id is not None else wh.next_batch_id())
    log = RunLog(wh, batch_id)
    result = LoadResult(batch_id)

    with log.step("capture_window_ends", "watermarks") as st:
        ends = high_water_marks({e: (order_tables if e == "orders" else src)[ROOT_TABLE[e]] for e in entities})
        st.notes = ", ".join(f"{e}: {starts.get(e, 0)} -> {ends[e]}" for e in entities)
    todo = [e for e in entities if ends[e] > int(starts.get(e, 0))]
    if changed_keys is not None:
        todo = [e for e in ENTITIES if e in changed_keys]
    # Written and read back, so that the planner knows its size: a small change
    # is then sent to the lines, not the lines to it.
    order_ids = None
    if changed_keys is not None:
        order_ids = changed_keys.get("orders")
    elif "orders" in entities and int(starts.get("orders", 0)) > 0:
        order_ids = _orders_to_stage(src, wh, int(starts["orders"]), ends["orders"])
    if order_ids is not None:
        found = wh.write_snapshot("staging/changed_orders", order_ids.distinct(), batch_id)
        order_ids = wh.read_snapshot("staging/changed_orders", batch_id)
        if found and "orders" not in todo:
            todo.append("orders")
    result.processed = todo
    result.marks = {e: max(ends[e], int(starts.get(e, 0))) for e in todo}
    if not todo:
        with log.step("skip_unchanged", None) as st:
            st.status = "SKIPPED"
        log.flush()
        return result

    # 1. Stage the windows; each staged table is written and read back. The
    # entities are independent, so their jobs are submitted concurrently.
    def stage(e: str) -> DataFrame:
        with log.step(f"stage_{e}", f"staging/{e}") as st:
            if e == "orders" and order_ids is not None:
                tables = [order_tables[t] for t in ("order_headers", "order_details")]
                df = stage_orders(*[t.join(order_ids, "order_id", "left_semi") for t in tables])
            elif changed_keys is None:
                df = _stage_entity(e, src, version_window(src[ROOT_TABLE[e]], int(starts.get(e, 0)), ends[e]))
            else:
                keys = changed_keys[e].distinct()
                touched = src[ROOT_TABLE[e]].join(keys, keys.columns, "left_semi")
                df = _stage_entity(e, src, version_window(touched, 0, ends[e]))
            if e == "customers":
                df = validate_rows(df, allowed_countries=allowed_countries)
            df = df.withColumns({"batch_id": F.lit(batch_id).cast("long"), "loaded_at": F.lit(now).cast("timestamp_ntz")})
            st.rows_extracted = wh.write_snapshot(f"staging/{e}", df, batch_id)
            if e == "customers":
                window = st.rows_extracted
                if changed_keys is None:
                    window = version_window(src["customers"], int(starts.get(e, 0)), ends[e]).count()
                rec = reconcile_extract(window, st.rows_extracted, int(starts.get(e, 0)), ends[e])
                st.notes = ", ".join(f"{k} {v}" for k, v in rec.items())
            return wh.read_snapshot(f"staging/{e}", batch_id)

    staged: dict[str, DataFrame] = dict(zip(todo, _concurrently(stage, todo)))
    staged_rows = {r["procedure_name"][len("stage_"):]: r["rows"] for r in log.steps
                   if r["procedure_name"].startswith("stage_")}

    # 2. Row rules on customers: one error record per rejected row.
    rejected = 0
    if "customers" in staged:
        rejected = log_rejected_customers(log, staged["customers"], staged_rows.get("customers"))

    dims = {d: wh.dimension(d) for d in ("customer", "employee", "product", "shipper")}

    # 3. Batch quality gate over what was staged, against the dimensions before the merge.
    if run_gate:
        to_check = {
            "customer": staged.get("customers", _empty_like(wh, "customers")),
            "employee": staged.get("employees", _empty_like(wh, "employees")),
            "product": staged.get("products", _empty_like(wh, "products")),
            "order": staged.get("orders", _empty_like(wh, "orders")),
        }
        result.gate = log_quality_gate(log, to_check, dims, now, fail_on_error)

    # 4. Dimension merges: type 2 for customers, type 1 for the others; the
    # four dimensions are independent and merge concurrently.
    def merge(e: str) -> DataFrame:
        d = DIM_OF_ENTITY[e]
        with log.step(f"merge_dim_{d}", f"dim_{d}") as st:
            if e == "customers":
                res = scd2_merge(dims[d], staged[e].filter(F.col("is_valid")), d, now)
                st.rows_inserted = res.counts["inserted"]
                st.rows_updated = res.counts["expired"]
                st.rows_rejected = rejected
                st.notes = f"new {res.counts['new']}, expired {res.counts['expired']}"
            else:
                res = scd1_merge(dims[d], staged[e], d, now)
                st.rows_inserted = res.counts["inserted"]
                st.rows_updated = res.counts["updated"]
            wh.write_snapshot(f"dim_{d}", res.dimension, batch_id)
            return wh.read_snapshot(f"dim_{d}", batch_id)

    to_merge = [e for e in ("customers", "employees", "products", "shippers") if e in staged]
    for e, merged in zip(to_merge, _concurrently(merge, to_merge)):
        dims[DIM_OF_ENTITY[e]] = merged

    # 5. Calendar and 6. fact lines.
    fact_before = wh.fact() if wh.committed_batches() else None
    # An id that several customers share belongs to none of them, also when they arrived in different loads.
    shared = shared_customer_ids(src["customers"])
    dims["customer"] = dims["customer"].join(shared, "customer_id", "left_anti")
    if "orders" in staged:
        with log.step("build_calendar", "dim_date") as st:
            existing = wh.calendar() if wh.snapshot_batch("dim_date") is not None else None
            headers = order_tables["order_headers"]
            if existing is not None and order_ids is not None:
                headers = headers.join(order_ids, "order_id", "left_semi")
            cal = build_calendar(spark, headers, existing)
            st.rows_inserted = wh.write_snapshot("dim_date", cal, batch_id)
        with log.step("load_fact_orders", "fact_orders") as st:
            candidates = resolve_fact_lines(
                staged["orders"], dims["customer"], dims["product"], dims["employee"], dims["shipper"], batch_id, now
            )
            st.rows_extracted = staged_rows.get("orders")
            st.rows_inserted = wh.append_fact(new_fact_lines(candidates, wh.loaded_lines()), batch_id)
            result.fact_rows = st.rows_inserted

    if fact_before is not None and any(e in staged for e in ("orders", "customers", "employees", "shippers")):
        with log.step("correct_fact_orders", "fact_corrections") as st:
            fixes = order_corrections(
                fact_before, staged.get("orders"), src["order_headers"], dims["customer"], dims["employee"], dims["shipper"],
                shared,
            )
            st.rows_updated = wh.write_corrections(fixes, batch_id)

    # 7. Commit: watermarks last.
    log.flush()
    with log.step("advance_watermarks", "watermarks") as st:
        wh.write_watermarks(result.marks, batch_id, now, micro_batch_id)
        st.rows_inserted = len(result.marks)
    log.flush()
    return result


def _concurrently(fn, items: list) -> list:
    """Run ``fn`` over ``items`` on driver threads, so independent Spark jobs overlap.

    Results come back in input order; the first error is re-raised after all
    calls finished.
    """
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [pool.submit(fn, x) for x in items]
        wait(futures)
    return [f.result() for f in futures]


def _empty_like(wh: Warehouse, entity: str) -> DataFrame:
    schema = {
        "customers": "customer_id string, company_name string",
        "employees": "employee_id long, first_name string, last_name string",
        "products": "category_name string, supplier_name string",
        "orders": "customer_id string, product_id long, employee_id long, unit_price decimal(19,4), "
        "quantity short, discount decimal(5,4), order_date timestamp_ntz, required_date timestamp_ntz",
    }[entity]
    return wh.spark.createDataFrame([], schema)


def full_load(
    src: Mapping[str, DataFrame],
    wh: Warehouse,
    now: datetime | None = None,
    batch_id: int | None = None,
    fail_on_error: bool = False,
    allowed_countries: Sequence[str] = KNOWN_COUNTRIES,
) -> LoadResult:
    """Stage every entity from version 0, gate, merge, append facts, then set watermarks.

    Does not empty the warehouse: dimensions merge and only new fact lines are
    appended, so a rerun on unchanged tables appends nothing.
    """
    return run_batch(src, wh, {e: 0 for e in ENTITIES}, now, batch_id, fail_on_error, allowed_countries)


def incremental_load(
    src: Mapping[str, DataFrame],
    wh: Warehouse,
    now: datetime | None = None,
    batch_id: int | None = None,
    allowed_countries: Sequence[str] = KNOWN_COUNTRIES,
    micro_batch_id: int | None = None,
    changed_keys: Mapping[str, DataFrame] | None = None,
    changed_orders: Mapping[str, DataFrame] | None = None,
) -> LoadResult:
    """Load only rows changed since the stored watermarks (0 when absent).

    An entity whose maximum version did not move is skipped. An order whose
    header changed, or that has a line not yet in the fact, restages all its
    current lines; only lines not yet in the fact are appended, so a change to
    an already loaded line is not seen.
    """
    marks = wh.watermarks()
    starts = {e: int(marks.get(e, {}).get("last_row_version", 0)) for e in ENTITIES}
    return run_batch(
        src, wh, starts, now, batch_id, False, allowed_countries, micro_batch_id,
        changed_keys=changed_keys, changed_orders=changed_orders,
    )


def reload_changed_orders(
    src: Mapping[str, DataFrame], wh: Warehouse, start: int, end: int | None = None, now: datetime | None = None
) -> LoadResult:
    """Load every order anew whose header changed in ``start < version <= end``, as it is now.

    Incremental loads only add lines; this job also takes over later shipped dates, changed lines and removed ones. An
    order without lines disappears from the fact. Readers see either all of the old lines or all of the new ones.
    """
    now, batch_id = load_time(now), wh.next_batch_id()
    log = RunLog(wh, batch_id)
    result = LoadResult(batch_id, processed=["orders"])
    with log.step("replace_staged_orders", "staging/orders") as st:
        ids = version_window(src["order_headers"], start, end).select("order_id").distinct()
        wh.write_snapshot("staging/changed_orders", ids, batch_id)
        ids = wh.read_snapshot("staging/changed_orders", batch_id)
        touched = [src[t].join(ids, "order_id", "left_semi") for t in ("order_headers", "order_details")]
        stamps = {"batch_id": F.lit(batch_id).cast("long"), "loaded_at": F.lit(now).cast("timestamp_ntz")}
        anew = stage_orders(*touched).withColumns(stamps)
        earlier = wh.snapshot_batch("dim_date")
        before = anew.limit(0) if earlier is None else wh.read_snapshot("staging/orders", earlier)
        wh.write_snapshot("staging/orders", stage_replace_by_key(before, anew, ids, "order_id"), batch_id)
        staged = wh.read_snapshot("staging/orders", batch_id).filter(F.col("batch_id") == batch_id)
    with log.step("build_calendar", "dim_date") as st:
        calendar = build_calendar(wh.spark, touched[0], None if earlier is None else wh.calendar())
        st.rows_inserted = wh.write_snapshot("dim_date", calendar, batch_id)
    with log.step("replace_fact_orders", "fact_orders") as st:
        dims = {d: wh.dimension(d) for d in DIM_OF_ENTITY.values()}
        customers = dims["customer"].join(shared_customer_ids(src["customers"]), "customer_id", "left_anti")
        lines = resolve_fact_lines(staged, customers, dims["product"], dims["employee"], dims["shipper"], batch_id, now)
        deleted = wh.fact().join(ids, "order_id", "left_semi").count()
        result.fact_rows = st.rows_inserted = wh.append_fact(lines, batch_id, replaced=ids)
        wh.write_corrections(ids.withColumn("replaced", F.lit(True)), batch_id)
        st.notes = f"deleted {deleted}, inserted {result.fact_rows}"
    log.flush()
    with log.step("advance_watermarks", "watermarks") as st:
        # The next incremental load goes on where the last one ended.
        result.marks = {"orders": wh.watermarks().get("orders", {}).get("last_row_version", 0)}
        wh.write_watermarks(result.marks, batch_id, now)
        st.rows_inserted = 1
    log.flush()
    return result


def route_customer_changes(changes: DataFrame, wh: Warehouse, now: datetime | None = None) -> DataFrame:
    """Send changes of known customers to staging and new customers straight into the dimension, in one pass.

    Returns the changes with their ``target``, ``staging`` or ``dimension``. Ids match after trimming and upper-casing.
    Of several changes that share a new id, the one with the highest version is inserted (then the smallest id as
    stored). Nothing is validated, and running the job again inserts nothing.
    """
    now, batch_id = load_time(now), wh.next_batch_id()
    log = RunLog(wh, batch_id)
    dim = wh.dimension("customer")
    with log.step("route_customers", "staging/routed_customers") as st:
        keyed = changes.withColumn("_id", F.coalesce(business_key("customer_id"), F.lit("")))
        known, new = lookup_split(keyed, dim.select(F.col("customer_id").alias("_id")), "_id")
        newest = Window.partitionBy("_id").orderBy(F.desc("row_version"), "customer_id")
        first = F.row_number().over(newest) == 1
        targets = new.withColumn("target", F.when(first, F.lit("dimension")).otherwise(F.lit("staging")))
        routed = known.withColumn("target", F.lit("staging")).unionByName(targets)
        st.rows_extracted = wh.write_snapshot("staging/routed_customers", routed, batch_id)
        routed = wh.read_snapshot("staging/routed_customers", batch_id)
    with log.step("stage_known_customers", "staging/customers") as st:
        staged = routed.filter("target = 'staging'").drop("_id", "target")
        st.rows_inserted = wh.write_snapshot("staging/customers", staged, batch_id)
    with log.step("insert_new_customers", "dim_customer") as st:
        added = routed.filter("target = 'dimension'").withColumn("customer_id", F.col("_id"))
        merged, st.rows_inserted = insert_customers(dim, added, now)
        wh.write_snapshot("dim_customer", merged, batch_id)
    log.flush()
    with log.step("advance_watermarks", "watermarks") as st:
        stored = wh.watermarks().get("customers", {}).get("last_row_version", 0)
        wh.write_watermarks({"customers": max(stored, high_water_marks({"changes": changes})["changes"])}, batch_id, now)
        st.rows_inserted = 1
    log.flush()
    return routed.drop("_id")


def sync_dimension(
    entity: str,
    src: Mapping[str, DataFrame],
    wh: Warehouse,
    now: datetime | None = None,
    allowed_countries: Sequence[str] = KNOWN_COUNTRIES,
) -> LoadResult:
    """Load one dimension from its change window: extract, validate, merge, advance.

    ``entity`` is ``customers``, ``employees`` or ``shippers`` (``products``
    works the same way). The other entities' watermarks are left alone.
    """
    marks = wh.watermarks()
    starts = {entity: int(marks.get(entity, {}).get("last_row_version", 0))}
    return run_batch(src, wh, starts, now, None, False, allowed_countries, run_gate=False, entities=(entity,))


def fact_of_batch(wh: Warehouse, batch_id: int) -> DataFrame:
    """Fact lines appended by one batch, in the published column order."""
    return wh.fact([batch_id]).select(*FACT_COLUMNS)


def seed_dimensions(
    src: Mapping[str, DataFrame], wh: Warehouse, now: datetime | None = None
) -> DataFrame:
    """One-time seed of the empty dimensions, then their unknown members.

    Returns one row per (dimension, business id) written with the number of
    copies; a dimension that already holds rows is left alone and yields none.
    """
    now = load_time(now)
    batch_id = wh.next_batch_id()
    log = RunLog(wh, batch_id)
    seeded: dict[str, DataFrame] = {}
    marks: dict[str, int] = {}
    for entity, d in DIM_OF_ENTITY.items():
        if not wh.dimension(d).isEmpty():
            continue
        with log.step(f"seed_dim_{d}", f"dim_{d}") as st:
            st.rows_inserted = wh.write_snapshot(f"dim_{d}", initial_dimension(src, d, now), batch_id)
            seeded[d] = wh.read_snapshot(f"dim_{d}", batch_id)
            marks[entity] = 0
    if not seeded:
        return wh.spark.createDataFrame([], "dimension string, business_id string, copies bigint")
    log.flush()
    with log.step("advance_watermarks", "watermarks") as st:
        wh.write_watermarks(marks, batch_id, now)
    log.flush()
    return seed_summary(seeded)
