"""Warehouse loads: rerun, recovery, incremental law and the streaming load.

These run on the smallest tables and build their own later/earlier states and
change files from them.
"""

import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.jobs import sources
from starmart.plans.loads import full_load, incremental_load
from starmart.plans.warehouse import Warehouse
from starmart.sources.reader import SourceTables
from starmart.sources.schemas import SOURCE_TABLES

# Columns that do not depend on when a dimension row arrived.
FIXED = ["order_id", "product_id", "quantity", "unit_price", "discount", "freight", "line_total", "order_total",
         "date_key_order", "date_key_required", "date_key_shipped", "order_year", "customer_id", "employee_id",
         "shipper_id"]


def new_wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")


@pytest.fixture(scope="module")
def src(spark, sf0001):
    return sources(spark, sf0001)


@pytest.fixture(scope="module")
def loaded(spark, src):
    wh = new_wh(spark)
    res = full_load(src, wh)
    return wh, res


def test_failed_batch_stays_invisible_and_rerun_converges(spark, src, loaded, monkeypatch):
    wh = new_wh(spark)

    def boom(*a, **k):
        raise RuntimeError("storage went away")

    monkeypatch.setattr(wh, "write_watermarks", boom)
    with pytest.raises(RuntimeError):
        full_load(src, wh)
    assert wh.committed_batches() == [] and wh.fact().count() == 0
    failed = wh.execution_log().filter(F.col("status") == "FAILED").count()
    assert failed == 1 and wh.error_log().filter(F.col("procedure_name") == "advance_watermarks").count() == 1
    monkeypatch.undo()
    res = full_load(src, wh)
    assert res.batch_id == 2
    ref = loaded[0].fact().select(FIXED)
    assert wh.fact().select(FIXED).exceptAll(ref).count() == 0
    assert ref.exceptAll(wh.fact().select(FIXED)).count() == 0


@pytest.mark.parametrize("target", ["scd2_merge", "resolve_fact_lines"])
def test_failure_inside_a_step_converges_on_rerun(spark, src, loaded, monkeypatch, target):
    import starmart.plans.loads as loads

    wh = new_wh(spark)

    def boom(*a, **k):
        raise RuntimeError("executor lost")

    monkeypatch.setattr(loads, target, boom)
    with pytest.raises(RuntimeError):
        full_load(src, wh)
    assert wh.committed_batches() == [] and wh.fact().count() == 0
    monkeypatch.undo()
    full_load(src, wh)
    ref = loaded[0].fact().select(FIXED)
    assert wh.fact().select(FIXED).exceptAll(ref).count() == 0 and ref.exceptAll(wh.fact().select(FIXED)).count() == 0
    assert wh.dimension("customer").count() == loaded[0].dimension("customer").count()


def test_incremental_after_earlier_state_equals_full_load(spark, src, loaded):
    cut = src["order_headers"].approxQuantile("row_version", [0.7], 0.0)[0]
    earlier = SourceTables(spark, None, {t: src[t].filter(F.col("row_version") <= int(cut)) for t in SOURCE_TABLES})
    wh = new_wh(spark)
    first = full_load(earlier, wh)
    second = incremental_load(src, wh)
    assert first.fact_rows > 0 and second.fact_rows > 0
    ref = loaded[0].fact().select(FIXED)
    both = wh.fact().select(FIXED)
    assert both.exceptAll(ref).count() == 0 and ref.exceptAll(both).count() == 0
    assert incremental_load(src, wh).processed == []


def test_late_lines_and_respelled_customers_end_as_in_a_full_load(spark, src):
    """A line with an old version arrives late, and a second customer takes an id in another letter case."""
    lines = src["order_details"].join(src["order_headers"].select("order_id"), "order_id", "left_semi")
    late = lines.orderBy("row_version").limit(1).select("order_id", "product_id")
    buyer = src["order_headers"].join(src["customers"].select("customer_id"), "customer_id", "left_semi")
    busy = buyer.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").first()["customer_id"]
    top = src["customers"].agg(F.max("row_version")).first()[0]
    twin = src["customers"].filter(F.col("customer_id") == busy).withColumns(
        {"customer_id": F.lower("customer_id"), "row_version": F.lit(top + 1)}
    )
    tables = {t: src[t] for t in SOURCE_TABLES}
    earlier = SourceTables(spark, None, {**tables, "order_details": src["order_details"].join(late, ["order_id", "product_id"], "left_anti")})
    later = SourceTables(spark, None, {**tables, "customers": src["customers"].unionByName(twin)})
    wh, whole = new_wh(spark), new_wh(spark)
    full_load(earlier, wh)
    assert wh.fact().filter(F.col("customer_id") == busy.upper()).count() > 0
    assert incremental_load(later, wh).fact_rows == 1
    full_load(later, whole)
    ours, full = wh.fact().select(FIXED), whole.fact().select(FIXED)
    assert ours.exceptAll(full).count() == full.exceptAll(ours).count() == 0
    assert ours.filter(F.col("customer_id") == busy.upper()).count() == 0


def test_lines_find_a_product_that_arrives_later(spark, src):
    late = F.col("product_id") % 3 == 0
    top = src["order_headers"].agg(F.max("row_version")).first()[0]
    known = {t: src[t] for t in SOURCE_TABLES}
    earlier = SourceTables(spark, None, {**known, "products": src["products"].filter(~late)})
    later_products = src["products"].withColumn("row_version", F.when(late, F.lit(top + 1)).otherwise(F.col("row_version")))
    wh = new_wh(spark)
    full_load(earlier, wh)
    lines = wh.fact().count()
    assert wh.fact().filter(late & (F.col("product_key") == -1)).count() > 0
    incremental_load(SourceTables(spark, None, {**known, "products": later_products}), wh)
    keys = wh.dimension("product").select("product_id", F.col("product_key").alias("key"))
    fact = wh.fact().join(keys, "product_id", "left")
    assert fact.count() == lines and fact.filter(F.col("product_key") != F.coalesce("key", F.lit(-1))).count() == 0


def test_seed_runs_once(spark, src):
    from starmart.plans.loads import seed_dimensions

    wh = new_wh(spark)
    first = seed_dimensions(src, wh)
    per_dim = {r.dimension: r.n for r in first.groupBy("dimension").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(per_dim) == {"customer", "employee", "product", "shipper"}
    unknown = {r.dimension: r.business_id for r in first.filter(F.col("business_id").isin("UNK", "-1")).collect()}
    assert unknown == {"customer": "UNK", "employee": "-1", "product": "-1", "shipper": "-1"}
    assert seed_dimensions(src, wh).count() == 0


def test_health_report_and_history_after_a_load(spark, src, loaded):
    from starmart.plans import analytics

    wh = loaded[0]
    health = {(r.check, r.object): r.value for r in analytics.deployment_health_report(wh).collect()}
    assert health[("row_count", "fact_orders")] == wh.fact().count()
    assert health[("row_count", "dim_shipper")] == src["shippers"].count() + 1
    assert health[("row_count", "dim_date")] >= 14975 + 1
    assert health[("orphan_customer_key", "fact_orders")] == 0 and health[("orphan_product_key", "fact_orders")] == 0
    assert health[("failed_steps", "execution_log")] == 0
    history = analytics.execution_history(wh).collect()
    ids = [r.execution_id for r in history]
    assert ids == sorted(ids, reverse=True) and len(set(ids)) == len(ids)
    assert all(r.duration_seconds is not None and r.duration_seconds >= 0 for r in history)
    assert {r.procedure_name for r in history} >= {"stage_orders", "DW_ValidateStagingData", "merge_dim_customer",
                                                    "load_fact_orders", "advance_watermarks"}


def test_customer_sync_closes_and_reopens_changed_rows(spark, src):
    from datetime import datetime

    from starmart.plans.loads import sync_dimension

    wh = new_wh(spark)
    first = sync_dimension("customers", src, wh, now=datetime(2030, 1, 1))
    assert first.processed == ["customers"]
    top = src["customers"].agg(F.max("row_version")).first()[0]
    # The later state moves every fifth customer to another city with a higher version.
    moved = F.abs(F.hash("customer_id")) % 5 == 0
    later_customers = src["customers"].withColumns({
        "city": F.when(moved, F.lit("Moved")).otherwise(F.col("city")),
        "row_version": F.when(moved, F.lit(top + 1)).otherwise(F.col("row_version")),
    })
    later = SourceTables(spark, None, {**{t: src[t] for t in SOURCE_TABLES}, "customers": later_customers})
    sync_dimension("customers", later, wh, now=datetime(2030, 2, 1))
    dim = wh.dimension("customer").cache()
    reopened = dim.filter(F.col("is_current") & (F.col("valid_from") == datetime(2030, 2, 1)))
    closed = dim.filter(~F.col("is_current"))
    assert reopened.count() == closed.count() > 0
    assert reopened.filter(F.col("city") != "Moved").count() == 0
    assert closed.filter(F.col("valid_to") != datetime(2030, 2, 1)).count() == 0
    assert dim.filter("is_current").groupBy("customer_id").count().filter("count > 1").count() == 0
    assert wh.watermarks()["customers"]["last_row_version"] == top + 1
