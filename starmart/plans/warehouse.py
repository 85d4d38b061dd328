"""Warehouse storage: batch snapshots committed by watermark rows.

Layout under one root folder (shared storage on a cluster)::

    staging/<entity>/batch_id=N/           staged rows of batch N
    dim_<name>/batch_id=N/                 dimension snapshot written by batch N
    fact_orders/etl_batch_id=N/order_year=Y/   fact lines appended by batch N
    loaded_lines/etl_batch_id=N/           product ids appended to each order by batch N
    watermarks/                            one row per entity per finished batch
    execution_log/, error_log/             append-only run logs
    fact_corrections/etl_batch_id=N/       what earlier lines learn from batch N
    folds/                                 batches whose corrections the fact holds by now
    source_mirror/table_name=T/part=P/     current source rows, as the stream has seen them
    staging/changes/micro_batch_id=N/      change rows of micro-batch N

A batch becomes visible only when its watermark rows exist; they are written
last. A failed batch leaves files nobody reads, and a retry takes a new batch
id. Readers take, per entity, the snapshot of the newest committed batch that
processed it, and only fact partitions of committed batches (partition
pruning on ``etl_batch_id``). This assumes one writer per warehouse.
"""

from __future__ import annotations

import os
import threading
import traceback
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from starmart.operators.calendar import CALENDAR_COLUMNS, unknown_date
from starmart.operators.dimensions import DIM_SCHEMAS, UNKNOWN_KEY, empty_dimension
from starmart.operators.facts import CORRECTION_SCHEMA, FACT_SCHEMA, with_corrections, with_late_products
from starmart.operators.quality import QualityGateFailed

TS = T.TimestampNTZType()

# Source entity whose watermark commits each warehouse table.
ENTITY_OF_TABLE = {
    "dim_customer": "customers",
    "dim_employee": "employees",
    "dim_product": "products",
    "dim_shipper": "shippers",
    "dim_date": "orders",
}
ENTITIES = ("customers", "employees", "products", "shippers", "orders")

WATERMARK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("last_row_version", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("micro_batch_id", T.LongType()),
        T.StructField("updated_at", TS),
    ]
)

EXECUTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("execution_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("procedure_name", T.StringType()),
        T.StructField("start_time", TS),
        T.StructField("end_time", TS),
        T.StructField("duration_seconds", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_extracted", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("rows_updated", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("target_object", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

ERROR_LOG_SCHEMA = T.StructType(
    [
        T.StructField("error_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("execution_id", T.LongType()),
        T.StructField("procedure_name", T.StringType()),
        T.StructField("error_time", TS),
        T.StructField("error_message", T.StringType()),
        T.StructField("error_number", T.IntegerType()),
        T.StructField("error_severity", T.IntegerType()),
        T.StructField("error_state", T.IntegerType()),
        T.StructField("error_line", T.IntegerType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("affected_object", T.StringType()),
        T.StructField("input_parameters", T.StringType()),
    ]
)


# Most values of order lines differ within a file, so building dictionaries of them takes long and saves little space.
PLAIN_VALUES = {"parquet.enable.dictionary": "false"}


def _observed(obs: Observation, name: str, default: int = 0) -> int:
    """A metric of an observed write; a write of no rows that Spark optimized away has none."""
    value = obs.get.get(name)
    return default if value is None else int(value)


def in_batches(ranges: list[tuple[int, int]]) -> Column:
    """Whether a row's batch lies in one of the ranges; a condition on the partition column, so other batches are not read."""
    batch = F.col("etl_batch_id")
    return reduce(or_, [batch.between(first, last) for first, last in ranges], F.lit(False))


def _local_path(path: str) -> str | None:
    if path.startswith("file:"):
        return path[len("file:"):]
    return path if path.startswith("/") else None


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """Read a warehouse table, or None when it was never written.

    Local folders are checked first so no failing read is issued; on shared
    file systems a missing path shows up as the read's analysis error.
    """
    local = _local_path(path)
    if local is not None and not os.path.isdir(local):
        return None
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


class Warehouse:
    """A warehouse rooted at ``path``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._marks_cache: tuple[dict[str, dict], list[tuple[int, int]]] | None = None

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    # -- control tables ---------------------------------------------------

    def watermark_rows(self) -> DataFrame:
        df = read_if_exists(self.spark, self.table_path("watermarks"), WATERMARK_SCHEMA)
        return df if df is not None else self.spark.createDataFrame([], WATERMARK_SCHEMA)

    def _marks(self) -> tuple[dict[str, dict], list[tuple[int, int]]]:
        """Latest mark per entity and ranges of committed batches, kept until this object writes new marks.

        Spark sums up the watermark table, so only one row per entity and two per gap between batches come back,
        however many batches there are.
        """
        if self._marks_cache is None:
            rows = self.watermark_rows()
            newest = F.max(F.struct("batch_id", "last_row_version", "micro_batch_id")).alias("newest")
            latest = rows.groupBy("table_name").agg(newest, F.max("micro_batch_id").alias("micro_batch")).collect()
            marks = {
                r["table_name"]: {
                    "last_row_version": int(r["newest"]["last_row_version"] or 0),
                    "batch_id": int(r["newest"]["batch_id"]),
                    "micro_batch_id": r["newest"]["micro_batch_id"],
                    "last_micro_batch": r["micro_batch"],
                }
                for r in latest
            }
            # A batch opens a range at its id and closes one after it; next to another batch the two cancel out.
            steps = F.explode(F.create_map("batch_id", F.lit(1), F.col("batch_id") + 1, F.lit(-1))).alias("at", "step")
            edges = rows.select("batch_id").distinct().select(steps).groupBy("at").agg(F.sum("step").alias("step"))
            ends = sorted((int(r["at"]), r["step"]) for r in edges.filter("step != 0").collect())
            starts, stops = [at for at, step in ends if step > 0], [at - 1 for at, step in ends if step < 0]
            self._marks_cache = marks, list(zip(starts, stops, strict=True))
        return self._marks_cache

    def refresh(self) -> None:
        """Forget cached control state (after another writer committed a batch)."""
        self._marks_cache = None

    def committed_batches(self) -> list[tuple[int, int]]:
        """First and last id of every run of batches whose watermark rows exist, in order."""
        return self._marks()[1]

    def watermarks(self) -> dict[str, dict]:
        """Latest stored version, batch and micro-batch per entity."""
        return self._marks()[0]

    def last_micro_batch(self) -> int | None:
        ids = [int(m["last_micro_batch"]) for m in self.watermarks().values() if m["last_micro_batch"] is not None]
        return max(ids, default=None)

    def execution_log(self) -> DataFrame:
        """The last known state of every step: RUNNING until its final row is written."""
        df = read_if_exists(self.spark, self.table_path("execution_log"), EXECUTION_LOG_SCHEMA)
        if df is None:
            return self.spark.createDataFrame([], EXECUTION_LOG_SCHEMA)
        last = F.max_by(F.struct(*df.columns), F.col("status") != "RUNNING")
        return df.groupBy(F.col("execution_id").alias("id")).agg(last.alias("step")).select("step.*")

    def error_log(self) -> DataFrame:
        df = read_if_exists(self.spark, self.table_path("error_log"), ERROR_LOG_SCHEMA)
        return df if df is not None else self.spark.createDataFrame([], ERROR_LOG_SCHEMA)

    def next_batch_id(self) -> int:
        r = self.execution_log().agg(F.max("batch_id").alias("m")).first()
        return int(r["m"] or 0) + 1

    def write_watermarks(self, marks: dict[str, int], batch_id: int, now: datetime, micro_batch_id: int | None = None):
        """Commit a batch: its watermark rows make all its snapshots visible."""
        rows = [(t, int(v), int(batch_id), micro_batch_id, now) for t, v in marks.items()]
        self.spark.createDataFrame(rows, WATERMARK_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.table_path("watermarks")
        )
        self._marks_cache = None

    # -- snapshots ----------------------------------------------------------

    def snapshot_batch(self, table: str) -> int | None:
        entity = ENTITY_OF_TABLE[table]
        w = self.watermarks().get(entity)
        return None if w is None else int(w["batch_id"])

    def write_snapshot(self, table: str, df: DataFrame, batch_id: int) -> int:
        """Write a table snapshot for a batch and return its row count."""
        obs = Observation()
        path = f"{self.table_path(table)}/batch_id={int(batch_id)}"
        options = PLAIN_VALUES if table == "staging/orders" else {}
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**options).parquet(path)
        return _observed(obs, "rows")

    def read_snapshot(self, table: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.table_path(table)}/batch_id={int(batch_id)}")

    def dimension(self, name: str) -> DataFrame:
        """Current committed snapshot of ``dim_<name>`` (empty when never loaded)."""
        table = f"dim_{name}"
        b = self.snapshot_batch(table)
        if b is None:
            return empty_dimension(self.spark, name)
        return self.spark.read.schema(DIM_SCHEMAS[name]).parquet(f"{self.table_path(table)}/batch_id={b}")

    def calendar(self) -> DataFrame:
        b = self.snapshot_batch("dim_date")
        if b is None:
            return unknown_date(self.spark).limit(0)
        return self.read_snapshot("dim_date", b).select(*CALENDAR_COLUMNS)

    def fact(self, batches: list[int] | None = None) -> DataFrame:
        """Fact lines of committed batches (or of the given batches)."""
        committed = self.committed_batches() if batches is None else [(b, b) for b in batches]
        df = read_if_exists(self.spark, self.table_path("fact_orders"), FACT_SCHEMA)
        if df is None:
            return self.spark.createDataFrame([], FACT_SCHEMA)
        lines = df.filter(in_batches(committed) & F.col("order_id").isNotNull())
        folded = self._folded_batch()
        # Lines of the batch that wrote the newest products, and of later ones, have seen them all.
        products_of = self.snapshot_batch("dim_product")
        if products_of is not None and products_of > folded and any(first < products_of for first, _ in committed):
            lines = with_late_products(lines, self.dimension("product"))
        newer = [(max(first, folded + 1), last) for first, last in self.committed_batches() if last > folded]
        fixes = read_if_exists(self.spark, self.table_path("fact_corrections"), CORRECTION_SCHEMA) if newer else None
        return lines if fixes is None else with_corrections(lines, fixes.filter(in_batches(newer)))

    def _folded_batch(self) -> int:
        """The last batch whose corrections are folded into the fact, 0 if there is none."""
        folds = read_if_exists(self.spark, self.table_path("folds"), "batch_id long")
        return 0 if folds is None else int(folds.agg(F.max("batch_id")).first()[0] or 0)

    def fold_corrections(self) -> int:
        """Write all corrections into the fact, so that reading it needs no join; return how many partitions changed.

        Run it between loads, for instance every night. Only partitions with a corrected line are written anew. They are
        first written in full beside the fact, then put in place of the old ones. Corrections can be applied twice, so a
        run that stops halfway leaves the fact right once the next one ends.
        """
        if not self.committed_batches():
            return 0
        last = self.committed_batches()[-1][1]
        places = ["etl_batch_id", "order_year"]
        beside = f"{self.table_path('staging/fact_orders')}/batch_id={last}"
        path = self.table_path("fact_orders")
        fixes = read_if_exists(self.spark, self.table_path("fact_corrections"), CORRECTION_SCHEMA)
        stored = self.spark.read.schema(FACT_SCHEMA).parquet(path).filter(in_batches(self.committed_batches()))
        touched = stored.filter(F.col("product_key") == UNKNOWN_KEY).select(*places)
        if fixes is not None:
            fixed = fixes.filter(in_batches(self.committed_batches())).select("order_id")
            touched = touched.unionByName(stored.join(fixed, "order_id", "left_semi").select(*places))
        touched = touched.distinct().select(*[F.col(c).alias(f"_{c}") for c in places])
        same = F.col("etl_batch_id").eqNullSafe(F.col("_etl_batch_id")) & F.col("order_year").eqNullSafe(F.col("_order_year"))
        lines = self.fact().join(touched, same, "left_semi")
        # A row without an order stands in each partition, so that one that lost all its lines is replaced too.
        empty = touched.select(
            *[(F.col(f"_{f.name}") if f.name in places else F.lit(None)).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA]
        )
        whole = lines.select(*FACT_SCHEMA.fieldNames()).unionByName(empty)
        whole.sortWithinPartitions(*places, "order_id").write.mode("overwrite").partitionBy(*places).parquet(beside)
        written = self.spark.read.schema(FACT_SCHEMA).parquet(beside)
        ordered = written.sortWithinPartitions(*places, "order_id").write.mode("overwrite").partitionBy(*places)
        ordered.option("partitionOverwriteMode", "dynamic").parquet(path)
        self.spark.createDataFrame([(last,)], "batch_id long").coalesce(1).write.mode("append").parquet(self.table_path("folds"))
        return written.select(*places).distinct().count()

    def write_corrections(self, df: DataFrame, batch_id: int) -> int:
        """Write a batch's corrections of orders loaded earlier; return the row count."""
        obs = Observation()
        path = f"{self.table_path('fact_corrections')}/etl_batch_id={int(batch_id)}"
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        return _observed(obs, "rows")

    def append_fact(self, df: DataFrame, batch_id: int, replaced: DataFrame | None = None) -> int:
        """Write a batch's fact lines, partitioned by order year; return the row count.

        ``replaced`` holds the ``order_id`` of orders whose earlier lines no longer count.
        """
        obs = Observation()
        path = f"{self.table_path('fact_orders')}/etl_batch_id={int(batch_id)}"
        (
            df.drop("etl_batch_id")
            .observe(obs, F.count(F.lit(1)).alias("rows"))
            # Every task writes its own rows, sorted so it keeps one year's file
            # open at a time (a year is never funnelled into a single task) and
            # its row groups cover narrow order-id ranges.
            .sortWithinPartitions("order_year", "order_id")
            .write.mode("overwrite")
            .options(**PLAIN_VALUES)
            .partitionBy("order_year")
            .parquet(path)
        )
        appended = self.spark.read.schema(FACT_SCHEMA).parquet(path)
        products = appended.groupBy("order_id").agg(F.collect_set("product_id").alias("products"))
        if replaced is not None:
            products = replaced.join(products, "order_id", "left")
        products.withColumn("replaces", F.lit(replaced is not None)).write.mode("overwrite").parquet(f"{self.table_path('loaded_lines')}/etl_batch_id={int(batch_id)}")
        return _observed(obs, "rows")

    def loaded_lines(self) -> DataFrame:
        """``order_id, products``: the product ids of every order's lines in the fact."""
        schema = "order_id long, products array<long>, replaces boolean, etl_batch_id long"
        df = read_if_exists(self.spark, self.table_path("loaded_lines"), schema)
        if df is None:
            return self.spark.createDataFrame([], schema).select("order_id", "products")
        committed = df.filter(in_batches(self.committed_batches()))
        orders = committed.groupBy("order_id").agg(
            F.collect_list(F.struct("etl_batch_id", "products")).alias("loads"),
            F.coalesce(F.max(F.when(F.col("replaces"), F.col("etl_batch_id"))), F.lit(0)).alias("since"),
        )
        counted = F.filter("loads", lambda x: (x["etl_batch_id"] >= F.col("since")) & x["products"].isNotNull())
        return orders.select("order_id", F.flatten(F.transform(counted, lambda x: x["products"])).alias("products"))


@dataclass
class StepRecord:
    procedure_name: str
    target_object: str | None = None
    execution_id: int | None = None
    rows_extracted: int | None = None
    rows_inserted: int | None = None
    rows_updated: int | None = None
    rows_rejected: int | None = None
    status: str = "SUCCESS"
    notes: str | None = None


class RunLog:
    """Execution and error logging for one batch.

    Each step is written as ``RUNNING`` before its work starts, so a killed
    run leaves a trace, and again with its final status when it ends. Final
    rows are buffered and written with the next step's start or by ``flush``.
    A step that raises is logged as ``FAILED`` with an error-log row, flushed
    at once, and the error is re-raised.
    """

    def __init__(self, wh: Warehouse, batch_id: int, clock=datetime.now):
        self.wh = wh
        self.batch_id = int(batch_id)
        self.clock = clock
        r = wh.execution_log().agg(F.max("execution_id").alias("m")).first()
        self._next_exec = int(r["m"] or 0) + 1
        r = wh.error_log().agg(F.max("error_id").alias("m")).first()
        self._next_err = int(r["m"] or 0) + 1
        self.steps: list[dict] = []
        self._pending: dict[str, tuple[T.StructType, list[tuple]]] = {}
        # Steps may run on several driver threads at once.
        self._lock = threading.RLock()

    def _now(self) -> datetime:
        return self.clock().replace(microsecond=0)

    def _append(self, table: str, rows: list[tuple], schema: T.StructType) -> None:
        with self._lock:
            self._pending.setdefault(table, (schema, []))[1].extend(rows)

    def flush(self) -> None:
        """Write the buffered execution and error rows (one small file per table)."""
        with self._lock:  # Two appends to one folder at a time would remove each other's temporary files.
            pending, self._pending = self._pending, {}
            for table, (schema, rows) in pending.items():
                if rows:
                    self.wh.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
                        self.wh.table_path(table)
                    )

    def log_errors(self, procedure: str, execution_id: int | None, messages: list[tuple[str, int | None, int | None, str | None]]):
        """Buffer error-log rows: (message, number, severity, affected object)."""
        if not messages:
            return
        now = self._now()
        rows = []
        with self._lock:
            for msg, number, severity, obj in messages:
                rows.append((self._next_err, self.batch_id, execution_id, procedure, now, msg, number, severity, 1,
                             None, "order-entry", obj, None))
                self._next_err += 1
        self._append("error_log", rows, ERROR_LOG_SCHEMA)

    def log_error_frame(self, procedure: str, execution_id: int | None, errors: DataFrame) -> int:
        """Append error rows computed by Spark (e.g. one per rejected row) without collecting them."""
        now = self._now()
        base = self._next_err
        # Ids are unique and increasing but may have gaps; numbering densely
        # would need one global ordering task.
        w = errors.withColumn("_i", F.monotonically_increasing_id())
        numbered = w.select(
            (F.lit(base) + F.col("_i")).cast("long").alias("error_id"),
            F.lit(self.batch_id).cast("long").alias("batch_id"),
            F.lit(execution_id).cast("long").alias("execution_id"),
            F.lit(procedure).alias("procedure_name"),
            F.lit(now).cast("timestamp_ntz").alias("error_time"),
            F.col("error_message"),
            F.col("error_number").cast("int"),
            F.col("error_severity").cast("int"),
            F.lit(1).alias("error_state"),
            F.lit(None).cast("int").alias("error_line"),
            F.lit("order-entry").alias("source_system"),
            F.col("affected_key").alias("affected_object"),
            F.lit(None).cast("string").alias("input_parameters"),
        )
        obs = Observation()
        numbered.observe(
            obs, F.count(F.lit(1)).alias("n"), F.max("error_id").alias("m")
        ).write.mode("append").parquet(self.wh.table_path("error_log"))
        n = _observed(obs, "n")
        if n:
            self._next_err = _observed(obs, "m") + 1
        return n

    def _log_step(self, rec: StepRecord, start: datetime, status: str, end: datetime | None = None,
                  message: str | None = None, notes: str | None = None) -> None:
        seconds = None if end is None else int((end - start).total_seconds())
        row = (rec.execution_id, self.batch_id, rec.procedure_name, start, end, seconds, status, rec.rows_extracted,
               rec.rows_inserted, rec.rows_updated, rec.rows_rejected, message, "order-entry", rec.target_object, notes)
        self._append("execution_log", [row], EXECUTION_LOG_SCHEMA)

    @contextmanager
    def step(self, procedure: str, target: str | None = None):
        start = self._now()
        with self._lock:
            rec = StepRecord(procedure, target, self._next_exec)
            self._next_exec += 1
        self._log_step(rec, start, "RUNNING")
        self.flush()
        try:
            yield rec
        except Exception as exc:
            msg = str(exc) if isinstance(exc, QualityGateFailed) else f"{type(exc).__name__}: {exc}"
            self._log_step(rec, start, "FAILED", self._now(), msg, traceback.format_exc())
            self.log_errors(procedure, rec.execution_id, [(msg, 50000, 16, target)])
            self.flush()
            raise
        self._log_step(rec, start, rec.status, self._now(), notes=rec.notes)
        with self._lock:
            self.steps.append({"procedure_name": procedure, "status": rec.status, "rows": rec.rows_extracted})

