"""Surrogate keys: dense, increasing, stable across runs.

New rows are range-partitioned and sorted by their business key, then
checkpointed so partition contents cannot change between the two passes
below. Each partition's row count (one number per partition) gives it an
offset, and a row's key is ``start + offset + position in its partition``.
The result equals a global ``row_number()`` over the business key, without
funnelling every row through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def assign_surrogate_keys(
    new_rows: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    start_after: int = 0,
) -> DataFrame:
    """Give ``new_rows`` keys ``start_after + 1, start_after + 2, ...`` in business-key order."""
    return assign_surrogate_keys_counted(new_rows, key_col, order_by, start_after)[0]


def assign_surrogate_keys_counted(
    new_rows: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    start_after: int = 0,
) -> tuple[DataFrame, int]:
    """``assign_surrogate_keys`` that also returns how many keys it gave out."""
    spark = new_rows.sparkSession
    ensure_checkpoint_dir(spark)
    nparts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = new_rows.repartitionByRange(nparts, *order_by).sortWithinPartitions(*order_by)
    ranged = ranged.checkpoint(eager=True)
    with_id = ranged.withColumn("_mid", F.monotonically_increasing_id())
    with_id = with_id.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    counts = with_id.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets: dict[int, int] = {}
    running = int(start_after)
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets[int(row["_pid"])] = running
        running += int(row["_n"])
    if not offsets:
        return ranged.withColumn(key_col, F.lit(None).cast("long")).limit(0).select(key_col, *new_rows.columns), 0
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))])
    keyed = with_id.withColumn(key_col, (offset_map[F.col("_pid")] + F.col("_pos") + F.lit(1)).cast("long"))
    return keyed.select(key_col, *new_rows.columns), running - int(start_after)
