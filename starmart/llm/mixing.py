"""Mix documents of several sources so that each source supplies a target number of words.

Documents get a hash-random key and are range-sorted by source and key. Word counts are summed per partition, and the
sums of earlier partitions give every document the number of words that stand before it in its source. A source is
cut exactly where its budget ends; a source with a budget above its size is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import assign_surrogate_keys
from starmart.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most_epochs: float) -> DataFrame:
    """``source, source_size, target`` from ``sizes(source, source_size)``, one row per source.

    Sources in code point order, null last, take the weights in turn. Together they get ``share`` times all words. A
    target stops at ``most_epochs`` times the source's size, and what is cut off is shared by weight among the others,
    until no target is above its limit. Only sums reach the driver.
    """
    ordered = sizes.withColumn("last", F.col("source").isNull())
    turn = F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int")
    table = assign_surrogate_keys(ordered, "rank", ["last", "source"]).select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("weight"),
        (F.col("source_size") * F.lit(float(most_epochs))).alias("limit"),
    )
    total = float(table.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0
    while True:
        full = F.col("limit") <= F.col("weight") * F.lit(level)
        held, free = table.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not free:
            break
        higher = (total - (held or 0.0)) / free
        if higher <= level:
            break
        level = higher
    target = F.when(F.col("limit") <= F.col("weight") * F.lit(level), F.col("limit"))
    return table.select("source", "source_size", target.otherwise(F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """One row per document: ``<id_col>, size, source_size, target, taken``.

    ``size`` counts the words of the text and ``taken`` the words that the mix takes of it, repeats counted. The words
    taken from a source add up to its target, rounded down to whole words; in each source one document at most is taken
    in part. The same rows and seed give the same mix.

    Null and empty texts have size 0 and nothing is taken. Null is a source of its own. Rows without an id and repeated
    rows count like any others. Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
    ).withColumn("key", F.xxhash64(F.lit(seed), F.col("id")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["source", "key", "id", "size"]
    ranged = (
        sized.repartitionByRange(parts, *order)
        .withColumn("part", F.spark_partition_id())
        .withColumn("slot", F.monotonically_increasing_id())
        .checkpoint()
    )
    sums = ranged.groupBy("source", "part").agg(F.sum("size").alias("words"))
    targets = source_targets(
        sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most_epochs
    )
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sums.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("source").alias("of"), F.col("part").alias("in"), "start", "source_size", "target")
    )
    inside = Window.partitionBy("part", "source").orderBy("key", "id", "size", "slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        starts, (F.col("part") == F.col("in")) & F.col("source").eqNullSafe(F.col("of"))
    )
    budget = F.floor("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    left = budget - epochs * F.col("source_size") - F.col("start") - F.col("before")
    return placed.select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))).cast("long").alias("taken"),
    )
