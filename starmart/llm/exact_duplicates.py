"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a hash of the whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir


def single_spaced(text: str) -> Column:
    """The text with every run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", head_chars: int = 256, hash_all: bool = False
) -> DataFrame:
    """One row per document: ``<id_col>, length, head_hash, text_sha256, keep_id, group_size, kept``.

    Texts are equal when ``single_spaced`` makes them identical. The smallest id of each group of equal texts is kept.
    Only texts whose length and first ``head_chars`` characters occur more than once are read and hashed in full;
    the others have a null ``text_sha256``. With ``hash_all`` every text is hashed in the first pass, and none is read again.

    Null and empty texts are equal to each other. A row without an id is compared with nothing and kept; its
    ``keep_id`` is null. Repeated rows form a group of which every row with the smallest id is kept. Other columns are
    ignored; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), single_spaced(text_col).alias("text"))
    columns = [
        "id",
        F.length("text").alias("length"),
        F.xxhash64(F.left("text", F.lit(head_chars))).alias("head_hash"),
    ]
    whole_hash = text_digest(F.col("text")).alias("text_sha256")
    heads = texts.select(*columns, whole_hash if hash_all else F.lit(None).cast("string").alias("text_sha256")).checkpoint()

    named = heads.filter("id is not null")
    lengths = named.groupBy("length").count().filter("count > 1").select("length")
    same_head = (
        named.join(lengths, "length", "left_semi").groupBy("length", "head_hash").count().filter("count > 1").drop("count")
    )
    open_rows = named.join(same_head, ["length", "head_hash"], "left_semi").select("id").distinct()
    if hash_all:
        whole = heads.join(open_rows, "id", "left_semi")
    else:
        whole = texts.join(open_rows, "id", "left_semi").select(*columns, whole_hash).checkpoint()
    groups = whole.groupBy("length", "head_hash", "text_sha256").agg(
        F.min("id").alias("keep_id"), F.count("id").alias("group_size")
    )
    several = whole.join(groups, ["length", "head_hash", "text_sha256"])
    alone = (
        heads.join(open_rows, "id", "left_anti")
        .withColumn("keep_id", F.col("id"))
        .withColumn("group_size", F.lit(1).cast("long"))
    )
    return several.unionByName(alone).select(
        F.col("id").alias(id_col),
        "length",
        "head_hash",
        "text_sha256",
        "keep_id",
        "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.lit(True)).alias("kept"),
    )
