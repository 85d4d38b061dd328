"""From raw documents to token ids for training.

Five stages, each written as Parquet and read back before the next: drop documents of poor quality, drop exact copies,
drop near copies, take documents so that every source has its share of words, and encode the texts. All stages but the
last return the columns they are given. Rows are told apart by their place in the table, so rows that share an id, or
have none, are judged one by one; every stage therefore needs a written table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.byte_pairs import encode_texts
from starmart.llm.exact_duplicates import exact_duplicates
from starmart.llm.mixing import mix_sources
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.quality import quality_score
from starmart.llm.queries import default_rank_file, learned_quality
from starmart.session import new_run_dir


def _whole(docs: DataFrame) -> Column:
    """All columns of a document as one, so that no name clashes with those added beside it."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")


def _one_of_each(docs: DataFrame, groups: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The document with the smallest id of each group; ``groups`` gives ``number, group`` of ``number, text``."""
    number = F.monotonically_increasing_id().alias("number")
    grouped = groups(docs.select(number, "text")).join(docs.select(number, "doc_id"), "number")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "number")
    first = grouped.groupBy("group").agg(F.min(rank)["number"].alias("first"), F.count(F.lit(1)).alias("size"))
    copies = grouped.join(first.filter("size > 1"), "group").filter("number != first").select("number")
    return docs.select(_whole(docs), number).join(copies, "number", "left_anti").select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality model scores 0.3 or more."""
    return docs.filter(quality_score(docs["text"], learned_quality(spark, docs, source_dir)) >= 0.3)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _one_of_each(docs, lambda rows: exact_duplicates(rows, "number").select("number", F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group linked by 80% equal five-word shingles."""
    return _one_of_each(docs, lambda rows: near_duplicates(rows, "number").select("number", F.col("component_id").alias("group")))


def mix_by_source(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Whole documents, some of them twice, so that each source comes near its target number of words.

    The one document of a source that the budget cuts is taken if at least half of it fits.
    """
    # No two documents have the same text by now, so id and text name a document alike in every run.
    name = F.struct("doc_id", F.xxhash64("text")).alias("name")
    mix = mix_sources(docs.select(name, "text", "source"), "name")
    copies = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + 0.5)).otherwise(0).cast("int")
    times = mix.groupBy(F.col("name").alias("mixed")).agg(F.max(copies).alias("copies")).filter("copies > 0")
    taken = docs.select(_whole(docs), name).join(times, F.col("name") == F.col("mixed"))
    return taken.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of every document."""
    return encode_texts(docs, default_rank_file())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_by_source),
    ("token ids", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``source_dir``; returns ``doc_id, n_tokens, ids``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{step}")
        docs = spark.read.parquet(f"{folder}/{step}")
    return docs
