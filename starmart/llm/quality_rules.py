"""Rules that keep or drop texts: simple counts, and how much a text reads like trusted ones.

Words and pairs of neighbouring words are hashed into a fixed number of buckets. The share of each bucket in trusted
texts and in all texts gives it a weight, the logarithm of the ratio. A text's score is the mean weight of its words and
pairs, so long and short texts compare. Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]"
_SYMBOL = "[#*$%&|<>]"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, also inside the lambdas of ``use``."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    """Hash of every word, in order."""
    return F.transform(F.array_remove(F.split(text, f"{_SPACE}+"), ""), lambda w: F.xxhash64(w))


def _next(runs: Column, words: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words from those of the runs one word shorter."""
    count = F.greatest(F.size(words) - (width - 1), F.lit(0))
    return F.zip_with(
        F.slice(runs, 1, count), F.slice(words, width, count), lambda run, word: F.xxhash64(run, word)
    )


def repeated_run_words(runs: Column, width: int) -> Column:
    """Words that lie in a run of ``width`` words found twice or more, its first place included."""

    def covered(places: Column) -> Column:
        steps = F.sequence(F.lit(1), F.size(places) - 1)
        more = F.transform(steps, lambda k: F.least(F.lit(width), F.get(places, k) - F.get(places, k - 1)))
        total = F.when(F.size(places) > 1, F.aggregate(more, F.lit(0), lambda a, x: a + x)).otherwise(0)
        return F.when(F.size(places) > 0, total + width).otherwise(0)

    def repeated(ordered: Column) -> Column:
        def twice(x: Column, k: Column) -> Column:
            before, after = F.get(ordered, k - 1), F.get(ordered, k + 1)
            return x["run"].eqNullSafe(before["run"]) | x["run"].eqNullSafe(after["run"])

        return F.array_sort(F.transform(F.filter(ordered, twice), lambda x: x["place"]))

    placed = F.transform(runs, lambda run, place: F.struct(run.alias("run"), place.alias("place")))
    found = _with(F.sort_array(placed), lambda ordered: _with(repeated(ordered), covered))
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(found)


def bucket_weights(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str, buckets: int) -> DataFrame:
    """One row with ``weights``, an array of ``buckets`` log ratios of trusted to raw shares, each count plus one."""
    # The same kind of join at every size: the trusted ids grow with the corpus.
    good = trusted.select(F.col(id_col).alias("trusted_id")).distinct().hint("merge")
    marked = docs.join(good, F.col(id_col) == F.col("trusted_id"), "left")
    parts = marked.select(
        F.col("trusted_id").isNotNull().cast("int").alias("good"),
        F.explode(_with(_words(F.col(text_col)), lambda w: F.concat(w, _next(w, w, 2)))).alias("hash"),
    )
    counts = parts.groupBy(F.pmod("hash", F.lit(buckets)).cast("int").alias("bucket")).agg(F.count("good").alias("raw"), F.sum("good").alias("good"))
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    filled = every.join(counts, "bucket", "left").fillna(0)
    table = filled.agg(
        F.sum("raw").alias("raw"),
        F.sum("good").alias("good"),
        F.sort_array(F.collect_list(F.struct("bucket", F.col("good").alias("g"), F.col("raw").alias("r")))).alias("rows"),
    )
    base = F.log((F.col("raw") + buckets) / (F.col("good") + buckets))
    return table.select(F.transform("rows", lambda x: F.log((x["g"] + 1) / (x["r"] + 1)) + base).alias("weights"))


def judge_texts(
    docs: DataFrame,
    trusted: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    buckets: int = 10_000,
    threshold: float = -0.065,
    least_words: int = 50,
    most_repeated: int = 50,
) -> DataFrame:
    """One row per document with its counts, its ``score`` and whether it is kept.

    Columns: ``<id_col>, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, score, kept``.
    ``trusted`` lists the ids of trusted documents. A text fails the base rules with fewer than ``least_words`` words or
    with more than ``most_repeated`` percent of its words in repeated runs of three; otherwise it is kept if its score
    reaches ``threshold``.

    Null and empty texts have no words, score 0 and fail. Rows without an id are never trusted but are judged; repeated
    rows count each time. Without trusted documents all scores are near 0. Other columns are ignored; an empty table
    gives an empty result.
    """
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias(text_col))
    weights = bucket_weights(texts, trusted, id_col, text_col, buckets).scalar()
    text = F.col(text_col)
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def score(parts: Column, table: Column) -> Column:
        total = F.aggregate(parts, F.lit(0.0), lambda a, x: a + F.get(table, F.pmod(x, F.lit(buckets)).cast("int")))
        return F.when(F.size(parts) > 0, total / F.size(parts)).otherwise(0.0)

    def measures(words: Column, pairs: Column) -> Column:
        repeats = _with(_next(pairs, words, 3), lambda runs: repeated_run_words(runs, 3))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeats.cast("long").alias("n_repeat_words"),
            _with(F.col("weights"), lambda table: _with(F.concat(words, pairs), lambda x: score(x, table))).alias("score"),
        )

    measured = texts.withColumn("weights", weights).select(
        F.col(id_col),
        (F.length(text) - F.regexp_count(text, F.lit(_SPACE))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _with(_words(text), lambda words: _with(_next(words, words, 2), lambda pairs: measures(words, pairs))).alias("m"),
    )
    few = F.col("n_words") < least_words
    repeats = 100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")
    return measured.select(
        id_col, "m.n_words", "word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words", (few | repeats).alias("base_failed"), "m.score"
    ).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
