"""Words of a corpus that differ by one character, and the usual form of each.

The words form two tries, one of their beginnings and one of their endings read backwards. A frontier of states ``(word,
position, node)`` moves down the tries one level at a time, by a join with the edges of that level. A state may leave its
word once: by a replaced, an added or a missing character. What it then spells at the end of its word is a neighbour.

An edit in the second half of a word leaves its first half as it is, and the other way round. So words enter each trie
halfway down, where nodes have few branches. Edges carry the character after their own too, which rules out nearly all
states that lead nowhere before they are made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import new_run_dir

LETTERS = "A-Za-z\\u00C0-\\u00FF"
#: First character of the nodes of either trie.
FORWARDS, BACKWARDS = ">", "<"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: runs of letters with A-Z lower-cased, of at least ``min_length`` characters and ``min_count`` uses."""
    words = F.split(F.translate(text_col, UPPER, LOWER), f"[^{LETTERS}]+")
    counts = docs.select(F.explode(words).alias("word")).filter(F.length("word") >= min_length).groupBy("word")
    return counts.agg(F.count("word").alias("n")).filter(F.col("n") >= min_count)


def _char(text: str, at: Column) -> Column:
    """The character at a position from 0, or an empty string past the end."""
    return F.substring(text, at + 1, F.lit(1))


def _next_level(words: DataFrame, edited: DataFrame | None, depth: int) -> DataFrame:
    """States one level below ``depth``; those with ``done`` have spelled a neighbour in ``node``."""
    length = F.length("word")
    # A word can only be met by words that entered at half their own length, one character less at most.
    below = words.filter((length >= depth) & (F.floor((length - 1) / 2) <= depth))
    node = F.concat("trie", F.left("word", F.lit(depth))).alias("node")
    edges = below.select(
        node, F.substring("word", depth + 1, 1).alias("edge"), F.substring("word", depth + 2, 1).alias("after")
    )
    edges = edges.repartition("node").distinct()
    half = F.floor(length / 2)
    entry = F.when(F.col("trie") == BACKWARDS, length - half).otherwise(half)
    states = words.filter((entry <= depth) & (length >= depth)).select(
        "word", node, F.lit(depth).alias("position"), F.lit(False).alias("edited")
    )
    if edited is not None:
        states = states.unionByName(edited)

    at, edge, after = F.col("position"), F.col("edge"), F.col("after")
    here, following = _char("word", at), _char("word", at + 1)
    goes_on = F.col("edited") & (edge == here) & (after == following)
    leaves = ~F.col("edited") & (edge != here)
    replaced = leaves & (at < length) & (edge != "") & (after == following)
    added = leaves & (edge != "") & (after == here)
    missing = leaves & (at < length) & (edge == following) & (after == _char("word", at + 2))
    moves = F.array(F.when(goes_on | replaced, at + 1), F.when(added, at), F.when(missing, at + 2))
    return (
        states.join(edges, "node")
        .filter(goes_on | replaced | added | missing)
        .select("word", F.concat("node", "edge").alias("node"), F.explode(F.array_compact(moves)).alias("position"), F.lit(True).alias("edited"), "after")
        .select("word", "node", "position", "edited", (F.col("after") == "").alias("done"))
    )


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs ``word, near`` of long words, found by fingerprints of each word with one character left out."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = 0x9E3779B97F4A7C15
        for batch in batches:
            for number, word in zip(batch.column(0), batch.column(1), strict=True):
                symbols = np.frombuffer(word.as_py().encode("utf-32-le"), dtype="<u4").astype(np.uint64)
                powers = np.cumprod(np.full(len(symbols), base, dtype=np.uint64))
                before = np.concatenate([[np.uint64(0)], np.cumsum((symbols + np.uint64(1)) * powers)])
                shifted = np.concatenate([[np.uint64(0)], np.cumsum((symbols[1:] + np.uint64(1)) * powers[:-1])])
                without = before[:-1] + shifted[-1] - shifted
                prints = np.concatenate([before[-1:], without]).view(np.int64)
                columns = [pa.array([number.as_py()] * len(prints), pa.int64()), pa.array(np.arange(-1, len(symbols))), pa.array(prints)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "gap", "print"])

    named = words.select(F.xxhash64("word").alias("id"), "word")
    prints = named.mapInArrow(fingerprints, "id long, gap long, print long")
    other = prints.select(F.col("id").alias("other"), F.col("gap").alias("other_gap"), "print")
    same_gap = F.col("gap") == F.col("other_gap")
    one_whole = (F.col("gap") == -1) != (F.col("other_gap") == -1)
    pairs = prints.join(other, "print").filter((F.col("id") != F.col("other")) & (same_gap | one_whole))
    near = named.select(F.col("id").alias("other"), F.col("word").alias("near"))
    both = pairs.select("id", "other").distinct().join(named, "id").join(near, "other")
    return both.filter(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def near_words(words: DataFrame, longest: int = 40) -> DataFrame:
    """Every pair ``word, near`` of distinct words that differ by one added, missing or replaced character.

    Both orders of a pair are returned. Words of more than ``longest`` characters don't walk the trie, which would take
    a join for each character; they are found by fingerprints instead. Null and repeated words are ignored; an empty
    table gives an empty result. Each level is written under the session's shared folder.
    """
    spark, folder = words.sparkSession, new_run_dir(words.sparkSession, "near-words")
    known = words.select("word").filter("word is not null").distinct()
    short = known.filter(F.length("word") <= longest)
    backwards = short.select(F.reverse("word").alias("word"), F.lit(BACKWARDS).alias("trie"))
    short.select("word", F.lit(FORWARDS).alias("trie")).unionByName(backwards).write.parquet(f"{folder}/words")
    sided = spark.read.parquet(f"{folder}/words")
    lengths = sided.agg(F.min(F.length("word")).alias("low"), F.max(F.length("word")).alias("high")).first()
    long_words = known.filter(F.length("word") >= longest)
    pairs, levels, edited = _long_pairs(long_words), [], None
    if lengths.high is not None:
        for depth in range(lengths.low // 2, lengths.high + 1):
            levels.append(f"{folder}/level={depth}")
            _next_level(sided, edited, depth).write.parquet(levels[-1])
            edited = spark.read.parquet(levels[-1]).filter("not done").drop("done")
        found = spark.read.parquet(*levels).filter("done")

        found = found.select("word", F.left("node", F.lit(1)).alias("trie"), F.expr("substring(node, 2)").alias("near"))
        ordered = [F.when(F.col("trie") == BACKWARDS, F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")]
        pairs = pairs.unionByName(found.select(*ordered))
    return pairs.distinct()


def spelling_forms(counts: DataFrame, times: int = 10) -> DataFrame:
    """One row per word of ``word, n``: its usual form, if a near word is at least ``times`` as frequent.

    ``form`` is the most frequent near word, the smallest in code-point order on ties, and null if it is not frequent
    enough; ``form_n`` is its count. ``root`` is where following the forms ends, the word itself if it has none.
    ``n_near`` counts the near words. Words must be distinct. An empty table gives an empty result.
    """
    spark, folder = counts.sparkSession, new_run_dir(counts.sparkSession, "spelling")
    counts.write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    near_n = counts.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = near_words(counts).join(near_n, "near").groupBy("word").agg(F.count("near").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.minus_n") >= times * F.col("n")
    counts.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.minus_n")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")

    # Counts grow at least ``times``-fold with every step, so a chain of forms is short; each round doubles the steps.
    most = counts.agg(F.max("n")).first()[0] or 1
    steps, reach = 1, 1
    while times**steps <= most:
        steps += 1
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while reach < steps:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        reach *= 2
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
