"""Near-duplicate documents by similarity sketches, banding and exact verification.

1. Every text becomes a set of word shingles and a sketch of that set. The sketch places the hashed shingles in bins,
   round after round, until no bin is empty, which costs little more than one pass over the set and keeps the share of
   equal coordinates close to the Jaccard similarity.
2. Texts with equal sets share one representative. The sketches of representatives are cut into bands; texts that
   agree in a whole band are candidates.
3. Candidates are compared on their full sets. In each bucket all members are first compared with one of them, which
   settles most groups. Members still apart are then held against the rest of their group in blocks, so a large group
   never becomes a list of all its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.words import mix, word_hashes
from starmart.session import ensure_checkpoint_dir

_EMPTY = np.uint64(2**64 - 1)
_LOW = np.uint64(2**32 - 1)
_HALF = np.uint64(32)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; fewer words count as one run, no word gives no run."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        runs = mix(runs * _STEP + words[k : len(words) - width + 1 + k])
    return np.unique(runs)


def similarity_sketch(items: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates of a non-empty set; two sets agree in about as large a share as their Jaccard similarity.

    In round ``i`` every item falls in a random bin with a random value, and a bin keeps the smallest value of the
    first round that reached it. After ``size`` rounds each bin still empty takes the smallest value of a round of its
    own, so no coordinate stays empty.
    """
    sketch = np.full(size, _EMPTY, dtype=np.uint64)
    done = 0
    step = max(1, math.ceil(size * (math.log(size) + 1) / len(items)))
    while done < size:
        rounds = np.arange(done, min(size, done + step), dtype=np.uint64)
        hashed = mix(items[None, :] + mix(rounds + _STEP)[:, None])
        bins = ((hashed >> _HALF) * np.uint64(size)) >> _HALF
        values = (rounds << _HALF)[:, None] | (hashed & _LOW)
        np.minimum.at(sketch, bins.ravel().astype(np.int64), values.ravel())
        done += step
        if not (sketch == _EMPTY).any():
            return sketch
    for k in np.flatnonzero(sketch == _EMPTY):
        own = np.uint64(size + k)
        sketch[k] = (own << _HALF) | (mix(items + mix(own + _STEP)) & _LOW).min()
    return sketch


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One key per band of consecutive coordinates."""
    keys = np.arange(bands, dtype=np.uint64)
    for column in sketch.reshape(bands, -1).T:
        keys = mix(keys * _STEP + column)
    return keys.view(np.int64)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    bands: int = 36,
    rows: int = 6,
) -> DataFrame:
    """One row per document: ``<id_col>, n_shingles, component_id, kept``.

    Two documents are linked when ``100 * shared shingles >= percent * all shingles`` of both; A-Z count as a-z.
    ``component_id`` is the smallest id that links can reach, and the document with that id is kept.

    ``rows`` coordinates in each of ``bands`` bands find a pair at similarity 0.8 with a chance above 0.99998.

    Null, empty and blank texts have no shingles and link with nothing. A row without an id links with nothing and is
    kept with a null component. Rows that share an id share their links, found on the last of their texts in order.
    Other columns are ignored; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, keys = [], [], []
            for words in word_hashes(batch.column(1), fold_case=True):
                items = shingle_set(words, width)
                sizes.append(len(items))
                prints.append(hashlib.blake2b(items, digest_size=16).digest() if len(items) else None)
                keys.append(band_keys(similarity_sketch(items, bands * rows), bands) if len(items) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n", "print", "keys"],
            )

    sketched = texts.mapInArrow(sketches, f"id {kind}, n long, print binary, keys array<long>").checkpoint()
    named = sketched.filter("id is not null and n > 0")
    equal = named.groupBy("print").agg(F.min("id").alias("first"), F.first("n").alias("n"), F.first("keys").alias("keys"))
    equal = equal.checkpoint()

    banded = equal.select("first", "n", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").count().filter("count > 1").select("key")
    members = banded.join(shared, "key").checkpoint()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [shingle_set(words, width).tobytes() for words in word_hashes(batch.column(1), fold_case=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(items, pa.binary())], ["id", "items"])

    wanted = members.select(F.col("first").alias("id")).distinct()
    chosen = texts.join(wanted, "id", "left_semi").groupBy("id").agg(F.max("text").alias("text"))
    items = chosen.mapInArrow(sets, f"id {kind}, items binary").checkpoint()

    labels = wanted.select("id", F.col("id").alias("label")).checkpoint()
    for find in (_pivot_links, _block_links):
        placed = members.join(labels, members["first"] == labels["id"]).select("key", "id", "n", "label")
        links = find(placed, labels, items, percent).checkpoint()
        if not links.isEmpty():
            merged = connected_components(links)
            labels = (
                labels.join(merged, labels["label"] == merged["node"], "left")
                .select("id", F.coalesce("component", "label").alias("label"))
                .checkpoint()
            )

    groups = equal.join(labels, equal["first"] == labels["id"], "left").select(
        "print", F.coalesce("label", "first").alias("component")
    )
    alone = F.coalesce("component", "id")
    return sketched.join(groups, "print", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), alone).alias("component_id"),
        F.coalesce(F.col("id") == alone, F.lit(True)).alias("kept"),
    )


def _pivot_links(placed: DataFrame, labels: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between labels, found by comparing the members of each bucket with one of them."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                both = np.concatenate((np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)))
                both.sort(kind="stable")
                same = int((both[1:] == both[:-1]).sum())
                keep.append(100 * same >= percent * (len(both) - same))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    pivots = placed.groupBy("key").agg(F.min(F.struct("id", "n", "label")).alias("p"))
    alike = (F.col("n") * 100 >= F.col("p.n") * percent) & (F.col("p.n") * 100 >= F.col("n") * percent)
    pairs = placed.join(pivots, "key").filter((F.col("label") != F.col("p.label")) & alike)
    kind = labels.schema["label"].dataType.simpleString()
    return (
        pairs.select("id", F.col("p.id").alias("pivot"), F.col("label").alias("a"), F.col("p.label").alias("b"))
        .distinct()
        .join(items.withColumnRenamed("items", "x"), "id")
        .join(items.select(F.col("id").alias("pivot"), F.col("items").alias("y")), "pivot")
        .select("a", "b", "x", "y")
        .mapInArrow(compare, f"a {kind}, b {kind}")
        .distinct()
    )


def _block_links(
    placed: DataFrame, labels: DataFrame, items: DataFrame, percent: int, block_rows: int = 2048
) -> DataFrame:
    """Links ``(a, b)`` between labels that still share a bucket.

    In each bucket the texts outside its commonest label are the open ones. They are gathered under that label in
    blocks of about ``block_rows``, and every text of the label, and every open one, is held against a whole block at
    once. So the rows grow with the size of a group, not with its square, and a task holds one block at a time.
    """
    commonest = (
        placed.groupBy("key", "label")
        .count()
        .groupBy("key")
        .agg(F.max(F.struct("count", "label"))["label"].alias("main"), F.count("label").alias("labels"))
        .filter("labels > 1")
    )
    open_rows = placed.join(commonest, "key").filter("label != main").select("main", "id", "label").distinct().checkpoint()
    blocks = open_rows.groupBy("main").agg(F.ceil(F.count("id") / block_rows).alias("blocks"))
    asked = open_rows.join(blocks, "main").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    settled = labels.join(blocks, labels["label"] == blocks["main"]).select("main", "id", "label", "blocks")
    every = open_rows.join(blocks, "main").unionByName(settled)
    every = every.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    columns = ["main", "block", "turn", "label", "items"]
    rows = asked.withColumn("turn", F.lit(0)).unionByName(every.withColumn("turn", F.lit(1)))
    kind = labels.schema["label"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, block = None, _Block(percent)
        for batch in batches:
            found: list[tuple] = []
            for main, number, turn, label, packed in zip(*batch.columns, strict=True):
                if (main.as_py(), number.as_py()) != group:
                    group, block = (main.as_py(), number.as_py()), _Block(percent)
                own = np.frombuffer(packed.as_buffer(), np.uint64)
                if turn.as_py() == 0:
                    block.add(label.as_py(), own)
                else:
                    found += block.links(label.as_py(), own)
            ends = [pa.array([x[k] for x in found], batch.column(3).type) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return (
        rows.join(items, "id")
        .select(columns)
        .repartition("main", "block")
        .sortWithinPartitions("main", "block", "turn")
        .mapInArrow(compare, f"a {kind}, b {kind}")
        .distinct()
    )


class _Block:
    """Sets that other sets are held against, all at once."""

    def __init__(self, percent: int):
        self.percent = percent
        self.labels: list = []
        self.sets: list[np.ndarray] = []
        self.root: dict = {}
        self.items: np.ndarray | None = None

    def add(self, label: object, own: np.ndarray) -> None:
        self.labels.append(label)
        self.sets.append(own.copy())

    def _find(self, label: object) -> object:
        while (up := self.root.get(label, label)) != label:
            self.root[label] = self.root.get(up, up)
            label = up
        return label

    def links(self, label: object, own: np.ndarray) -> list[tuple]:
        """Links of ``own`` to sets of the block, without those that follow from earlier ones."""
        if self.items is None:
            self.sizes = np.array([len(x) for x in self.sets])
            items = np.concatenate(self.sets)
            order = np.argsort(items, kind="stable")
            self.items, self.owners = items[order], np.repeat(np.arange(len(self.sets)), self.sizes)[order]
            self.sets = []
        low, high = (np.searchsorted(self.items, own, side) for side in ("left", "right"))
        runs = high - low
        at = np.arange(runs.sum()) + np.repeat(low - np.cumsum(runs) + runs, runs)
        same = np.bincount(self.owners[at], minlength=len(self.sizes))
        out = []
        for k in np.flatnonzero(100 * same >= self.percent * (self.sizes + len(own) - same)):
            a, b = self._find(self.labels[k]), self._find(label)
            if a != b:
                self.root[a] = b
                out.append((self.labels[k], label))
        return out
