"""Product quantization of vectors, exact and in whole numbers.

A vector is cut into equal parts, and each part is replaced by the index of its nearest codebook entry. Space is
divided into a grid of boxes. For every box that holds a part, the entries that can be nearest somewhere in the box are
found once and remembered: an entry is out if even its smallest distance to the box exceeds the largest distance of
another entry. Only the remaining entries are then measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
_ROWS = 2048
_MOST_BOXES = 50_000


class PartCodebook:
    """The entries of one part position, with the candidates of each grid box met so far."""

    def __init__(self, entries: np.ndarray, box: int):
        self.entries, self.box = entries, box
        self.candidates: dict[bytes, np.ndarray] = {}

    def _add_boxes(self, cells: np.ndarray) -> None:
        """Remember the entries that no other entry beats everywhere in the box, for each of ``cells``."""
        low = cells[:, None, :] * self.box
        to_low, to_high = low - self.entries, self.entries - (low + self.box - 1)
        nearest = np.maximum(np.maximum(to_low, to_high), 0)
        farthest = np.maximum(np.abs(to_low), np.abs(to_high))
        smallest, largest = (nearest**2).sum(axis=2), (farthest**2).sum(axis=2)
        for cell, keep in zip(cells, smallest <= largest.min(axis=1, keepdims=True), strict=True):
            self.candidates[cell.tobytes()] = np.flatnonzero(keep)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of every part, the lowest on ties, and its squared distance."""
        cells, cell_of = np.unique(parts // self.box, axis=0, return_inverse=True)
        if len(self.candidates) + len(cells) > _MOST_BOXES:
            self.candidates.clear()
        new = [i for i, cell in enumerate(cells) if cell.tobytes() not in self.candidates]
        if new:
            self._add_boxes(cells[new])
        listed = [self.candidates[cell.tobytes()] for cell in cells]
        sizes = np.array([len(x) for x in listed])
        begins = np.cumsum(sizes) - sizes
        # One line for every part and candidate of its box, part by part.
        own = sizes[cell_of.ravel()]
        first = np.cumsum(own) - own
        line = np.arange(own.sum()) - np.repeat(first - begins[cell_of.ravel()], own)
        entry = np.concatenate(listed)[line]
        distance = ((np.repeat(parts, own, axis=0) - self.entries[entry]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(distance, first)
        tied = np.where(distance == np.repeat(least, own), entry, len(self.entries))
        return np.minimum.reduceat(tied, first), least


def _whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    """``floor(256 * x)`` of vectors without nulls, as rows; far components are limited so that squares fit 64 bits."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    limit = isqrt(2**62 // size) // 2
    return np.clip(np.floor(values * SCALE), -limit, limit).astype(np.int64).reshape(-1, size)


def _measured(
    batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray], box: int, size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of a batch with their parts ``[row, part, component]``, codes and squared distances ``[row, part]``."""
    books = [PartCodebook(entries, box) for entries in codebooks]
    for whole in batches:
        for at in range(0, len(whole), _ROWS):
            batch = whole.slice(at, _ROWS)
            parts = _whole_numbers(batch.column("vector"), size).reshape(len(batch), len(books), -1)
            found = [book.nearest(parts[:, p]) for p, book in enumerate(books)]
            yield batch, parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, vector`` and, if there is one, ``label`` of rows whose vector has only finite components."""
    x = F.col(vector_col)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    label = F.col("label") if "label" in vectors.columns else F.lit(None).cast("int")
    return vectors.filter(x.isNotNull() & (F.size(x) > 0) & ~bad).select(
        F.col(id_col).alias("id"), x.cast("array<double>").alias("vector"), label.alias("label")
    )


def learn_codebooks(usable: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, box: int = 32) -> list[np.ndarray]:
    """One array ``[entry, component]`` for each part position; no more than ``parts * entries`` rows reach the driver.

    The codebooks start as the parts of the vectors with the smallest ids. In each round every part goes to its nearest
    entry, and an entry becomes the floor of the mean of its parts; an entry without parts stays.
    """
    first = [r.vector for r in usable.filter("id is not null").orderBy("id", "vector").limit(entries).collect()]
    if not first:
        return []
    size = len(first[0])
    first = [vector for vector in first if len(vector) == size]
    if size % parts:
        raise ValueError(f"Vectors of {size} components cannot be cut into {parts} equal parts")
    start = _whole_numbers(pa.array(first, pa.list_(pa.float64())), size).reshape(len(first), parts, -1)
    codebooks = [start[:, p] for p in range(parts)]
    same_size = usable.filter(F.size("vector") == size).select("vector")
    for _ in range(rounds):

        def totals(batches: Iterator[pa.RecordBatch], books: list[np.ndarray] = codebooks) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((parts, len(first)), dtype=np.int64)
            sums = np.zeros((parts, len(first), size // parts), dtype=np.int64)
            for _, values, codes, _ in _measured(batches, books, box, size):
                for p in range(parts):
                    np.add.at(sums[p], codes[:, p], values[:, p])
                    counts[p] += np.bincount(codes[:, p], minlength=len(first))
            part, entry = np.nonzero(counts)
            columns = [part, entry, counts[part, entry]]
            rows = pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), rows], ["part", "entry", "n", "sums"])

        sums = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(size // parts)]
        found = same_size.mapInArrow(totals, "part long, entry long, n long, sums array<long>")
        means = [book.copy() for book in codebooks]
        for row in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *sums).collect():
            means[row.part][row.entry] = [int(row[f"s{i}"]) // row.n for i in range(size // parts)]
        codebooks = means
    return codebooks


def encode_vectors(usable: DataFrame, codebooks: list[np.ndarray], box: int = 32) -> DataFrame:
    """``id, label, code, error``: two hex digits for each part, and the squared distance to the entries they name.

    A row without an id and repeated rows are encoded like any others. Vectors of another length than the codebooks
    are left out. Without codebooks the result is empty.
    """
    size = sum(book.shape[1] for book in codebooks)
    kinds = {f.name: f.dataType.simpleString() for f in usable.schema}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, codes, distances in _measured(batches, codebooks, box, size):
            hexed = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(hexed, pa.string()), pa.array(distances.sum(axis=1))],
                ["id", "label", "code", "error"],
            )

    same_size = usable.filter(F.size("vector") == size)
    return same_size.mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code string, error long")
