"""Text quality by a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one table per feature and one per chosen pair of features. Boosting visits the
features in turn, over and over, and adds a small step of a shallow tree fitted to what the sum still gets wrong.
Scoring a text is a few table lookups and additions, so every score can be read off the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import hash_spans, mix, slices, word_spans

FEATURES = (
    "log_words",
    "mean_word_length",
    "symbols",
    "bars",
    "exclamations",
    "upper_case",
    "digits",
    "stops",
    "same_as_previous_word",
    "distinct_words",
    "repeated_triples",
    "repeated_lines",
)


def _among(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=np.uint8)
    table[list(characters)] = 1
    return table


_UPPER = _among(bytes(range(ord("A"), ord("Z") + 1)))
_LETTER = _UPPER | _among(bytes(range(ord("a"), ord("z") + 1)))
_CLASSES = (_among(b"#*$%&<>@^~=+_{}[]\\"), _among(b"|"), _among(b"!?"), _UPPER, _among(b"0123456789"), _among(b".,;:"))


def _repeated(items: np.ndarray) -> float:
    """Share of the items that equal another one."""
    if len(items) < 2:
        return 0.0
    items = np.sort(items)
    same = items[1:] == items[:-1]
    return float((np.append(same, False) | np.insert(same, 0, False)).mean())


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each text; null and empty texts have zeros."""
    rows = []
    for first, end, data, offsets in slices(texts):
        out = np.zeros((end - first, len(FEATURES)))
        starts, ends, firsts = word_spans(data, offsets)
        words = hash_spans(data, starts, ends)
        count = np.diff(firsts)
        some = np.maximum(count, 1)
        in_words = np.append(0, np.cumsum(ends - starts))
        out[:, 0] = np.log1p(count)
        out[:, 1] = (in_words[firsts[1:]] - in_words[firsts[:-1]]) / some

        def within(table: np.ndarray, data: np.ndarray = data, offsets: np.ndarray = offsets) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(table[data], dtype=np.int64))[offsets])

        letters = np.maximum(within(_LETTER), 1)
        for k, table in enumerate(_CLASSES):
            out[:, 2 + k] = within(table) / (letters if table is _UPPER else some)
        breaks = np.flatnonzero(data == ord("\n"))
        for row in range(end - first):
            own = words[firsts[row] : firsts[row + 1]]
            if len(own) == 0:
                continue
            out[row, 8] = (own[1:] == own[:-1]).sum() / len(own)
            out[row, 9] = len(np.unique(own)) / len(own)
            triples = mix(mix(own[:-2]) + own[1:-1]) + own[2:]
            out[row, 10] = _repeated(triples)
            cuts = breaks[np.searchsorted(breaks, offsets[row]) : np.searchsorted(breaks, offsets[row + 1])]
            lines_start, lines_end = np.append(offsets[row], cuts + 1), np.append(cuts, offsets[row + 1])
            full = lines_end - lines_start > 1
            out[row, 11] = _repeated(hash_spans(data, lines_start[full], lines_end[full]))
        rows.append(out)
    return np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))


@dataclass(frozen=True)
class AdditiveModel:
    """Log odds as a base value plus one table entry per feature and per pair of features."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(features), self.base)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, features[:, k], side="right")]
        coarse = [np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(self.pair_edges)]
        for i, j, table in self.pairs:
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def _best_cut(grad: np.ndarray, weight: np.ndarray, smooth: float = 1.0) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two."""
    g, h = np.cumsum(grad), np.cumsum(weight)
    if len(g) < 2:
        return 0.0, 0
    left_g, left_h = g[:-1], h[:-1]
    right_g, right_h = g[-1] - left_g, h[-1] - left_h
    gain = left_g**2 / (left_h + smooth) + right_g**2 / (right_h + smooth) - g[-1] ** 2 / (h[-1] + smooth)
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _tree(grad: np.ndarray, weight: np.ndarray, depth: int = 2, smooth: float = 1.0) -> np.ndarray:
    """Leaf values, per bin, of a shallow tree over a row of bins."""
    gain, cut = _best_cut(grad, weight) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(grad), grad.sum() / (weight.sum() + smooth))
    return np.concatenate((_tree(grad[:cut], weight[:cut], depth - 1), _tree(grad[cut:], weight[cut:], depth - 1)))


def _plane_tree(grad: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of a tree that cuts a plane of bins by one feature and each side by the other."""
    best, cut = _best_cut(grad.sum(axis=1), weight.sum(axis=1))
    if best <= 0:
        return 0.0, np.zeros_like(grad)
    values = np.empty_like(grad)
    for side in (slice(None, cut), slice(cut, None)):
        g, h = grad[side].sum(axis=0), weight[side].sum(axis=0)
        best += max(0.0, _best_cut(g, h)[0])
        values[side] = _tree(g, h, depth=1)
    return best, values


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, rounds: int = 120, pairs: int = 4, rate: float = 0.15, bins: int = 48
) -> AdditiveModel:
    """Boost the tables of single features, then those of the ``pairs`` pairs that explain most of what is left."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    edges = [_edges(c, bins) for c in features.T]
    pair_edges = [_edges(c, 8) for c in features.T]
    binned = [np.searchsorted(e, c, side="right") for e, c in zip(edges, features.T, strict=True)]
    coarse = [np.searchsorted(e, c, side="right") for e, c in zip(pair_edges, features.T, strict=True)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(labels), base)

    def wrong() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return labels - p, p * (1 - p)

    def plane(i: int, j: int, grad: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shape = len(pair_edges[i]) + 1, len(pair_edges[j]) + 1
        cell = coarse[i] * shape[1] + coarse[j]
        return tuple(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (grad, weight))

    for _ in range(rounds):
        for k, table in enumerate(tables):
            grad, weight = (np.bincount(binned[k], x, len(table)) for x in wrong())
            step = rate * _tree(grad, weight)
            table += step
            total += step[binned[k]]
    left = wrong()
    gains = {(i, j): _plane_tree(*plane(i, j, *left))[0] for i, j in combinations(range(features.shape[1]), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    planes = {(i, j): np.zeros((len(pair_edges[i]) + 1, len(pair_edges[j]) + 1)) for i, j in chosen}
    for _ in range(rounds // 2):
        for (i, j), table in planes.items():
            step = rate * _plane_tree(*plane(i, j, *wrong()))[1]
            table += step
            total += step[coarse[i], coarse[j]]
    return AdditiveModel(base, edges, tables, pair_edges, [(i, j, t) for (i, j), t in planes.items()])


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    most_rows: int = 20_000,
) -> AdditiveModel:
    """Fit the model on at most ``most_rows`` labelled documents, chosen by a hash of their id.

    Only their features, twelve numbers a document, reach the driver. Labels other than 0 and 1 and rows without an id
    are not used. Without any labelled document the model gives every text the same score.
    """
    chosen = (
        labels.select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("label"))
        .filter("label_id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("label_id"), "label_id", "label")
        .limit(most_rows)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_features(batch.column(1))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["label", "features"])

    rows = (
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .join(F.broadcast(chosen), F.col("id") == F.col("label_id"))
        .select("label", "text")
        .mapInArrow(measure, "label int, features array<double>")
        .orderBy("features", "label")
        .toPandas()
    )
    features = np.array(rows["features"].tolist(), dtype=float).reshape(len(rows), len(FEATURES))
    if len(rows) == 0:
        features = np.zeros((1, len(FEATURES)))
    return fit_additive_model(features, rows["label"].to_numpy(float) if len(rows) else np.ones(1))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Chance that a text is of good quality, from 0 to 1; null counts as an empty text, which has a score too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_features(texts)))

    return score(text)
