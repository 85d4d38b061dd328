"""Number of greedy longest-match word pieces of each text, without building the pieces.

The vocabulary becomes a trie with failure links. A link says where matching goes on when the next byte has no edge,
and how many pieces are complete by then. So a word is read once, byte by byte, and only a counter changes.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.byte_pairs import read_ranks

_MOST_KNOWN = 500_000


class PieceCounter(dict):
    """Counts pieces of words; counts of recent short words are remembered.

    Tokens that begin with a space start a word, all others continue one. ``count`` is None for a word that the
    vocabulary cannot spell.
    """

    def __init__(self, tokens: Iterator[bytes]):
        super().__init__()
        self.edges: dict[int, int] = {}
        ends = {0: False}
        for token in tokens:
            node = 0
            for byte in token:
                node = self.edges.setdefault(node << 8 | byte, len(ends))
                ends.setdefault(node, False)
            ends[node] = node != 0
        self.links: list[int | None] = [None] * len(ends)
        self.popped = [0] * len(ends)
        children: dict[int, list[tuple[int, int]]] = {}
        for edge, child in self.edges.items():
            children.setdefault(edge >> 8, []).append((edge & 255, child))
        waiting = deque([0])
        while waiting:
            node = waiting.popleft()
            for byte, child in children.get(node, ()):
                waiting.append(child)
                if ends[child]:
                    self.links[child], self.popped[child] = 0, 1
                    continue
                at, popped = self.links[node], self.popped[node]
                while at is not None and (at << 8 | byte) not in self.edges:
                    popped += self.popped[at]
                    at = self.links[at]
                if at is not None:
                    self.links[child], self.popped[child] = self.edges[at << 8 | byte], popped

    def count(self, word: bytes) -> int | None:
        """Pieces of ``word``, read with a space before it."""
        node, pieces = 0, 0
        for byte in b" " + word:
            while (after := self.edges.get(node << 8 | byte)) is None:
                pieces += self.popped[node]
                node = self.links[node]
                if node is None:
                    return None
            node = after
        while node:
            pieces += self.popped[node]
            node = self.links[node]
        return pieces if node == 0 else None

    def __missing__(self, word: bytes) -> int:
        pieces = self.count(word)
        pieces = 1 if pieces is None else pieces
        if len(word) <= 64:
            if len(self) >= _MOST_KNOWN:
                self.clear()
            self[word] = pieces
        return pieces


@lru_cache(maxsize=1)
def _counter(content: bytes) -> PieceCounter:
    return PieceCounter(read_ranks(content))


def count_pieces(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``<id_col>, n_words, n_pieces``.

    Words are runs of characters other than ASCII white space. A word that the vocabulary cannot spell counts as one
    piece. Null and empty texts have no words. Rows without an id and repeated rows are counted like any others; other
    columns are ignored; an empty table gives an empty result.
    """
    with open(rank_file, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _counter(vocabulary.value)
        for batch in batches:
            n_words, n_pieces = [], []
            for text in batch.column(1):
                words = text.as_py().split()
                n_words.append(len(words))
                n_pieces.append(sum(map(pieces.__getitem__, words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_pieces, pa.int64())],
                [id_col, "n_words", "n_pieces"],
            )

    kind = texts.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(count, f"`{id_col}` {kind}, n_words long, n_pieces long")
