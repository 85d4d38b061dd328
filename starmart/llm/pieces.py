"""Subword pieces of a merge-type vocabulary, as the sentencepiece library makes them.

A text is a row of single characters at first. An agenda holds every pair of neighbours that forms a piece, best score
first and leftmost on ties; merging the best pair puts its new neighbours on the agenda, until none is left. Characters
outside the vocabulary become one piece for each UTF-8 byte. No piece holds both letters and other characters, so each
distinct run of either is worked out on its own and recent ones are remembered.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

SPACE = "▁"
_MOST_PARTS = 400_000
_MOST_HELD = 6_000_000
_LONGEST_KEPT = 64
_SLICE_BYTES = 4 << 20

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


#: Parts of a text that no piece reaches beyond: letters, a digit or other characters, with the spaces before them.
_LETTER = r"[^\W\d_²³¹]"
_PART = re.compile(rf" *(?:{_LETTER}+|\d|(?:[^\w ]|[_²³¹])+)| +")


class PieceVocabulary(dict):
    """Ids of the pieces of a part of a text, as little-endian 32-bit integers; recent short parts are remembered."""

    def __init__(self, content: bytes):
        super().__init__()
        model = ModelProto.FromString(content)
        kinds = ModelProto.SentencePiece
        rules = model.normalizer_spec
        normal = {p.piece.replace(SPACE, " "): i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        if (
            model.trainer_spec.model_type != 2
            or not model.trainer_spec.byte_fallback
            or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or not rules.add_dummy_prefix
            or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
            or not all(map(_PART.fullmatch, normal))
        ):
            raise ValueError("The vocabulary must merge pairs within words, fall back to bytes and leave characters as they are")
        self.words: dict[str, bytes] = {}
        self.held = 0
        self.library = SentencePieceProcessor(model_proto=content)
        self.ids = normal
        self.penalties = {piece: -model.pieces[i].score for piece, i in normal.items()}
        self.byte_ids = [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]
        #: What each id stands for; control pieces stand for nothing.
        self.bytes = [b""] * len(model.pieces)
        for piece, i in normal.items():
            self.bytes[i] = piece.encode()
        for byte, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([byte])
        self.word_starts = {i for piece, i in normal.items() if piece.startswith(" ")}
        self.bytes[model.trainer_spec.unk_id] = model.trainer_spec.unk_surface.encode()

    def merged(self, part: str) -> list[str]:
        """The pieces of a part."""
        penalty, pieces = self.penalties.get, list(part)
        end = len(pieces)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        pairs = enumerate(map(add, pieces, pieces[1:]))
        agenda = [(found, left, left + 1, both) for left, both in pairs if (found := penalty(both)) is not None]
        heapify(agenda)
        while agenda:
            _, left, right, both = heappop(agenda)
            # A side that has been merged since is empty or longer.
            if not pieces[left] or not pieces[right] or len(pieces[left]) + len(pieces[right]) != len(both):
                continue
            pieces[left], pieces[right] = both, ""
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                longer = both + pieces[following]
                if (found := penalty(longer)) is not None:
                    heappush(agenda, (found, left, following, longer))
            if (previous := before[left]) >= 0:
                longer = pieces[previous] + both
                if (found := penalty(longer)) is not None:
                    heappush(agenda, (found, previous, left, longer))
        return [p for p in pieces if p]

    def __missing__(self, part: str) -> bytes:
        ids: list[int] = []
        for piece in self.merged(part):
            known = self.ids.get(piece)
            if known is None:
                ids += [self.byte_ids[b] for b in piece.encode()]
            else:
                ids.append(known)
        found = pack(f"<{len(ids)}i", *ids)
        if len(part) <= _LONGEST_KEPT:
            if len(self) >= _MOST_PARTS:
                self.clear()
            self[part] = found
        return found

    def _learn(self, words: set[str]) -> None:
        """Work out words that stand between single spaces, and compare their ids with those of the library."""
        if self.held > _MOST_HELD:
            self.words.clear()
            self.held = 0
        new = [word for word in words if word not in self.words]
        for word, expected in zip(new, self.library.encode(new, num_threads=1), strict=True):
            self.words[word] = found = b"".join(map(self.__getitem__, _PART.findall(" " + word)))
            self.held += len(word)
            if found != pack(f"<{len(expected)}i", *expected):
                raise ValueError(f"The sentencepiece library has other ids for {word[:100]!r}")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, each of which reads as if a space stood before it.

        Every word is checked against the sentencepiece library when it is new. Texts with other than single spaces are
        checked whole.
        """
        spaced = [text.replace(SPACE, " ") for text in texts]
        plain = [not ("  " in text or text[:1] == " " or text[-1:] == " ") for text in spaced]
        words: set[str] = set()
        for text, single in zip(spaced, plain, strict=True):
            if single and text:
                words.update(text.split(" "))
        self._learn(words)
        ids = []
        for text, single in zip(spaced, plain, strict=True):
            if single:
                ids.append(b"".join(map(self.words.__getitem__, text.split(" "))) if text else b"")
                continue
            ids.append(b"".join(map(self.__getitem__, _PART.findall(" " + text))))
            expected = self.library.encode(text)
            if ids[-1] != pack(f"<{len(expected)}i", *expected):
                raise ValueError(f"The sentencepiece library has other ids for the text {text[:100]!r}")
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for, without the space put before it; bytes that are no UTF-8 become U+FFFD."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="each_byte")
        first = next((i for i in ids.tolist() if self.bytes[i]), None)
        return text[1:] if first in self.word_starts else text


@lru_cache(maxsize=1)
def _vocabulary(content: bytes) -> PieceVocabulary:
    return PieceVocabulary(content)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a few megabytes."""
    for batch in batches:
        rows = max(1, _SLICE_BYTES * len(batch) // max(1, batch.nbytes))
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``<id_col>, n_tokens, ids, decoded``.

    ``ids`` are the piece ids of the whole text without begin and end ids, ``decoded`` is what they stand for. Ids are
    checked against the sentencepiece library, and a difference is an error. ``model_file`` is a path the driver can
    open; its content, a vocabulary of fixed size, is broadcast.

    Null and empty texts have no ids. Rows without an id and repeated rows are encoded like any others; other columns
    are ignored; an empty table gives an empty result.
    """
    with open(model_file, "rb") as file:
        content = file.read()
    PieceVocabulary(content)
    model = docs.sparkSession.sparkContext.broadcast(content)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model.value)
        for batch in _slices(batches):
            ids = [np.frombuffer(x, "<i4") for x in vocabulary.encode(batch.column("text").to_pylist())]
            decoded = list(map(vocabulary.decode, ids))
            ends = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
            columns = [batch.column("id"), pa.array(np.diff(ends)), lists, pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "ids", "decoded"])

    kind = texts.schema["id"].dataType.simpleString()
    encoded = texts.mapInArrow(encode, f"id {kind}, n_tokens long, ids array<int>, decoded string")
    return encoded.withColumnRenamed("id", id_col)
