"""Byte-level BPE over whole corpora: each distinct word is encoded once, however often it occurs.

Texts are split into words by the tokenizer's pattern. Input splits are cut into blocks of a fixed number of bytes. The
distinct words of every block meet in one shuffle by word, where each is encoded once. The ids travel back to the block
they came from, and its texts are put together there word by word, in order. No task holds more than one block. Decoding looks every id up in the table of token bytes.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORDS = regex.compile(PATTERN)
_WIDE_GAP = re.compile(r" (?:\s|(?<=\s ))")
_PACK_BYTES = 4 << 20
_PACKS_PER_BLOCK = 4
_MOST_PARTS = 50_000
_MOST_WORDS = 200_000
_MOST_PLACES = 1000
#: More than there are input splits, and a prime, so that the blocks of all splits are dealt out evenly.
_SPLITS = 1_000_003


@lru_cache(maxsize=1)
def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: a base64 token and a number on each line."""
    pairs = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@lru_cache(maxsize=1)
def _word_encoder(content: bytes) -> Callable[[str], bytes]:
    """Encode one word to its ids as little-endian unsigned 32-bit integers."""
    whole = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=read_ranks(content), special_tokens={})
    return lambda word: np.array(whole.encode_ordinary(word), dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def _token_table(content: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(content).items()}


def _decoded(ids: pa.Array, content: bytes) -> pa.Array:
    """The bytes that arrays of ids stand for; null ids give null."""
    token = _token_table(content)
    found = (np.frombuffer(x.as_buffer(), dtype="<u4").tolist() if x.is_valid else None for x in ids)
    return pa.array((None if x is None else b"".join(map(token.__getitem__, x)) for x in found), pa.binary())


class _Parts(dict):
    """Results for the parts of a text between single spaces, worked out once for each distinct part.

    The pattern never matches across a single space between two other characters, except that the space begins the
    match. So a part with its leading space can be split on its own.
    """

    def __init__(self, work: Callable[[list[str]], object]):
        super().__init__()
        self.work = work

    def __missing__(self, part: str) -> object:
        if len(self) >= _MOST_PARTS:
            self.clear()
        self[part] = found = self.work(_WORDS.findall(" " + part))
        return found


def _single_spaced(text: str) -> bool:
    """Whether every space stands between two characters that are no white space."""
    return not (text[:1] == " " or text[-1:] == " " or _WIDE_GAP.search(text))


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _rows(block: int, places: list[int], packs: list[bytes]) -> pa.RecordBatch:
    """Packs from or for the texts of ``block``; ``place`` says where they go next, or in which order they are read."""
    columns = [pa.array([block] * len(packs), pa.int64()), pa.array(places, pa.int32()), pa.array(packs, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["block", "place", "pack"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of an input split in packs of some megabytes, with the number of the block that each pack belongs to.

    A row's place depends only on the size of the texts before it, so two readings of a split are cut alike.
    """
    before = 0
    for batch in batches:
        if not len(batch):
            continue
        ends = before + np.cumsum(pc.binary_length(batch.column("text")).to_numpy().astype(np.int64))
        packs = np.concatenate([[before], ends[:-1]]) // _PACK_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(packs)) + 1).tolist(), len(batch)]
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            yield batch.column("split")[0].as_py() + _SPLITS * (int(packs[low]) // _PACKS_PER_BLOCK), batch.slice(low, high - low)
        before = int(ends[-1])


def _distinct_words(batches: Iterator[pa.RecordBatch], places: int) -> Iterator[pa.RecordBatch]:
    """The distinct words of each block, dealt by a checksum so that equal words of all blocks meet."""
    for block, packs in groupby(_cut(batches), key=itemgetter(0)):
        words: set[str] = set()
        spaced: set[str] = set()
        for _, pack in packs:
            for text in map(pa.StringScalar.as_py, pack.column("text")):
                if _single_spaced(text):
                    first, *rest = text.split(" ")
                    words.update(_WORDS.findall(first))
                    spaced.update(rest)
                else:
                    words.update(_WORDS.findall(text))
        for part in spaced:
            words.update(_WORDS.findall(" " + part))
        dealt: list[list[str]] = [[] for _ in range(places)]
        for word in sorted(words):
            dealt[zlib.crc32(word.encode()) % places].append(word)
        for place, own in enumerate(dealt):
            if own:
                yield _rows(block, [place], [_packed(pa.RecordBatch.from_arrays([pa.array(own, pa.string())], ["word"]))])


def _text_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of an input split with their ids, some megabytes to a pack."""
    for block, pack in _cut(batches):
        yield _rows(block, [1], [_packed(pack.select(["id", "text"]))])


def encode_texts(
    docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """One row per document: ``<id_col>, n_tokens, ids``, the ids as little-endian unsigned 32-bit integers.

    With ``decode``, a column ``decoded`` holds what the ids stand for, as ``decode_ids`` gives it, without sending the
    ids to a second Python worker.

    ``rank_file`` is a path the driver can open; its content, a vocabulary of fixed size, is broadcast. No text is ever
    read as a special token. Null and empty texts have no ids. Rows without an id and repeated rows are encoded like
    any others. Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    with open(rank_file, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    texts = docs.select(
        F.spark_partition_id().alias("split"),
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    kind = texts.schema["id"].dataType.simpleString()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = min(parts, _MOST_PLACES)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _word_encoder(vocabulary.value)
        known: dict[str, bytes] = {}
        for batch in batches:
            for block, pack in zip(batch.column(0), batch.column(2), strict=True):
                words = pa.ipc.open_stream(pack.as_buffer()).read_all().column(0)
                ids = []
                if len(known) > _MOST_WORDS:
                    known.clear()
                for word in words.to_pylist():
                    found = known.get(word)
                    if found is None:
                        known[word] = found = encode(word)
                    ids.append(found)
                table = pa.RecordBatch.from_arrays([words.combine_chunks(), pa.array(ids, pa.binary())], ["word", "ids"])
                yield _rows(block.as_py(), [0], [_packed(table)])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _word_encoder(vocabulary.value)
        known: dict[str, bytes] = {}

        def join(words: list[str]) -> bytes:
            # A word can be missing only if a lost split was read again in another cut; it is then encoded here.
            return b"".join([known.get(w) or encode(w) for w in words])

        spaced, block = _Parts(join), None
        for batch in batches:
            for number, place, pack in zip(*batch.columns, strict=True):
                if number.as_py() != block:
                    block = number.as_py()
                    known.clear()
                    spaced.clear()
                table = pa.ipc.open_stream(pack.as_buffer()).read_all()
                if place.as_py() == 0:
                    known.update(zip(table.column(0).to_pylist(), table.column(1).to_pylist(), strict=True))
                    continue
                ids = []
                for text in map(pa.StringScalar.as_py, table.column(1)):
                    if _single_spaced(text):
                        first, *rest = text.split(" ")
                        ids.append(join(_WORDS.findall(first)) + b"".join(map(spaced.__getitem__, rest)))
                    else:
                        ids.append(join(_WORDS.findall(text)))
                sizes = pa.array([len(x) // 4 for x in ids], pa.int64())
                names = table.column(0).combine_chunks()
                columns = [names, sizes, pa.array(ids, pa.binary())]
                if decode:
                    columns.append(_decoded(columns[-1], vocabulary.value))
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "ids", "decoded"][: len(columns)])

    columns = "block long, place int, pack binary"
    return (
        texts.select("split", "text")
        .mapInArrow(lambda batches: _distinct_words(batches, places), columns)
        .repartitionById(places, F.col("place"))
        .mapInArrow(encode_words, columns)
        .union(texts.mapInArrow(_text_packs, columns))
        .repartitionById(parts, F.pmod("block", F.lit(parts)).cast("int"))
        .sortWithinPartitions("block", "place")
        .mapInArrow(assemble, f"id {kind}, n_tokens long, ids binary" + ", decoded binary" * decode)
        .withColumnRenamed("id", id_col)
    )


def decode_ids(encoded: DataFrame, rank_file: str, ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the bytes that the ids of ``ids_col`` stand for, as column ``to``; null ids give null.

    The bytes are those of the encoded text. Other columns stay as they are; ``to`` must not be one of them.
    """
    spark = encoded.sparkSession
    with open(rank_file, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        return _decoded(ids, vocabulary.value)

    return encoded.withColumn(to, decoded(F.col(ids_col)))
