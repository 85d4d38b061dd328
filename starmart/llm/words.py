"""Fast word fingerprints of whole Arrow batches of texts.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Each word gets a 64-bit
fingerprint computed for all words of a batch at once: bytes are mapped to
fixed random numbers, and a running sum of ``value * P**position`` gives the
hash of any span by one subtraction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_SPAN = 1 << 18
_LONGEST = 1 << 16

_VALUES = np.random.default_rng(1).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_P = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(_SPAN + _LONGEST + 1, _P, dtype=np.uint64))
_INVERSES = np.cumprod(np.full(_SPAN + 1, pow(_P, -1, 2**64), dtype=np.uint64))
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit affects every output bit."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each; a null is an empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), bounds


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows ``(first, last + 1, bytes, offsets)`` holding about ``most`` bytes, so temporaries stay small."""
    if len(texts) == 0:
        return
    data, bounds = text_buffer(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, side="right")) - 1)
        yield row, end, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (plus the total)."""
    inside = _IN_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    some = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[some] |= inside[some]
    final = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    last[final] |= inside[final]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit fingerprint of each span; ``fold_case`` treats A-Z as a-z."""
    values = _FOLDED if fold_case else _VALUES
    out = np.empty(len(starts), dtype=np.uint64)
    low = 0
    while low < len(starts):
        base = starts[low]
        high = max(low + 1, int(np.searchsorted(starts, base + _SPAN)))
        stop = min(int(ends[high - 1]), int(base) + _SPAN + _LONGEST)
        running = np.zeros(stop - base + 1, dtype=np.uint64)
        np.cumsum(values[data[base:stop]] * _POWERS[: stop - base], out=running[1:])
        s, e = starts[low:high] - base, np.minimum(ends[low:high], stop) - base
        out[low:high] = mix((running[e] - running[s]) * _INVERSES[s] + (e - s).astype(np.uint64))
        low = high
    for i in np.flatnonzero(ends - starts > _LONGEST):
        span = data[starts[i] : ends[i]].tobytes()
        digest = hashlib.blake2b(span.lower() if fold_case else span, digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def word_hashes(texts: pa.Array, fold_case: bool = False) -> Iterator[np.ndarray]:
    """For each text in order, the fingerprints of its words."""
    for _, _, data, offsets in slices(texts):
        starts, ends, firsts = word_spans(data, offsets)
        hashes = hash_spans(data, starts, ends, fold_case)
        for a, b in zip(firsts[:-1], firsts[1:], strict=True):
            yield hashes[a:b]
