"""Words of whole Arrow batches as numpy arrays, for work inside Spark tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Words and word sequences are compared through 64-bit
hashes; callers that compare across documents combine two independent hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

FNV_START, FNV_PRIME = np.uint64(0xCBF29CE484222325), np.uint64(0x100000001B3)
STEP = 0x9E3779B97F4A7C15 | 1
STEP_BACK = pow(STEP, -1, 1 << 64)
LONG_WORD = 64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text begins (nulls are empty)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """``first[i]:first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: pa.Array, lower: bool = False, blank: np.ndarray = SPACE) -> Words:
    """Words of each text; ``lower`` folds A-Z only, and ``blank`` tells which bytes part words."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    word = np.concatenate([[False], ~blank[data], [False]])
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(word[1:-1] & (~word[:-2] | border[:-1]))
    ends = np.flatnonzero(word[1:-1] & (~word[2:] | border[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hash_spans(data, starts, ends))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per byte span."""
    clipped = np.minimum(ends - starts, LONG_WORD + 1)
    order = np.argsort(-clipped.astype(np.int16), kind="stable")
    at, size = starts[order], (ends - starts)[order]
    h = np.full(len(at), FNV_START)
    for j, n in enumerate(np.searchsorted(-clipped[order], -np.arange(LONG_WORD), side="left")):
        if not n:
            break
        h[:n] = (h[:n] ^ data[at[:n] + j]) * FNV_PRIME
    for i in np.flatnonzero(size > LONG_WORD):
        digest = hashlib.blake2b(data[at[i] : at[i] + size[i]].tobytes(), digest_size=8).digest()
        h[i] = np.frombuffer(digest, np.uint64)[0]
    out = np.empty_like(h)
    out[order] = h
    return mix(out)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that begin at each word (short ends are left out)."""
    count = max(len(hashes) - n + 1, 0)
    h = np.full(count, np.uint64(n))
    for j in range(n):
        h = (h ^ hashes[j : j + count]) * np.uint64(STEP)
        h ^= h >> np.uint64(29)
    return mix(h)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0`` to ``base ** (n - 1)``, modulo 2 ** 64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Sequences:
    """Hashes of arbitrary word ranges in constant time each."""

    def __init__(self, hashes: np.ndarray):
        self.back = powers(STEP_BACK, len(hashes) + 1)
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers(STEP, len(hashes)), dtype=np.uint64, out=self.sums[1:])

    def hash(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        inner = (self.sums[high] - self.sums[low]) * self.back[low]
        return mix(inner ^ (high - low).astype(np.uint64))


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Pieces of a batch with about ``max_bytes`` of text each, so that arrays stay small."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(size) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def signed(h: np.ndarray) -> pa.Array:
    """Unsigned hashes as Spark's bigint."""
    return pa.array(h.view(np.int64))


def packed_texts(docs: DataFrame, *keep: str) -> DataFrame:
    """``text`` as zstd frames (``packed``, ``size``), so that a shuffle moves about half the bytes."""

    def pack(batches):
        codec = pa.Codec("zstd", compression_level=1)
        for batch in (part for batch in batches for part in slices(batch)):
            texts = [t.as_buffer() if t.is_valid else None for t in batch.column("text").cast(pa.binary())]
            yield pa.record_batch(
                {
                    **{c: batch.column(c) for c in keep},
                    "packed": pa.array([None if t is None else codec.compress(t, asbytes=True) for t in texts], pa.binary()),
                    "size": pa.array([None if t is None else t.size for t in texts], pa.int64()),
                }
            )

    columns = docs.select(*keep, "text")
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in columns.schema if f.name != "text")
    return columns.mapInArrow(pack, kept + "packed binary, size bigint")


def unpack(packed: pa.Array, size: pa.Array) -> pa.Array:
    """The texts that :func:`packed_texts` packed."""
    codec = pa.Codec("zstd")
    return pa.array(
        [
            None if n is None else codec.decompress(p.as_buffer(), n, asbytes=True) if n else b""
            for p, n in zip(packed, size.to_pylist())
        ],
        pa.binary(),
    )
