"""Byte-level BPE encoding and decoding of whole corpora.

Every distinct pre-token of the corpus is encoded once, however many documents
use it.  Documents are dealt into blocks of about ``BLOCK_BYTES`` of text; each
block sends its distinct pre-tokens (not one row per occurrence) to a shuffle by
pre-token, where each is encoded, and gets their ids back.  Inside the block the
pre-tokens' positions then put the ids together again.  Texts travel compressed,
and so do pre-tokens, in one list for each block and bucket of pre-tokens.

Null texts encode as empty ones.  Documents keep their row each, whatever their
``doc_id`` (null and repeated ids included).
"""

from __future__ import annotations

import base64
import functools
import re
import zlib

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.text_arrays import packed_texts, unpack

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 8 << 20
SPACE, LETTER, NUMBER, OTHER = range(4)


@functools.cache
def character_classes() -> np.ndarray:
    """Class of each code point, as the split pattern's own character classes have it."""
    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    text = points.astype("<u4").tobytes().decode("utf-32-le")
    out = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for m in regex.finditer(pattern, text):
            out[points[m.start() : m.end()]] = kind
    return out


def pre_tokens(text: bytes) -> list[bytes]:
    """The matches of ``PATTERN`` in a UTF-8 text, found for all characters at once."""
    if not text:
        return []
    chars = np.frombuffer(text.decode("utf-8").encode("utf-32-le"), "<u4")
    n = len(chars)
    kind = character_classes()[chars]
    cut = np.ones(n + 4, bool)  # cut[i]: a pre-token begins at character i
    cut[1:n] = kind[1:] != kind[:-1]
    # The last space before other characters joins them if it is a plain blank, else it stands alone.
    after = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE)) + 1
    cut[after - 1] = True
    cut[after[chars[after - 1] == 32]] = False
    for i in np.flatnonzero((chars == 39) & cut[:n]).tolist():
        if m := re.match("s|t|re|ve|m|ll|d", chars[i + 1 : i + 3].tobytes().decode("utf-32-le")):
            cut[i + 1] = False
            cut[i + 1 + m.end()] = True
    width = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
    at = np.concatenate([[0], np.cumsum(width)])[np.append(np.flatnonzero(cut[:n]), n)].tolist()
    return [text[a:b] for a, b in zip(at, at[1:])]


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """A rank file has a base64 token and its id on each line."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pack_list(items: list[bytes]) -> bytes:
    """A list of byte strings as one compressed string."""
    data = np.array([len(items), *map(len, items)], "<u4").tobytes() + b"".join(items)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack_list(packed: bytes) -> list[bytes]:
    data = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    n = int.from_bytes(data[:4], "little")
    ends = (np.cumsum(np.frombuffer(data, "<u4", n, 4), dtype=np.int64) + 4 + 4 * n).tolist()
    return [data[a:b] for a, b in zip([4 + 4 * n, *ends], ends)]


def encoded_words(words: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Lists of pre-tokens with their ids; equal ones are in one bucket, so each is encoded once."""
    shared = words.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches):
        import tiktoken

        coder = tiktoken.Encoding("corpus", pat_str=r"(?s).+", mergeable_ranks=shared.value, special_tokens={})
        last, known = None, {}
        for batch in batches:
            out = []
            for bucket, words in zip(batch.column("bucket").to_pylist(), batch.column("words")):
                if bucket != last:
                    last, known = bucket, {}
                words = unpack_list(words.as_py())
                for word in words:
                    if word not in known:
                        known[word] = np.array(coder.encode_ordinary(word.decode()), "<u4").tobytes()
                out.append(pack_list([known[word] for word in words]))
            yield pa.record_batch({"block": batch.column("block"), "words": batch.column("words"), "ids": pa.array(out, pa.binary())})

    return words.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(encode, "block bigint, words binary, ids binary")


def token_bytes(rank_file: str) -> np.ndarray:
    """The table of token bytes: what each id stands for."""
    return np.array([t for t, _ in sorted(read_ranks(rank_file).items(), key=lambda item: item[1])], object)


def encode(docs: DataFrame, rank_file: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and the token ids (``ids array<int>``) of every document's whole text.

    With ``decoded`` the columns of :func:`decode` follow.  They come from the ids
    where these are put together, which saves sending all ids to Python again.
    """
    docs = docs.select("doc_id", "text")
    tokens = docs.sparkSession.sparkContext.broadcast(token_bytes(rank_file)) if decoded else None
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    packed = packed_texts(docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks))), "doc_id", "block")
    packed = packed.repartition("block")

    def distinct_words(batches):
        seen: dict[int, set[bytes]] = {}
        for batch in batches:
            for block, text in zip(batch.column("block").to_pylist(), unpack(batch.column("packed"), batch.column("size"))):
                seen.setdefault(block, set()).update(pre_tokens(text.as_py() or b""))
        while seen:
            block, words = seen.popitem()
            buckets: dict[int, list[bytes]] = {}
            for word in sorted(words):
                buckets.setdefault(zlib.crc32(word) % blocks, []).append(word)
            for bucket, words in buckets.items():
                yield pa.record_batch({"block": pa.array([block], pa.int64()), "bucket": pa.array([bucket], pa.int64()), "words": pa.array([pack_list(words)], pa.binary())})

    words = encoded_words(packed.mapInArrow(distinct_words, "block bigint, bucket bigint, words binary"), read_ranks(rank_file))

    def put_together(texts: pa.Table, words: pa.Table) -> pa.Table:
        ids: dict[bytes, bytes] = {}
        for some, theirs in zip(words["words"], words["ids"]):
            ids.update(zip(unpack_list(some.as_py()), unpack_list(theirs.as_py())))
        joined = [
            b"".join([ids[w] for w in pre_tokens(text.as_py() or b"")])
            for text in unpack(texts["packed"].combine_chunks(), texts["size"])
        ]
        ends = np.cumsum([0, *(len(x) // 4 for x in joined)]).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(joined), "<i4"))
        table = pa.table({"doc_id": texts["doc_id"], "ids": pa.ListArray.from_arrays(pa.array(ends), values)})
        if tokens is None:
            return table
        back = pa.array([b"".join(tokens.value[np.frombuffer(x, "<u4")]) for x in joined], pa.binary())
        return table.append_column("decoded", back).append_column("packed_ids", pa.array(joined, pa.binary()))

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, ids array<int>" + (", decoded binary, packed_ids binary" if decoded else "")
    return packed.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(put_together, schema)


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that ``ids`` stand for, from the table of token bytes.

    ``packed_ids`` holds the ids as token files do, as little-endian 32-bit integers.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(token_bytes(rank_file))

    def join_tokens(batches):
        for batch in (batch.slice(k, 500) for batch in batches for k in range(0, batch.num_rows, 500)):
            texts = [b"".join(shared.value[ids.values.to_numpy()]) if ids.is_valid else None for ids in batch.column("ids")]
            packed = [ids.values.to_numpy().astype("<u4").tobytes() if ids.is_valid else None for ids in batch.column("ids")]
            yield batch.append_column("decoded", pa.array(texts, pa.binary())).append_column("packed_ids", pa.array(packed, pa.binary()))

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema]
    return encoded.mapInArrow(join_tokens, ", ".join([*columns, "decoded binary", "packed_ids binary"]))
