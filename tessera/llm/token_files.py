"""Compact files of token ids: patched frame-of-reference blocks.

The ids of whole documents are written in ascending order of the document id.  A
shard holds a run of documents.  Its ids are cut into blocks of 256; each block
stores its minimum, the differences from it packed at the width that a given
share of them needs, and the few larger ones as exceptions beside it.  An index
gives the start of each block, so a reader can decode any of them alone.  Shards
are rows of a Parquet table, which Spark commits as a whole on any file system.

Layout of a shard, little-endian: magic ``PFR1``, numbers of documents, ids and
blocks (3 x u64); per document its number of ids (u64); per block its start in the
packed bits (u64), minimum (u32), width (u8), number of exceptions (u16); the packed
bits; the exceptions' places (u16) and differences (u32).
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.texts import TextEncoder, id_and_text, in_batches, rows_of

MAGIC = b"PFR1"
BLOCK = 256
SHARD_IDS = 1 << 19
PERCENTILE = 90

_BLOCKS_AT_ONCE = 2048
_HEAD = ("<u8", "<u4", "u1", "<u2")


def pack_ids(ids: np.ndarray, percentile: int = PERCENTILE) -> tuple[list[np.ndarray], bytes]:
    """Block index (starts, minima, widths, exception counts) and packed body of some ids."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.uint32)
    padded[:len(ids)] = ids
    if len(ids):
        padded[len(ids):] = ids[-1]
    table = padded.reshape(-1, BLOCK)
    least = table.min(axis=1) if blocks else np.empty(0, np.uint32)
    above = table - least[:, None]
    bits = np.frexp(above.astype(np.float64))[1].astype(np.uint8)
    at = min(BLOCK - 1, BLOCK * percentile // 100)
    widths = np.partition(bits, at, axis=1)[:, at] if blocks else np.empty(0, np.uint8)
    outliers = bits > widths[:, None]
    sizes = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    body = np.empty(int(sizes.sum()), np.uint8)
    for width, rows in _by_width(widths):
        places = np.arange(width, dtype=np.uint32)
        bit = (above[rows][:, :, None] >> places & 1).astype(np.uint8)
        packed = np.packbits(bit.reshape(len(rows), -1), axis=1, bitorder="little")
        body[starts[rows][:, None] + np.arange(packed.shape[1])] = packed
    where = np.nonzero(outliers)
    tail = where[1].astype("<u2").tobytes() + above[where].astype("<u4").tobytes()
    counts = outliers.sum(axis=1)
    return [starts, least, widths, counts], body.tobytes() + tail


def _by_width(widths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each width above 0 with its blocks, a bounded number of them at a time."""
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        for start in range(0, len(rows), _BLOCKS_AT_ONCE):
            yield int(width), rows[start:start + _BLOCKS_AT_ONCE]


def unpack_ids(index: list[np.ndarray], body: bytes, n: int) -> np.ndarray:
    """The ids that ``pack_ids`` packed."""
    starts, least, widths, counts = index
    size = int(widths.astype(np.int64).sum()) * (BLOCK // 8)
    packed = np.frombuffer(body, np.uint8, size)
    above = np.zeros((len(starts), BLOCK), np.uint32)
    for width, rows in _by_width(widths):
        taken = packed[starts[rows].astype(np.int64)[:, None] + np.arange(width * BLOCK // 8)]
        bit = np.unpackbits(taken, axis=1, bitorder="little").reshape(len(rows), BLOCK, width)
        value = np.zeros((len(rows), BLOCK), np.uint32)
        for place in range(width):
            value |= bit[:, :, place].astype(np.uint32) << np.uint32(place)
        above[rows] = value
    extra = int(counts.sum())
    if extra:
        places = np.frombuffer(body, "<u2", extra, size)
        above[np.repeat(np.arange(len(starts)), counts), places] = np.frombuffer(
            body, "<u4", extra, size + 2 * extra)
    return (above + least[:, None]).reshape(-1)[:n]


def write_shard(documents: list[np.ndarray]) -> bytes:
    """One shard from the ids of some documents."""
    lengths = np.array([len(ids) for ids in documents], "<u8")
    ids = np.concatenate([np.empty(0, np.uint32), *documents])
    index, body = pack_ids(ids)
    head = np.array([len(documents), len(ids), len(index[0])], "<u8")
    parts = [column.astype(kind).tobytes() for column, kind in zip(index, _HEAD, strict=True)]
    return b"".join([MAGIC, head.tobytes(), lengths.tobytes(), *parts, body])


def read_shard(shard: bytes) -> list[np.ndarray]:
    """The ids of each document of a shard."""
    if shard[:4] != MAGIC:
        raise ValueError("not a shard of token ids")
    documents, n, blocks = (int(x) for x in np.frombuffer(shard, "<u8", 3, 4))
    at = 28
    lengths = np.frombuffer(shard, "<u8", documents, at).astype(np.int64)
    at += 8 * documents
    index = []
    for kind in _HEAD:
        index.append(np.frombuffer(shard, kind, blocks, at))
        at += np.dtype(kind).itemsize * blocks
    ids = unpack_ids(index, shard[at:], n)
    return np.split(ids, np.cumsum(lengths)[:-1]) if documents else []


def write_token_table(docs: DataFrame, id_col: str, text_col: str, path: str, *, tokenizer: str,
                      end_id: int) -> None:
    """Encode every document, append ``end_id`` and write the ids as shards at ``path``.

    Shards hold whole documents in ascending order of their id, nulls first.  Null
    and empty texts are the end id alone.  Fails if ``path`` exists.
    """
    plain = id_and_text(docs, id_col, text_col)
    arrow = pa.schema([("part", pa.int32()), ("ids_before", pa.int64()),
                       ("doc_ids", pa.list_(pa.int64())), ("n_ids", pa.int64()),
                       ("data", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of(os.path.expandvars(tokenizer))
        part = TaskContext.get().partitionId()

        def shards() -> Iterator[tuple]:
            names: list = []
            held: list[np.ndarray] = []
            size = before = 0
            for doc, text in rows_of(batches, "id", "text"):
                held.append(np.append(encoder.encode(text), np.uint32(end_id)))
                names.append(doc)
                size += len(held[-1])
                if size >= SHARD_IDS:
                    yield part, before, names, size, write_shard(held)
                    names, held, size, before = [], [], 0, before + size
            if held:
                yield part, before, names, size, write_shard(held)

        yield from in_batches(shards(), arrow, most=8)

    (plain.repartitionByRange(F.col("id").asc_nulls_first())
     .sortWithinPartitions(F.col("id").asc_nulls_first(), F.xxhash64("text"))
     .mapInArrow(encode, "part int, ids_before long, doc_ids array<long>, n_ids long, data binary")
     .write.parquet(path))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Read shards back: ``id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``token_ids`` (little-endian unsigned 32-bit) of every document."""
    shards = spark.read.parquet(path)
    # One row per written partition: a small table whatever the number of ids.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (shards.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
             .select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("part_start")))
    arrow = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                       ("token_ids", pa.binary())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for names, start, data in rows_of(batches, "doc_ids", "start", "data"):
                for name, ids in zip(names, read_shard(data), strict=True):
                    yield name, start, len(ids), ids.astype("<u4").tobytes()
                    start += len(ids)

        yield from in_batches(rows(), arrow, size=lambda row: len(row[3]))

    return (shards.join(parts, "part")
            .select("doc_ids", (F.col("part_start") + F.col("ids_before")).alias("start"), "data")
            .mapInArrow(decode, "id long, start long, n_tokens long, token_ids binary"))

