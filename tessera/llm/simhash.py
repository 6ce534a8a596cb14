"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints within the allowed distance meet in the middle: each emits all
variants of itself within half of that distance, and both emit the variant that
lies between them.  Variants are shuffled, and colliding pairs are verified.  An
odd distance leaves one bit over.  Each fingerprint is then also blanked in one
of four blocks at a time, which takes one or more differing bits away, and the
variants of what is left meet.  That needs 196 variants of a 64-bit fingerprint
for distance 3 where a ball of radius 2 needs 2081.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.components import component_labels
from tessera.llm.texts import free_name, id_and_text, stored, words_of

BITS = 64
SEED = 42
_BLOCKS = 4
_CHUNK = 1 << 16
_ROWS = 1 << 12
_VARIANTS = 1 << 20


def simhash(words: list[bytes], shingle: int = 3) -> int:
    """Signed 64-bit SimHash of the word shingles, repeats included; 0 without words.

    A bit is set when more than half of the shingles' XXH64 values have it.
    """
    from xxhash import xxh64_intdigest

    if not words:
        return 0
    if len(words) < shingle:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
        n = len(words) - shingle + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, _CHUNK):
        part = hashes[start:start + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text_col: str, shingle: int, name: str) -> DataFrame:
    """``docs`` with the SimHash of its text as a new long column."""
    index = docs.columns.index(text_col)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(words_of(text.as_py()), shingle) for text in batch.column(index)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.int64())],
                                             names=[*batch.schema.names, name])

    return docs.mapInArrow(add, T.StructType([*docs.schema, T.StructField(name, T.LongType())]))


def _balls(distance: int) -> np.ndarray:
    """(bits kept, bits flipped) of every variant that a fingerprint emits."""
    full = (1 << BITS) - 1
    width = BITS // _BLOCKS
    blanks = [((1 << width) - 1) << (width * j) for j in range(_BLOCKS)] if distance % 2 else [0]
    return np.array([(full ^ blank, sum(1 << i for i in flips))
                     for blank in blanks
                     for k in range(distance // 2 + 1)
                     for flips in combinations([i for i in range(BITS) if not blank >> i & 1], k)],
                    np.uint64).T


def linked_pairs(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` between distinct ``fingerprint`` values at most ``distance`` bits apart.

    Variants are shuffled packed, by a hash of the variant, into as many buckets as keep
    each small.  Where variants collide and the fingerprints are near enough, they are
    linked, and a bucket gives no more links than connect what it has linked.
    """
    kept, flipped = _balls(distance)
    buckets = fingerprints.count() * len(kept) // _VARIANTS + 1

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column(0).to_numpy().view(np.uint64)
            for start in range(0, len(every), _ROWS):
                prints = every[start:start + _ROWS]
                variants = ((prints[:, None] & kept) ^ flipped).ravel()
                bucket = ((variants * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(24))
                          % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order])) + 1
                parts = np.split(order, cuts)
                yield pa.RecordBatch.from_arrays([
                    pa.array([bucket[part[0]] for part in parts], pa.int32()),
                    pa.array([variants[part].tobytes() for part in parts], pa.binary()),
                    pa.array([prints[part // len(kept)].tobytes() for part in parts], pa.binary()),
                ], names=["bucket", "variants", "prints"])

    def collide(table: pa.Table) -> pa.Table:
        variants, prints = (np.frombuffer(b"".join(x.as_py() for x in table.column(name)), np.uint64)
                            for name in ("variants", "prints"))
        order = np.lexsort((prints, variants))
        links = _links(variants[order], prints[order], distance).view(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return (fingerprints.mapInArrow(emit, "bucket int, variants binary, prints binary")
            .groupBy("bucket").applyInArrow(collide, "a long, b long").distinct())


def _links(variants: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """A spanning forest of the near pairs among fingerprints with equal variants, sorted."""
    above: dict[int, int] = {}

    def root(x: int) -> int:
        while (y := above.get(x, x)) != x:
            above[x] = above.get(y, y)
            x = y
        return x

    links = []
    apart, first = 1, np.flatnonzero(variants[1:] == variants[:-1])
    while len(first):
        a, b = prints[first], prints[first + apart]
        near = np.bitwise_count(a ^ b) <= distance
        for x, y in zip(a[near].tolist(), b[near].tolist(), strict=True):
            x, y = root(x), root(y)
            if x != y:
                above[y] = x
                links.append((x, y))
        apart += 1
        first = first[first + apart < len(variants)]
        first = first[variants[first] == variants[first + apart]]
    return np.array(links, np.uint64).reshape(-1, 2)


def near_duplicate_classes(docs: DataFrame, id_col: str, text_col: str, *, shingle: int = 3,
                           distance: int = 3) -> DataFrame:
    """One row per document: ``id``, ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest id reachable over links (null when all are
    null).  Null and empty texts have fingerprint 0 and link like any other.
    Repeated rows come out as often as they came in.  An empty table gives an
    empty result.
    """
    prints = _stored_prints(docs, id_col, text_col, shingle)
    return prints.join(fingerprint_classes(prints, distance), "fingerprint").select(
        "id", "fingerprint", "component_id")


def _stored_prints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``(id, row_key, fingerprint)`` of each document; the key stands for id and text."""
    plain = id_and_text(docs, id_col, text_col)
    marked = with_fingerprints(plain, "text", shingle, "fingerprint")
    return stored(marked.select("id", F.xxhash64("id", "text").alias("row_key"), "fingerprint"),
                  "simhash")


def fingerprint_classes(prints: DataFrame, distance: int) -> DataFrame:
    """``(fingerprint, root, component_id)`` for the distinct fingerprints of ``prints``."""
    groups = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    labels = component_labels(linked_pairs(groups.select("fingerprint"), distance))
    rooted = (groups.join(labels, groups.fingerprint == labels.node, "left")
              .select("fingerprint", "first_id",
                      F.coalesce("label", "fingerprint").alias("root")))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(first, "root").select("fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str, text_col: str, *, shingle: int = 3,
                         distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: that of the smallest id.

    Columns stay as they are.  Rows that repeat an id and text count as one
    document.  A class whose ids are all null keeps one of its documents.
    """
    prints = _stored_prints(docs, id_col, text_col, shingle)
    kept = (prints.join(fingerprint_classes(prints, distance), "fingerprint")
            .where(F.col("id").eqNullSafe(F.col("component_id")))
            .groupBy("root").agg(F.min("row_key").alias("kept_key")))
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64(docs[id_col], docs[text_col]))
    return (keyed.join(kept, keyed[key] == kept.kept_key, "left_semi")
            .dropDuplicates([key]).select(*docs.columns))


def hex_digits(fingerprint: Column) -> Column:
    """A long as 16 lower-case hexadecimal digits of its unsigned value."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
