"""Document fingerprints from prefix polynomial hashes.

The hash of a prefix is a polynomial in a fixed base, taken modulo a prime.  From
the array of all prefix hashes the hash of any span follows in constant time, so two
spans can be compared without their text and the longest common extension of two
places is found by binary search.  A fingerprint keeps the hash of the whole text,
hashes of prefixes at regular marks, and the smallest hashes of all short spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)
SPAN = 8
MARKS = 32
SKETCH = 32
_BLOCK = 1 << 20


class _Powers:
    """Powers of a base modulo a prime, grown on demand."""

    def __init__(self, base: int, prime: int):
        self.base, self.prime = base, prime
        self.table = np.ones(1, np.uint64)

    def first(self, n: int) -> np.ndarray:
        while len(self.table) < n:
            factor = np.uint64(pow(self.base, len(self.table), self.prime))
            self.table = np.concatenate([self.table, self.table * factor % np.uint64(self.prime)])
        return self.table[:n]


_UP = [_Powers(b, p) for b, p in zip(BASES, PRIMES, strict=True)]
_DOWN = [_Powers(pow(b, -1, p), p) for b, p in zip(BASES, PRIMES, strict=True)]


def code_points(text: str | None) -> np.ndarray:
    """Code points of a text; none for null."""
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")


class PrefixHashes:
    """Hashes of every prefix of a text, under one or two moduli."""

    def __init__(self, points: np.ndarray, moduli: int = 2):
        self.n = len(points)
        self.sums = []
        for powers in _UP[:moduli]:
            prime = np.uint64(powers.prime)
            terms = (points.astype(np.uint64) + np.uint64(1)) * powers.first(self.n) % prime
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % prime]))

    def spans(self, starts: np.ndarray, length: int, modulus: int = 0) -> np.ndarray:
        """Hashes of the spans of one length at some starts."""
        prime = np.uint64(PRIMES[modulus])
        sums = self.sums[modulus]
        grown = sums[starts + length] + prime - sums[starts]
        return grown % prime * _DOWN[modulus].first(self.n + 1)[starts] % prime

    def span(self, start: int, length: int) -> tuple[int, ...]:
        """Hash of one span; equal spans have equal hashes wherever they lie."""
        at = np.array([start])
        return tuple(int(self.spans(at, length, m)[0]) for m in range(len(self.sums)))

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest common extension of two places, by binary search."""
        low, high = 0, min(self.n - start, other.n - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprint(text: str | None) -> str:
    """Fingerprint of a text: length, hash, step of the marks, marks and span sketch.

    Null and empty texts share one fingerprint.  Equal texts have equal fingerprints.
    """
    points = code_points(text)
    n = len(points)
    hashes = PrefixHashes(points)
    whole = "".join(f"{part:08x}" for part in hashes.span(0, n))
    step = 1
    while n // step > MARKS:
        step *= 2
    marks = hashes.sums[0][step::step].astype(">u4").tobytes().hex()
    smallest = np.empty(0, np.uint64)
    last = n - SPAN + 1
    for start in range(0, max(last, 0), _BLOCK):
        spans = hashes.spans(np.arange(start, min(last, start + _BLOCK)), SPAN)
        # An odd multiplier modulo 2^32 deals the span hashes out evenly.
        mixed = spans * np.uint64(2654435769) & np.uint64(0xFFFFFFFF)
        if len(mixed) > 8 * SKETCH:
            # Few enough small values to sort, unless spans repeat a lot.
            few = mixed[mixed <= np.partition(mixed, 4 * SKETCH)[4 * SKETCH]]
            mixed = few if len(np.unique(few)) >= SKETCH else mixed
        smallest = np.unique(np.concatenate([smallest, mixed]))[:SKETCH]
    return f"{n:x}.{whole}.{step:x}.{marks}.{smallest.astype('>u4').tobytes().hex()}"


def likeness(one: str, other: str) -> float:
    """How alike two fingerprinted texts are, from 0 to 1 (1 only for equal hashes).

    The larger of two estimates: the share of short spans that the texts have in
    common, wherever they lie, and the share of their common prefix.
    """
    if one == other:
        return 1.0
    n, _, step, marks, sketch = one.split(".")
    other_n, _, other_step, other_marks, other_sketch = other.split(".")
    longest = max(int(n, 16), int(other_n, 16))
    both = max(int(step, 16), int(other_step, 16))
    mine, theirs = (np.frombuffer(bytes.fromhex(m), ">u4")[both // int(s, 16) - 1::both // int(s, 16)]
                    for m, s in ((marks, step), (other_marks, other_step)))
    low, high = 0, min(len(mine), len(theirs))
    while low < high:  # a prefix that differs stays different when it grows
        middle = (low + high + 1) // 2
        if mine[middle - 1] == theirs[middle - 1]:
            low = middle
        else:
            high = middle - 1
    a, b = (set(np.frombuffer(bytes.fromhex(s), ">u4").tolist()) for s in (sketch, other_sketch))
    union = sorted(a | b)[:SKETCH]
    shared = len(a & b & set(union)) / len(union) if union else 0.0
    return min(max(shared, low * both / longest), 1 - 1 / (longest + 1))


def compare_texts(rows: DataFrame, text_col: str, others: dict[str, str]) -> DataFrame:
    """Fingerprint a text column and compare it with other text columns of the same row.

    The result has the columns of ``rows`` other than the texts, then
    ``fingerprint``.  Each column ``c`` of ``others`` adds ``<name>_fingerprint`` and
    ``near_<name>``, with ``name = others[c]``.  Names that clash are replaced.
    """
    added = ["fingerprint", *(f for name in others.values()
                              for f in (f"{name}_fingerprint", f"near_{name}"))]
    plain = [c for c in rows.columns if c not in {text_col, *others, *added}]
    schema = rows.select(*plain).schema
    for name in added:
        schema = schema.add(name, "double" if name.startswith("near_") else "string")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=4)(fingerprint)
        for batch in batches:
            out = []
            for text, *rest in zip(*(batch.column(c) for c in (text_col, *others)), strict=True):
                mine = known(text.as_py())
                row: list = [mine]
                for other in rest:
                    theirs = known(other.as_py())
                    row += [theirs, likeness(mine, theirs)]
                out.append(row)
            columns = zip(*out, strict=True) if out else [[] for _ in added]
            kinds = [pa.float64() if name.startswith("near_") else pa.string() for name in added]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in plain),
                 *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=[*plain, *added])

    return rows.mapInArrow(compare, schema)
