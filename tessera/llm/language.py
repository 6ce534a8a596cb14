"""Language identification as a mixture of languages.

Each learned language is a multinomial over letter trigrams.  For a document,
expectation-maximisation estimates how large a share of its trigrams each language
wrote.  Languages leave the mixture for as long as the likelihood, less a penalty for
each language, grows; the largest share names the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import id_and_text, in_batches, rows_of

UNKNOWN = "und"
BUCKETS = 1 << 15
SMOOTHING = 0.5
STEPS = 12
_LETTER = re.compile(r"[^\W\d_]")
_SMALL = np.array([0xAA, 0xB5, 0xBA], np.uint32)  # the only letters between z and À
_BLOCK = 1 << 20


def trigram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the letter trigrams of a text, and how often each occurs."""
    if not text or not _LETTER.search(text):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    total = np.zeros(BUCKETS, np.int64) if len(text) > _BLOCK else None
    for start in range(0, len(text), _BLOCK):
        part = f" {text[max(0, start - 2):start + _BLOCK].lower()} "
        points = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
        letter = ((points >= 97) & (points <= 122)) | (points >= 192) | np.isin(points, _SMALL)
        points = np.where(letter, points, np.uint32(0))
        mixed = (points[:-2] * np.uint32(0x9E3779B1) ^ points[1:-1] * np.uint32(0x85EBCA6B)
                 ^ points[2:] * np.uint32(0xC2B2AE35))
        mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(17)
        found = mixed[letter[1:-1]].astype(np.int64)
        if total is None:
            return np.unique(found, return_counts=True)
        total += np.bincount(found, minlength=BUCKETS)
    buckets = np.flatnonzero(total)
    return buckets, total[buckets]


@dataclass
class LanguageModel:
    """Trigram probabilities, one row per hash bucket and one column per language."""

    languages: list[str]
    chances: np.ndarray

    def shares(self, text: str | None) -> dict[str, float]:
        """Share of each language in a text; empty without a letter or a language."""
        buckets, counts = trigram_counts(text)
        n = counts.sum()
        if not n or not self.languages:
            return {}
        table = self.chances[buckets].astype(np.float64)
        chosen = np.arange(len(self.languages))
        shares, fit = _mixture(table, counts, n)
        penalty = np.log(n + 1)
        while len(chosen) > 1:
            rest = np.delete(np.arange(len(chosen)), np.argmin(shares))
            fewer, fewer_fit = _mixture(table[:, rest], counts, n)
            if fit - fewer_fit > penalty:
                break
            table, chosen, shares, fit = table[:, rest], chosen[rest], fewer, fewer_fit
        return {self.languages[i]: float(share) for i, share in zip(chosen, shares, strict=True)}


def _mixture(table: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, float]:
    """Shares by expectation-maximisation, and the log-likelihood that they reach."""
    shares = np.full(table.shape[1], 1 / table.shape[1])
    if len(shares) > 1:
        for _ in range(STEPS):
            shares = shares * (counts / (table @ shares) @ table) / n
            shares /= shares.sum()
    return shares, float(counts @ np.log(table @ shares))


def learn_languages(docs: DataFrame, text_col: str, language: Column) -> LanguageModel:
    """Count the trigrams of every document by its language; null languages teach nothing.

    Only languages x buckets numbers reach the driver, whatever the number of documents.
    """
    known = docs.select(F.col(text_col).alias("text"), language.cast("string").alias("language"))
    arrow = pa.schema([("language", pa.string()), ("bucket", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for text, name in rows_of(batches, "text", "language"):
            buckets, counts = trigram_counts(text)
            if len(counts):
                totals.setdefault(name, np.zeros(BUCKETS, np.int64))[buckets] += counts
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen)), pa.array(seen, pa.int32()), pa.array(total[seen])],
                schema=arrow)

    rows = (known.where("language is not null")
            .mapInArrow(count, "language string, bucket int, n long")
            .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(rows.language.unique())
    table = np.full((BUCKETS, len(names)), SMOOTHING)
    table[rows.bucket, [names.index(x) for x in rows.language]] += rows.n
    return LanguageModel(names, (table / table.sum(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, id_col: str, text_col: str,
                       model: LanguageModel) -> DataFrame:
    """One row per document: ``id``, ``language``, its ``score`` (share of the text) and
    ``shares`` of all languages found.

    A text that is null or has no letter is ``und`` with score 0.  Ties go to the first
    language in alphabetical order.
    """
    plain = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    arrow = pa.schema([("id", pa.int64()), ("language", pa.string()), ("score", pa.float64()),
                       ("shares", pa.map_(pa.string(), pa.float64()))])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for doc, text in rows_of(batches, "id", "text"):
                shares = shared.value.shares(text)
                best = max(shares, key=shares.get, default=UNKNOWN)
                yield doc, best, min(1.0, shares.get(best, 0.0)), list(shares.items())

        yield from in_batches(rows(), arrow)

    return plain.mapInArrow(
        predict, "id long, language string, score double, shares map<string,double>")
