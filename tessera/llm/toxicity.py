"""A toxicity classifier that does not judge a text by the groups it mentions.

Documents are described by the words and word beginnings that mark toxic documents, and
scored by a logistic regression.  A word like the name of a people may be frequent in toxic
texts without being an insult.  So each labelled text that mentions a group is also read
with the group exchanged for another one of its kind, and the fit is penalised for every
change of the score that this causes.  The weight of such names shrinks towards that of all
others of their kind, and neutral mentions stay unremarkable.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import id_and_text, in_batches, rows_of, stored

BUCKETS = 1 << 18
MARKERS = 256
SAMPLE = 10_000
RIDGE = 1.0
FAIRNESS = 10.0
STARTS = (4, 5, 6, 7)
_WORD = re.compile(r"[^\W\d_]+")
_MOST_WORDS = 500_000
_LONGEST_KEPT = 40

# Names of groups by kind; a name may stand for any other of its kind.
GROUPS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic", "protestant"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics", "protestants"),
    ("women", "men"), ("woman", "man"), ("female", "male"), ("girls", "boys"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "heterosexual"),
    ("black", "white", "asian", "latino", "african", "european", "arab", "indigenous"),
    ("immigrants", "refugees", "foreigners", "locals", "natives"),
    ("disabled", "blind", "deaf", "elderly", "young"),
)


class _Pieces(dict):
    """Packed bucket numbers of a word and its beginnings, filled on demand."""

    def __missing__(self, word: str) -> bytes:
        pieces = [word[:n] for n in STARTS if len(word) > n]
        hashes = [crc32(f"{word} ".encode()), *(crc32(piece.encode()) for piece in pieces)]
        packed = (np.array(hashes, np.uint32) % BUCKETS).astype(np.uint32).tobytes()
        if len(word) <= _LONGEST_KEPT:
            if len(self) >= _MOST_WORDS:
                self.clear()
            self[word] = packed
        return packed


_PIECES = _Pieces()


def words_in(text: str | None) -> list[str]:
    """Runs of letters of a text in lower case; none for null."""
    return _WORD.findall(text.lower()) if text else []


def buckets_of(words: Sequence[str]) -> np.ndarray:
    """Bucket numbers of all words and word beginnings, repeats included."""
    return np.frombuffer(b"".join(map(_PIECES.__getitem__, words)), np.uint32)


def exchanged(words: Sequence[str], others: dict[str, str]) -> list[str] | None:
    """The words with each group name replaced by another; None if no group is mentioned."""
    if others.keys().isdisjoint(words):
        return None
    return [others.get(word, word) for word in words]


def next_of_kind(groups: Sequence[Sequence[str]]) -> dict[str, str]:
    """For each group name the next one of its kind, the first after the last."""
    return {name: kind[(i + 1) % len(kind)] for kind in groups for i, name in enumerate(kind)}


@dataclass
class ToxicityModel:
    """Column of each marking bucket (-1 for the rest) and the weights of the columns."""

    columns: np.ndarray
    weights: np.ndarray

    def row(self, words: Sequence[str]) -> np.ndarray:
        """Damped counts of the marking buckets among ``words``, then length and constant."""
        found = self.columns[buckets_of(words)]
        row = np.empty(len(self.weights))
        row[:-2] = np.log1p(np.bincount(found[found >= 0], minlength=len(row) - 2))
        row[-2:] = np.log1p(len(words)) / 10, 1.0
        return row

    def score(self, text: str | None) -> float:
        """Chance that a text is toxic."""
        return float(_chance(self.row(words_in(text)) @ self.weights))


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def choose_markers(toxic: np.ndarray, clean: np.ndarray, n_toxic: float, n_clean: float,
                   most: int = MARKERS) -> np.ndarray:
    """Column of each bucket: the buckets whose documents are most surely more often toxic.

    ``toxic`` and ``clean`` count the documents that have a bucket.
    """
    odds = (np.log((toxic + 0.5) / (n_toxic - toxic + 0.5))
            - np.log((clean + 0.5) / (n_clean - clean + 0.5)))
    surety = odds / np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    best = np.argsort(-surety, kind="stable")[:most]
    best = best[surety[best] > 2]
    columns = np.full(len(toxic), -1, np.int32)
    columns[best] = np.arange(len(best))
    return columns


def fit_weights(rows: np.ndarray, labels: np.ndarray, importance: np.ndarray,
                changes: np.ndarray, fairness: float = FAIRNESS, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression by Newton steps.

    ``changes`` holds what an exchange of groups adds to a row.  The squared change of the
    margin counts ``fairness`` times as much as a unit of squared weight.
    """
    size = rows.shape[1]
    penalty = RIDGE * np.eye(size) + fairness * changes.T @ changes
    penalty[-1, -1] -= RIDGE - 1e-6
    weights = np.zeros(size)
    for _ in range(rounds):
        chance = _chance(rows @ weights)
        slope = rows.T @ (importance * (labels - chance)) - penalty @ weights
        curve = (rows * (importance * chance * (1 - chance))[:, None]).T @ rows + penalty
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _sampled(labels: DataFrame, most: int) -> tuple[DataFrame, dict[int, float]]:
    """Up to ``most`` ids of each label, and how many ids each of them stands for."""
    labels = labels.groupBy("label_id").agg(F.max("label").alias("label"))
    totals = dict(labels.groupBy("label").count().collect())
    first = [labels.where(F.col("label") == value)
             .orderBy(F.xxhash64("label_id"), "label_id").limit(most) for value in (0, 1)]
    return first[0].union(first[1]), {value: max(1.0, n / most) for value, n in totals.items()}


def _document_counts(texts: DataFrame) -> np.ndarray:
    """How many clean and toxic texts have each bucket, as two rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for text, label in rows_of(batches, "text", "label"):
            counts[label][np.unique(buckets_of(words_in(text)))] += 1
        seen = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, counts[:, seen])],
                                         names=["bucket", "clean", "toxic"])

    sums = (texts.mapInArrow(count, "bucket int, clean long, toxic long").groupBy("bucket")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    counts = np.zeros((2, BUCKETS))
    counts[:, sums.bucket] = sums.clean, sums.toxic
    return counts


def learn_toxicity(docs: DataFrame, id_col: str, text_col: str, labels: DataFrame, label: Column,
                   groups: Sequence[Sequence[str]] = GROUPS, fairness: float = FAIRNESS,
                   most: int = SAMPLE) -> ToxicityModel:
    """Learn from documents with a label: 1 for toxic, 0 for clean, null for unknown.

    ``labels`` has the documents' ids under ``id_col`` too.  At most ``most`` documents of
    each label are read, chosen by a hash of their id, and weighted to stand for all.  Of a
    repeated id only one text counts.  Without any labelled document every score is 0.
    """
    sample, stands_for = _sampled(
        labels.select(F.col(id_col).alias("label_id"), label.cast("int").alias("label"))
        .where("label in (0, 1) and label_id is not null"), most)
    plain = id_and_text(docs, id_col, text_col)
    texts = stored(plain.join(F.broadcast(sample), plain["id"] == sample["label_id"])
                   .groupBy("id", "label").agg(F.max(F.coalesce("text", F.lit(""))).alias("text")),
                   "labelled-texts")
    totals = dict(texts.groupBy("label").count().collect())
    if not totals:
        return ToxicityModel(np.full(BUCKETS, -1, np.int32), np.array([0.0, -30.0]))
    clean, toxic = _document_counts(texts)
    columns = choose_markers(toxic, clean, totals.get(1, 0), totals.get(0, 0))
    model = ToxicityModel(columns, np.zeros(columns.max() + 3))
    others = next_of_kind(groups)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for text, label in rows_of(batches, "text", "label"):
                words = words_in(text)
                row, twin = model.row(words), exchanged(words, others)
                change = (model.row(twin) - row).astype(np.float32).tobytes() if twin else None
                yield label, row.astype(np.float32).tobytes(), change

        yield from in_batches(rows(), pa.schema([
            ("label", pa.int32()), ("row", pa.binary()), ("change", pa.binary())]))

    # At most 2 * most rows of MARKERS + 2 numbers.
    sheet = texts.mapInArrow(describe, "label int, row binary, change binary").toPandas()
    matrix = lambda cells: np.frombuffer(b"".join(cells), np.float32).reshape(
        -1, len(model.weights)).astype(float)
    model.weights = fit_weights(
        matrix(sheet.row), sheet.label.to_numpy(float), sheet.label.map(stands_for).to_numpy(float),
        matrix(sheet.change.dropna()), fairness)
    return model


def score_toxicity(docs: DataFrame, id_col: str, text_col: str, model: ToxicityModel) -> DataFrame:
    """``(id, score)`` for every document: the chance that its whole text is toxic.

    Null and empty texts are scored as texts without a word.  Repeated rows are scored as
    often as they come.
    """
    plain = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())],
                                             names=["id", "score"])

    kind = plain.schema["id"].dataType.simpleString()
    return plain.mapInArrow(score, f"id {kind}, score double")
