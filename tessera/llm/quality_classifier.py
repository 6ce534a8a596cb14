"""A quality classifier on document statistics with random Fourier features.

Random cosine features approximate a Gaussian kernel over standardised statistics of a
document.  Their normal equations are summed over all partitions, so the ridge fit sees
every labelled document while only matrices of a fixed size travel.  Isotonic calibration
turns the fitted values into chances.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import id_and_text, in_batches, rows_of, stored

FEATURES = 192
RIDGE = 1e-2
WIDTH = 5.0
BINS = 1000
_BLOCK = 1 << 20
# Kinds of bytes: 1 symbols, 2 punctuation, 3 digits, 4 further bytes of a letter.
_KINDS = np.zeros(256, np.uint8)
for _kind, _marks in enumerate((b"#*$%&|<>{}[]=+~^_\\/@", b".,;:!?'\"()-", b"0123456789",
                                bytes(range(128, 192))), 1):
    _KINDS[list(_marks)] = _kind

STATISTICS = ("log words", "word length", "symbols", "marks", "digits", "capitals", "one-mark words",
              "distinct words", "most frequent word", "repeated pairs", "short words", "log lines",
              "distinct lines", "wide words")


def statistics(text: str | None) -> list[float]:
    """Statistics of a whole text, all finite, and all 0 for null and empty texts."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(STATISTICS)
    n, data = len(words), np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.zeros(5)
    for start in range(0, len(data), _BLOCK):
        kinds += np.bincount(_KINDS[data[start:start + _BLOCK]], minlength=5)
    symbols, marks, digits = np.sqrt(kinds[1:4] / (len(data) - kinds[4]))
    known = Counter(words)
    pairs = len(set(zip(words, words[1:], strict=False)))
    lines = [line for line in text.split("\n") if line]
    return [
        np.log1p(n), sum(map(len, words)) / n,
        symbols, marks, digits,
        sum(map(str.isupper, words)) / n,
        sum(c for word, c in known.items() if len(word) == 1 and not word.isalnum()) / n,
        len(known) / n, max(known.values()) / n, 1 - pairs / max(1, n - 1),
        sum(c for word, c in known.items() if len(word) <= 3) / n,
        np.log1p(len(lines)), len(set(lines)) / max(1, len(lines)),
        sum(c for word, c in known.items() if len(word) > 20) / n]


@dataclass
class QualityModel:
    """Fitted weights over random cosine features, and the calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    steps: np.ndarray = field(default_factory=lambda: np.array([-np.inf]))
    chances: np.ndarray = field(default_factory=lambda: np.array([0.5]))
    seed: int = 0

    def __post_init__(self):
        dice = np.random.default_rng(self.seed)
        self.directions = dice.normal(size=(len(STATISTICS), FEATURES)) / WIDTH
        self.phases = dice.uniform(0, 2 * np.pi, FEATURES)

    def features(self, values: np.ndarray) -> np.ndarray:
        """Cosine features of rows of statistics, and a constant."""
        scaled = np.clip((values - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(values))])

    def raw(self, values: np.ndarray) -> np.ndarray:
        return self.features(values) @ self.weights

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Calibrated chance of good quality for rows of statistics."""
        if self.weights is None:
            return np.full(len(values), self.chances[0])
        return self.chances[np.searchsorted(self.steps, self.raw(values), side="right") - 1]


def measured(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, statistics)`` of every document."""
    plain = id_and_text(docs, id_col, text_col)
    arrow = pa.schema([("id", pa.int64()), ("statistics", pa.list_(pa.float64()))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((doc, statistics(text)) for doc, text in rows_of(batches, "id", "text"))
        yield from in_batches(rows, arrow)

    return plain.mapInArrow(measure, "id long, statistics array<double>")


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))


def _summed(rows: DataFrame, terms) -> np.ndarray:
    """Sum over all rows of a matrix of fixed size that ``terms`` makes of a batch."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(terms(_rows(b), b.column("label").to_numpy()) for b in batches if len(b))
        if isinstance(total, np.ndarray):
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)],
                names=["cell", "value"])

    cells = (rows.mapInArrow(partial, "cell int, value double").groupBy("cell")
             .agg(F.sum("value").alias("value")).toPandas())
    return cells.set_index("cell").value.sort_index().to_numpy()


def fit_quality(labelled: DataFrame, seed: int = 0) -> QualityModel:
    """Fit on ``(statistics, label)``, label 1 for good and 0 for bad quality.

    Rows with a null label are left out.  Without any, every score is 0.5.
    """
    rows = labelled.select("statistics", F.col("label").cast("double").alias("label")).where(
        "label is not null")
    moments = _summed(rows, lambda x, y: np.stack([
        np.full(x.shape[1], float(len(x))), x.sum(0), (x * x).sum(0)]))
    if not len(moments):
        return QualityModel(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
    n, first, second = moments.reshape(3, -1)
    mean = first / n
    spread = np.sqrt(np.maximum(second / n - mean ** 2, 0))
    model = QualityModel(mean, np.where(spread > 1e-9, spread, 1.0), seed=seed)

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.column_stack([z.T @ z, z.T @ y])

    size = FEATURES + 1
    both = _summed(rows, equations).reshape(size, size + 1)
    model.weights = np.linalg.solve(both[:, :size] + RIDGE * n[0] / size * np.eye(size), both[:, size])

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        place = np.clip((model.raw(x) + 0.5) / 2 * BINS, 0, BINS - 1).astype(int)
        return np.stack([np.bincount(place, minlength=BINS), np.bincount(place, y, BINS)]).astype(float)

    counts, good = _summed(rows, histogram).reshape(2, BINS)
    model.steps, model.chances = _isotonic(counts, good)
    return model


def _isotonic(counts: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps of the best non-decreasing fit to the share of good rows in each bin."""
    pools: list[list[float]] = []
    for place in np.flatnonzero(counts):
        pools.append([place / BINS * 2 - 0.5, counts[place], good[place]])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            _, n, k = pools.pop()
            pools[-1][1] += n
            pools[-1][2] += k
    steps, n, k = np.array(pools).T
    steps[0] = -np.inf
    return steps, k / n


def score_quality(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``(id, score)`` for every row of ``(id, statistics)``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(shared.value.scores(_rows(batch)), pa.float64())],
                names=["id", "score"])

    return rows.select("id", "statistics").mapInArrow(score, "id long, score double")


def classify_quality(docs: DataFrame, id_col: str, text_col: str, labels: DataFrame,
                     label: Column, learn_from: Column | None = None) -> DataFrame:
    """``(id, score)`` of every document; 1 means surely good.

    ``labels`` has the documents' ids under ``id_col`` too; rows where ``learn_from``
    holds teach the model.  Only statistics of the text enter a score.  Null and empty
    texts are scored like any other.  Repeated rows are scored as often as they come.
    """
    rows = stored(measured(docs, id_col, text_col), "statistics")
    taught = labels if learn_from is None else labels.where(learn_from)
    taught = taught.select(F.col(id_col).alias("label_id"), label.alias("label"))
    return score_quality(rows, fit_quality(
        rows.join(taught, rows["id"] == taught["label_id"])))


def keep_good_documents(docs: DataFrame, id_col: str, text_col: str, labels: DataFrame,
                        label: Column, least: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score below ``least``; columns stay as they are.

    A repeated id goes when each of its texts does; rows without an id stay.
    """
    scores = classify_quality(docs, id_col, text_col, labels, label)
    bad = scores.groupBy("id").agg(F.max("score").alias("score")).where(F.col("score") < least)
    return docs.join(bad, docs[id_col] == bad["id"], "left_anti")
