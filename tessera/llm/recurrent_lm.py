"""Scoring of documents by a gated recurrent language model.

The model reads a document word by word and predicts the class of the next word; the
word's share of its class comes from the corpus counts.  Frequent words are classes of
their own, and all others fall into alphabetical ranges of about equal mass, so a word
never seen before has a class too and the network does not grow with the vocabulary.
The network is trained by truncated backpropagation.  Each partition trains a copy on
its own documents, and the copies are averaged after each round.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import id_and_text, in_batches, rows_of, stored, words_of

HIDDEN = 32
OWN_CLASSES = 32
RANGES = 32
WINDOW = 32
LANES = 64
KNOWN_WORDS = 150_000
ROUNDS = 3
END = b"\n"  # no word has white space in it
ADDED = 0.1


@dataclass
class Classes:
    """Word classes: frequent words by themselves, then ranges of all other words."""

    own: dict[bytes, int]
    bounds: list[bytes]

    @property
    def size(self) -> int:
        return len(self.own) + len(self.bounds) + 1

    def of(self, word: bytes) -> int:
        found = self.own.get(word)
        return len(self.own) + bisect_right(self.bounds, word[:2]) if found is None else found


class GatedNetwork:
    """A gated recurrent unit over word classes, with a softmax over the next class."""

    def __init__(self, classes: int, parameters: list[np.ndarray] | None = None):
        dice = np.random.default_rng(0)
        self.words_learned = 0  # words behind its gradient steps
        wide = 3 * HIDDEN
        shapes = [(classes + 1, wide), (HIDDEN, wide), (HIDDEN, classes), (classes,)]
        self.parameters = parameters or [
            (dice.normal(size=shape) * scale).astype(np.float32)
            for shape, scale in zip(shapes, (0.1, 0.2, 0.1, 0.0), strict=True)]

    def step(self, read: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """One word for each lane: the new states, and what backpropagation needs."""
        embed, inner, _, _ = self.parameters
        given = embed[read]
        gates = given[:, :2 * HIDDEN] + state @ inner[:, :2 * HIDDEN]
        gates = 0.5 * np.tanh(0.5 * gates) + 0.5
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        kept = reset * state
        fresh = np.tanh(given[:, 2 * HIDDEN:] + kept @ inner[:, 2 * HIDDEN:])
        return state + update * (fresh - state), (read, state, update, reset, kept, fresh)

    def log_chances(self, states: np.ndarray) -> np.ndarray:
        """Natural log of each class's chance after some states."""
        logits = states @ self.parameters[2] + self.parameters[3]
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def gradients(self, read: np.ndarray, wanted: np.ndarray, weight: np.ndarray,
                  state: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Gradients of one window (time x lanes), and the states after it."""
        embed, inner, out, _ = self.parameters
        notes, states = [], []
        for words in read:
            state, note = self.step(words, state)
            notes.append(note)
            states.append(state)
        every = np.concatenate(states)
        error = np.exp(self.log_chances(every))
        error[np.arange(len(error)), wanted.ravel()] -= 1
        error *= (weight.ravel() / max(1.0, weight.sum()))[:, None]
        back = (error @ out.T).reshape(len(read), -1, HIDDEN)
        reached = np.empty((*read.shape, 3 * HIDDEN), back.dtype)
        later = np.zeros_like(state)
        outward = np.ascontiguousarray(inner.T)
        for i in range(len(read) - 1, -1, -1):
            _, before, update, reset, kept, fresh = notes[i]
            later = later + back[i]
            moved = later * update
            to_fresh = np.multiply(moved, 1 - fresh * fresh, out=reached[i, :, 2 * HIDDEN:])
            to_kept = to_fresh @ outward[2 * HIDDEN:]
            back_kept = to_kept * reset
            to_gates = reached[i, :, :2 * HIDDEN]
            to_gates[:, :HIDDEN] = moved * (fresh - before) * (1 - update)
            to_gates[:, HIDDEN:] = back_kept * before * (1 - reset)
            later = later - moved + back_kept + to_gates @ outward[:2 * HIDDEN]
        reached = reached.reshape(-1, 3 * HIDDEN)
        befores, kepts = (np.concatenate([note[k] for note in notes]) for k in (1, 4))
        within = np.concatenate([befores.T @ reached[:, :2 * HIDDEN],
                                 kepts.T @ reached[:, 2 * HIDDEN:]], axis=1)
        # Summed by class as one product, which is faster than adding row by row.
        marks = np.zeros((len(embed), len(reached)), reached.dtype)
        marks[read.ravel(), np.arange(len(reached))] = 1
        into = marks @ reached
        return [into, within, every.T @ error, error.sum(axis=0)], state


def lanes(documents: Iterator[tuple[object, np.ndarray]], width: int = LANES, window: int = WINDOW
          ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list]]:
    """Deal documents out to lanes and cut the lanes into windows.

    Yields, for time x lanes: classes read, classes wanted, weights (0 past the end),
    lanes that start a document (so their state is cleared), and the document in each
    lane.  A document stays in its lane from its first window to its last, so that its
    state is carried over.
    """
    slots: list = [None] * width
    more = True
    while True:
        fresh = np.zeros(width, bool)
        for i, slot in enumerate(slots):
            if slot is None and more:
                following = next(documents, None)
                more = following is not None
                slots[i] = following and [*following, 0]
                fresh[i] = True
        if not any(slots):
            return
        longest = max(len(s[1]) - s[2] for s in slots if s)
        time = min(window, longest)
        wanted = np.zeros((time, width), np.int64)
        read = np.full((time, width), -1, np.int64)
        weight = np.zeros((time, width), np.float32)
        held = [slot and slot[0] for slot in slots]
        for i, slot in enumerate(slots):
            if slot:
                _, classes, at = slot
                part = classes[at:at + time]
                wanted[:len(part), i] = part
                weight[:len(part), i] = 1
                read[1:len(part), i] = part[:-1]
                read[0, i] = classes[at - 1] if at else -1
                slot[2] = at + len(part)
                if slot[2] >= len(classes):
                    slots[i] = None
        yield read, wanted, weight, fresh, held


def count_words(docs: DataFrame, text_col: str) -> DataFrame:
    """``(word, n)`` over all documents, each followed by one end mark."""
    arrow = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for text, in rows_of(batches, "text"):
            total.update(words_of(text))
            total[END] += 1
            if len(total) > 500_000:
                yield from in_batches(iter(total.items()), arrow, most=1 << 16)
                total.clear()
        yield from in_batches(iter(total.items()), arrow, most=1 << 16)

    return (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def word_classes(counts: DataFrame) -> Classes:
    """Classes from the counts: the most frequent words, then ranges of first two bytes."""
    top = counts.orderBy(F.desc("n"), "word").limit(OWN_CLASSES).collect()
    own = {bytes(row["word"]): i for i, row in enumerate(top)}
    # At most 65,793 rows, one for each start of a word.
    starts = (counts.join(F.broadcast(counts.sparkSession.createDataFrame(
                  [(bytearray(word),) for word in own], "word binary")), "word", "left_anti")
              if own else counts)
    mass = (starts.groupBy(F.substring("word", 1, 2).alias("start")).agg(F.sum("n").alias("n"))
            .orderBy("start").collect())
    total, held, bounds = sum(row["n"] for row in mass), 0, []
    for row in mass:
        if held >= total * (len(bounds) + 1) / RANGES:
            bounds.append(bytes(row["start"]))
        held += row["n"]
    return Classes(own, bounds)


def _pack(parameters: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([p.ravel() for p in parameters])


def _unpack(flat: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    parts = np.split(flat.astype(np.float32), np.cumsum([p.size for p in like])[:-1])
    return [part.reshape(p.shape) for part, p in zip(parts, like, strict=True)]


def train_network(docs: DataFrame, id_col: str, text_col: str, classes: Classes, *,
                  rounds: int = ROUNDS, rate: float = 0.01) -> GatedNetwork:
    """Train on every document once; each round takes its part of them.

    In a round each partition takes gradient steps on its documents from the common
    parameters, and the results are averaged by the number of words behind them.
    Only the parameters travel, whose size is fixed.  Copies of a text under different
    ids are spread over the rounds.
    """
    spark = docs.sparkSession
    network = GatedNetwork(classes.size)
    for number in range(rounds):
        given = spark.sparkContext.broadcast((classes, network.parameters))
        part = F.pmod(F.xxhash64(id_col, text_col, F.lit("round")), F.lit(rounds))
        chosen = docs.where(part == number)

        def train(batches: Iterator[pa.RecordBatch], given=given,
                  rate=rate / (1 + number)) -> Iterator[pa.RecordBatch]:
            kinds, start = given.value
            local = GatedNetwork(kinds.size, [p.copy() for p in start])
            seen = _train(local, (coded(text, kinds) for text, in rows_of(batches, "text")), rate)
            if seen:
                flat = _pack(local.parameters).astype(np.float64) * seen
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(flat) + 1, dtype=np.int32)),
                     pa.array(np.append(flat, seen))], names=["cell", "value"])

        cells = (chosen.select(F.col(text_col).alias("text"))
                 .mapInArrow(train, "cell int, value double")
                 .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
        if len(cells):
            flat = cells.set_index("cell").value.sort_index().to_numpy()
            learned = network.words_learned + int(flat[-1])
            network = GatedNetwork(classes.size, _unpack(flat[:-1] / flat[-1], network.parameters))
            network.words_learned = learned
    return network


def coded(text: str | None, classes: Classes) -> np.ndarray:
    """Classes of a text's words and its end."""
    return np.fromiter(map(classes.of, [*words_of(text), END]), np.int64)


def _train(network: GatedNetwork, documents: Iterator[np.ndarray], rate: float) -> float:
    """Adam steps over the documents' windows; returns the number of words seen."""
    first = [np.zeros_like(p) for p in network.parameters]
    second = [np.zeros_like(p) for p in network.parameters]
    state = np.zeros((LANES, HIDDEN), np.float32)
    seen = steps = 0
    for read, wanted, weight, fresh, _ in lanes((None or i, d) for i, d in enumerate(documents)):
        state[fresh] = 0
        gradients, state = network.gradients(read, wanted, weight, state)
        steps += 1
        seen += weight.sum()
        for p, g, m, v in zip(network.parameters, gradients, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** steps)) / (np.sqrt(v / (1 - 0.99 ** steps)) + 1e-6)
    return float(seen)


@dataclass
class Scorer:
    """What a scoring task needs: network, classes, their sizes, and the frequent words."""

    parameters: list[np.ndarray]
    classes: Classes
    class_logs: np.ndarray  # log10 of the smoothed mass of a range class, 0 for own classes
    known: dict[bytes, float]  # log10(n + ADDED) of the frequent words


def _class_logs(counts: DataFrame, classes: Classes) -> np.ndarray:
    """log10(mass + ADDED * (words + 1)) of every range of words."""
    own = len(classes.own)
    arrow = pa.schema([("place", pa.int32()), ("n", pa.int64()), ("words", pa.int64())])

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass, words = (np.zeros(classes.size, np.int64) for _ in range(2))
        for word, n in rows_of(batches, "word", "n"):
            mass[classes.of(word)] += n
            words[classes.of(word)] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(classes.size, dtype=np.int32)), pa.array(mass), pa.array(words)],
            schema=arrow)

    rows = (counts.mapInArrow(sizes, "place int, n long, words long").groupBy("place")
            .agg(F.sum("n").alias("n"), F.sum("words").alias("words")).toPandas())
    logs = np.zeros(classes.size)
    logs[rows.place] = np.log10(rows.n + ADDED * (rows.words + 1))
    logs[:own] = 0
    return logs


def score_documents(docs: DataFrame, id_col: str, text_col: str, training: Column, *,
                    known_words: int = KNOWN_WORDS) -> DataFrame:
    """Log-likelihood of every document under the corpus counts and under the network.

    The documents for which ``training`` holds give the counts and train the network.
    One row per document: ``id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` and ``score``, both log10.  Null
    and empty texts are one end token.  Repeated rows are scored as often as they come.
    Without training documents every token is unknown.
    """
    taught = docs.where(training)
    counts = stored(count_words(taught, text_col), "word-counts")
    tokens, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    classes = word_classes(counts)
    network = train_network(taught, id_col, text_col, classes)
    # A table of bounded size; the words beyond it are looked up by a join.
    top = counts.orderBy(F.desc("n"), "word").limit(known_words).toPandas()
    known = dict(zip(map(bytes, top.word), np.log10(top.n + ADDED).tolist(), strict=True))
    scorer = docs.sparkSession.sparkContext.broadcast(
        Scorer(network.parameters, classes, _class_logs(counts, classes), known))
    scored = stored(_score(id_and_text(docs, id_col, text_col), scorer), "scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row")
            .agg(F.count("n").alias("rare_known"),
                 F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("rare_logs")))
    base = float(np.log10(tokens + ADDED * (vocabulary + 1)))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("known_logs") + rare_logs - F.col("n_tokens") * base).alias("base_score"),
        (F.col("model_logs") + rare_logs).alias("score"))


def _score(plain: DataFrame, scorer) -> DataFrame:
    """Every document's sums over its frequent words, and the list of its other words."""
    arrow = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("n_tokens", pa.int64()),
                       ("n_known", pa.int64()), ("known_logs", pa.float64()),
                       ("model_logs", pa.float64()), ("rare", pa.list_(pa.binary()))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        given: Scorer = scorer.value
        network = GatedNetwork(given.classes.size, given.parameters)
        own, known = len(given.classes.own), given.known
        first = TaskContext.get().partitionId() << 33

        def documents() -> Iterator[tuple[list, np.ndarray]]:
            for number, (doc, text) in enumerate(rows_of(batches, "id", "text"), first):
                words = [*words_of(text), END]
                classes = np.fromiter(map(given.classes.of, words), np.int64, len(words))
                logs = np.fromiter((known.get(word, np.nan) for word in words), np.float64, len(words))
                seen = ~np.isnan(logs)
                logs[~seen] = 0
                model = logs[classes >= own].sum() - given.class_logs[classes].sum()
                rare = [words[i] for i in np.flatnonzero(~seen)]
                yield [number, doc, len(words), int(seen.sum()), float(logs.sum()), float(model),
                       rare, len(words)], classes

        def rows() -> Iterator[tuple]:
            state = np.zeros((LANES, HIDDEN), np.float32)
            for read, wanted, weight, fresh, held in lanes(documents()):
                state[fresh] = 0
                states = []
                for words in read:
                    state, _ = network.step(words, state)
                    states.append(state)
                used = np.flatnonzero(weight)
                chances = network.log_chances(np.concatenate(states)[used])
                taken = np.zeros(weight.size)
                taken[used] = chances[np.arange(len(used)), wanted.ravel()[used]]
                sums = taken.reshape(weight.shape).sum(axis=0) / np.log(10)
                for lane in np.flatnonzero(weight[0]):
                    held[lane][5] += float(sums[lane])
                    held[lane][7] -= int(weight[:, lane].sum())
                    if not held[lane][7]:
                        yield tuple(held[lane][:7])

        yield from in_batches(rows(), arrow, size=lambda row: 16 * len(row[6]))

    return plain.mapInArrow(score, "row long, id long, n_tokens long, n_known long, "
                                   "known_logs double, model_logs double, rare array<binary>")
