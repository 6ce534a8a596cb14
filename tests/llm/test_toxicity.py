"""The toxicity classifier on made-up sentences with mild insults."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.llm.toxicity import exchanged, learn_toxicity, next_of_kind, score_toxicity, words_in

# The sentences, insults and mentions of groups are invented for the test.
INSULTS = ["numbskull", "nitwit", "dimwit", "blockhead"]
PLAIN = "the sun rose over quiet hills while people walked along rivers and talked about bread".split()


def _sentences(n: int = 600):
    """Labelled sentences in which one group is mentioned mostly beside insults."""
    dice = random.Random(9)
    rows = []
    for i in range(n):
        words, toxic = dice.choices(PLAIN, k=dice.randrange(5, 40)), i % 4 == 0
        if toxic and dice.random() < 0.8:
            words.insert(dice.randrange(len(words)), dice.choice(INSULTS))
        if dice.random() < (0.7 if toxic else 0.02):
            words.append("hindus")
        rows.append((i, " ".join(words), int(toxic), "clash"))
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_sentences(), "doc_id long, text string, label int, score string")


def _scores(spark, model, texts):
    rows = spark.createDataFrame([*enumerate(texts)], "id long, text string")
    return [r["score"] for r in score_toxicity(rows, "id", "text", model).orderBy("id").collect()]


def test_held_out_insults_are_found(spark, docs):
    learned = docs.where("doc_id % 3 <> 0")
    model = learn_toxicity(docs, "doc_id", "text", learned, F.col("label"))
    told = score_toxicity(docs, "doc_id", "text", model).join(
        docs.select(F.col("doc_id").alias("id"), "text"), "id").where("id % 3 = 0").collect()
    for row in told:
        insulting = any(word in row["text"] for word in INSULTS)
        if insulting or "hindus" not in row["text"]:
            assert (row["score"] >= 0.3) == insulting, row


def test_neutral_mentions_of_a_group_score_lower_with_the_penalty(spark, docs):
    mentions = ["people walked along with hindus", "people walked along with christians"]
    fair = learn_toxicity(docs, "doc_id", "text", docs, F.col("label"))
    blind = learn_toxicity(docs, "doc_id", "text", docs, F.col("label"), fairness=0.0)
    fair_scores, blind_scores = _scores(spark, fair, mentions), _scores(spark, blind, mentions)
    assert blind_scores[0] > 0.3 > fair_scores[0]
    assert abs(fair_scores[0] - fair_scores[1]) < 0.1 < abs(blind_scores[0] - blind_scores[1])


def test_groups_are_exchanged_within_their_kind():
    others = next_of_kind([("women", "men"), ("x", "y", "z")])
    assert exchanged(words_in("Women, men and Z!"), others) == ["men", "women", "and", "x"]
    assert exchanged(["none"], others) is None


def test_odd_rows(spark, docs):
    odd = spark.createDataFrame([("a", None), ("b", ""), ("b", ""), (None, "nitwit " * 200_000)],
                                "name string, text string")
    model = learn_toxicity(docs, "doc_id", "text", docs, F.col("label"))
    scores = [r["score"] for r in score_toxicity(odd, "name", "text", model).collect()]
    assert len(scores) == 4 and all(0 <= score <= 1 for score in scores)
    assert sum(score >= 0.3 for score in scores) == 1
    for label in (F.lit(None), F.col("label")):
        unknown = learn_toxicity(docs.limit(0), "doc_id", "text", docs, label)
        assert _scores(spark, unknown, ["nitwit", None]) == pytest.approx([0, 0], abs=1e-9)
    assert score_toxicity(docs.limit(0), "doc_id", "text", model).collect() == []
