"""Permutation importance and mean-label encoding on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from tessera.learn.encoding import mean_label_encoding
from tessera.learn.importance import permutation_importance, shuffled_values

FEATURES = ["x", "noise", "name", "fixed", "of_fold", "nothing", "flag"]


@pytest.fixture(scope="module")
def rows(spark):
    dice = random.Random(2)
    data = [(f"c{i // 2}", i % 2, float(i), dice.choice([None, 1.0, 2.5]), dice.choice(["a", "b", None]),
             7, i % 2, None, bool(i % 3), float(i)) for i in range(80)]
    return spark.createDataFrame(data + data[:4], "hex_id string, fold int, x double, noise double, "
                                 "name string, fixed int, of_fold long, nothing string, flag boolean, "
                                 "label double").repartition(5)


def test_values_are_dealt_within_their_fold(spark, rows):
    numbered = spark.createDataFrame([(*r, i) for i, r in enumerate(rows.collect())],
                                     rows.schema.add("row_id", "long"))
    dealt = shuffled_values(numbered, FEATURES, 1).join(numbered, "row_id").collect()
    assert len(dealt) == len(FEATURES) * 84
    text = lambda v: {True: "true", False: "false", None: None}.get(v, str(v)) if isinstance(
        v, bool) or v is None else str(v)
    for name in FEATURES:
        for fold in (0, 1):
            part = [r for r in dealt if r["shuffled"] == name and r["fold"] == fold]
            key = lambda v: (v is None, v or "")
            assert sorted((r["value"] for r in part), key=key) == sorted(
                (text(r[name]) for r in part), key=key)
    moved = [r for r in dealt if r["shuffled"] == "x" and r["value"] != str(r["x"])]
    assert len(moved) > 60


def test_only_used_features_matter(rows):
    model = PipelineModel([SQLTransformer(statement="""
        SELECT *, x + coalesce(noise, 9) * 0.1 + fixed + of_fold + int(flag) * 0.01 AS prediction
        FROM __THIS__""")])
    ranked = permutation_importance(rows, FEATURES, {0: model, 1: model}, "label").collect()
    by_name = {r["feature"]: r for r in ranked}
    assert by_name["x"]["rank"] == 1 and by_name["x"]["importance"] > 5
    assert [by_name[name]["importance"] for name in ("fixed", "of_fold", "nothing", "name")] == [0] * 4
    assert sorted(r["rank"] for r in ranked) == [*range(1, 8)]
    order = sorted(ranked, key=lambda r: (-r["importance"], r["feature"]))
    assert [r["rank"] for r in order] == [*range(1, 8)]
    again = permutation_importance(rows.repartition(2), FEATURES, {0: model, 1: model}, "label")
    assert {r["feature"]: r["importance"] for r in again.collect()} == pytest.approx(
        {name: r["importance"] for name, r in by_name.items()})


def test_names_learn_from_other_folds_only(spark):
    dice = random.Random(6)
    data = [(f"c{i}", i % 5 != 4, i % 3, dice.random(), dice.choice(["a", "b", "c", None, f"own{i}"]))
            for i in range(60)]
    table = spark.createDataFrame(data, "hex_id string, train boolean, fold int, label double, town string")
    got = {r["hex_id"]: r["value"] for r in
           mean_label_encoding(table, ["town"], "hex_id", "train", "label").collect()}
    for key, train, fold, _, town in data:
        used = [r for r in data if r[1] and not (train and r[2] == fold)]
        same = [r[3] for r in used if r[4] == town] or [r[3] for r in used]
        assert got[key] == pytest.approx(sum(same) / len(same), rel=1e-12)
    unlabelled = table.where("not train")
    assert {r["value"] for r in mean_label_encoding(
        unlabelled, ["town"], "hex_id", "train", "label").collect()} == {None}
