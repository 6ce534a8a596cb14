"""Model pieces: folds, scores, the averaged ensemble, persistence and the journal."""

from __future__ import annotations

import math
import os
from pyspark.sql import functions as F

from tessera.learn import encoding, ensemble, journal, params, validation

TINY = {
    "xgb": {"n_estimators": 3, "max_depth": 2, "learning_rate": 0.1, "subsample": 0.8,
            "colsample_bytree": 0.8},
    "lgbm": {"n_estimators": 3, "max_depth": 3, "num_leaves": 7, "learning_rate": 0.1,
             "min_child_samples": 5},
    "cat": {"iterations": 3, "depth": 2, "learning_rate": 0.1, "colsample_bylevel": 0.7},
}


def _rows(spark, n=60):
    """A made-up feature table with a weak signal, missing values and a null category."""
    data = [(f"c{i:03d}", float(i % 7) / 10 + (0.3 if i % 3 == 0 else 0.0), i % 7 * 1.0,
             None if i % 11 == 0 else float(i % 5), ["a", "b", None][i % 3], i % 2 == 0)
            for i in range(n)]
    return spark.createDataFrame(
        data, "hex_id string, cost_of_living double, x double, y double, city string, train boolean")


def test_contiguous_fold_sizes(spark):
    rows = spark.createDataFrame([(f"k{i:02d}",) for i in range(12)], "hex_id string")
    folded = validation.assign_folds(rows, 5).collect()
    sizes = [sum(r.fold == k for r in folded) for k in range(5)]
    assert sizes == [3, 3, 2, 2, 2]
    order = [r.fold for r in sorted(folded, key=lambda r: r.hex_id)]
    assert order == sorted(order)


def test_score_is_mean_of_fold_errors():
    assert validation.mean_score([1.0, 3.0]) == -2.0


def test_no_label_enters_its_own_row(spark):
    rows = spark.createDataFrame([("a", 1.0, 0), ("a", 3.0, 1), ("b", 5.0, 1), (None, 7.0, 2)],
                                 f"town string, label double, {encoding.PART} int")
    means = encoding.NameMeans.fit(rows, ["town"], ["mean"], "label")
    value = lambda df: {(r.town, r.label): r["mean"] for r in means.transform(df).collect()}
    assert value(rows) == {("a", 1.0): 3.0, ("a", 3.0): 1.0, ("b", 5.0): 4.0, (None, 7.0): 3.0}
    assert value(rows.drop(encoding.PART)) == {("a", 1.0): 2.0, ("a", 3.0): 2.0, ("b", 5.0): 5.0,
                                               (None, 7.0): 7.0}


def test_trial_parameters_repeat_and_stay_in_space():
    for model, space in params.SEARCH_SPACES.items():
        a, b = params.sample_params(model, 42, 7), params.sample_params(model, 42, 7)
        assert a == b
        assert a != params.sample_params(model, 42, 8)
        for p in space:
            assert p.contains(str(a[p.name])), (model, p.name)


def test_parameter_text_keeps_numbers_and_nested_values(spark):
    rows = spark.createDataFrame([(0, '{"a": [1, 2], "b": 0.10, "c": "0.50", "d": {"b": 7}}'),
                                  (1, '{"a": 1, "a": 2.0}'), (2, "[1]")], "i int, text string")
    got = [r.p for r in rows.orderBy("i").select(journal.params_map("text").alias("p")).collect()]
    assert got == [{"a": "[1,2]", "b": "0.10", "c": "0.50", "d": '{"b":7}'}, {"a": "2.0"}, None]


def test_journal_parse_best_and_upsert(spark):
    log = spark.createDataFrame([
        ("xgb_study", 0, "COMPLETE", -0.2, '{"n_estimators": 100, "learning_rate": 0.10}'),
        ("xgb_study", 1, "COMPLETE", -0.1, '{"n_estimators": 120, "gamma": null}'),
        ("xgb_study", 2, "COMPLETE", -0.1, '{"n_estimators": 130}'),
        ("xgb_study", 3, "RUNNING", None, '{"n_estimators": 140}'),
        ("lgbm_study", 0, "FAIL", None, "not json"),
    ], "study_name string, trial_number bigint, state string, value double, params_json string")
    log = log.withColumn("datetime_start", F.lit(None).cast("timestamp_ntz")).withColumn(
        "datetime_complete", F.lit(None).cast("timestamp_ntz"))
    trials = journal.parse_trials(log)
    by = {(r.model, r.trial): r.params for r in trials.collect()}
    assert by[("xgb", 0)] == {"n_estimators": "100", "learning_rate": "0.10"}
    assert by[("xgb", 1)] == {"n_estimators": "120", "gamma": None}
    assert by[("lgbm", 0)] is None
    best = journal.best_trials(trials).collect()
    assert [(r.model, r.trial) for r in best] == [("xgb", 1)]
    store = spark.createDataFrame([("xgb", -0.5, "{}"), ("cat", -0.3, '{"depth": 3}')],
                                  "model string, score double, params_json string")
    update = spark.createDataFrame([("xgb", -0.1, '{"n_estimators": 120}')],
                                   "model string, score double, params_json string")
    out = {r.model: (r.score, r.params_json) for r in journal.upsert_best(store, update).collect()}
    assert out == {"xgb": (-0.1, '{"n_estimators": 120}'), "cat": (-0.3, '{"depth": 3}')}
