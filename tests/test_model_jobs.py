"""Links between tuning, stored parameters and training, and where outputs go."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import fold
from tessera.learn import journal, params
from tessera.operators.cleaning import strict_double
from tessera.plans import modelling, tuning
from tessera.session import WORKDIR_CONF, job_dir


def test_cross_validation_and_final_fit_use_the_same_features(spark):
    rows = spark.createDataFrame([("a", 0.1, True, 1.0, "x", 0)],
                                 "hex_id string, cost_of_living double, train boolean, "
                                 "size double, city string, fold int")
    assert modelling._columns(rows) == modelling._columns(rows.drop("fold"))


def test_tuned_leaf_size_reaches_the_trees():
    assert params.gbt_settings("cat", {"min_data_in_leaf": 2})["minInstancesPerNode"] == 2


@pytest.mark.parametrize("model, penalty", [("xgb", "gamma"), ("lgbm", "min_split_gain")])
def test_tuned_split_penalty_reaches_the_trees(model, penalty):
    gain = lambda value, rows: params.gbt_settings(model, {penalty: value}, rows, 0.01)["minInfoGain"]
    assert gain(0.0, 100) < gain(0.1, 100) < gain(1.0, 100)
    assert gain(1.0, 100) == pytest.approx(10 * gain(1.0, 1000))


@pytest.fixture
def own_outputs(spark, scratch):
    """Outputs in a folder of their own, so that no other test sees them."""
    before = spark.conf.get(WORKDIR_CONF)
    spark.conf.set(WORKDIR_CONF, scratch)
    yield
    spark.conf.set(WORKDIR_CONF, before)


def test_training_uses_added_trials_and_the_published_store(spark, sf0001, own_outputs):
    before = modelling.member_params(spark, sf0001)
    better = {**before["cat"], "depth": 3, "iterations": 77}
    # A made-up trial that beats every other one.
    trial = spark.createDataFrame([("cat_study", 900, "COMPLETE", -1e-6, params.to_json(better))],
                                  "study_name string, trial_number bigint, state string, "
                                  "value double, params_json string")
    for name in ("datetime_start", "datetime_complete"):
        trial = trial.withColumn(name, F.lit("2024-01-01").cast("timestamp_ntz"))
    trial.select(*journal.TRIAL_SCHEMA.fieldNames()).write.parquet(
        f"{modelling.journal_path(spark, sf0001)}/cat_study-000900")
    tuning.best_params_upsert(spark, sf0001, "cat")
    assert modelling.member_params(spark, sf0001)["cat"]["iterations"] == 77


def _fake_scores(monkeypatch, failing=(), stopping=()):
    """Trials that take no time; the given numbers fail or stop the whole run."""
    numbers = {json.dumps(params.sample_params("cat", 42, n)): n for n in range(50)}

    def score(rows, columns, member_params, folds, label, seed):
        number = numbers[json.dumps(member_params["cat"])]
        if number in stopping:
            raise KeyboardInterrupt
        if number in failing:
            raise ValueError("made-up failure")
        return [{"model": "cat", "rmse": 1.0 + number} for _ in folds]

    monkeypatch.setattr(tuning.ensemble, "cross_validate", score)


@pytest.mark.parametrize("parallel", [1, 3])
def test_search_uses_the_same_numbers_for_any_parallelism(spark, sf0001, own_outputs, monkeypatch,
                                                          parallel):
    _fake_scores(monkeypatch, failing=(1, 4), stopping=(2,))
    with pytest.raises(KeyboardInterrupt):
        tuning.hyperparameter_search(spark, sf0001, "cat", 4, parallel=parallel)
    _fake_scores(monkeypatch, failing=(1, 4))
    rows = tuning.hyperparameter_search(spark, sf0001, "cat", 4, parallel=parallel).collect()
    assert sorted((r["trial"], r["state"], r["score"]) for r in rows) == [
        (0, "COMPLETE", -1.0), (1, "FAIL", None), (2, "COMPLETE", -3.0), (3, "COMPLETE", -4.0),
        (4, "FAIL", None), (5, "COMPLETE", -6.0)]
    assert tuning.hyperparameter_search(spark, sf0001, "cat", 4, parallel=parallel).count() == 6


def test_search_gives_up_after_many_failures(spark, sf0001, own_outputs, monkeypatch):
    _fake_scores(monkeypatch, failing=range(50))
    with pytest.raises(RuntimeError, match="trials of cat failed"):
        tuning.hyperparameter_search(spark, sf0001, "cat", 2, parallel=2, most_failures=3)


def test_retraining_uses_the_best_trials(spark, sf0001, own_outputs, monkeypatch):
    used = []
    for job in ("ensemble_cv_training", "ensemble_predictions"):
        monkeypatch.setattr(tuning, job, lambda *a: used.append(modelling.member_params(*a)))
    _fake_scores(monkeypatch, failing=(0,), stopping=(2,))
    with pytest.raises(KeyboardInterrupt):
        tuning.tune_and_retrain(spark, sf0001, target=2)
    store = {r["model"]: r["score"] for r in modelling.published_store(spark, sf0001).collect()}
    assert store["cat"] == -2.0 and not used  # published although the search was stopped
    _fake_scores(monkeypatch)
    got = {r["model"]: r for r in tuning.tune_and_retrain(spark, sf0001, target=2).collect()}
    assert (got["cat"]["trial"], got["cat"]["score"]) == (1, -2.0)
    assert used[0] == used[1] and used[0]["cat"] == params.sample_params("cat", 42, 1)
    given = {r["model"]: r for r in tuning.best_trial(spark, sf0001).collect()}
    assert {m: got[m] for m in ("xgb", "lgbm")} == {m: given[m] for m in ("xgb", "lgbm")}
    assert tuning.tune_and_retrain(spark, sf0001, target=2).count() == 3


def test_output_folder_does_not_depend_on_the_working_directory(spark, scratch):
    folder = f"file://{scratch}/tables"
    here = os.getcwd()
    first = job_dir(spark, folder)
    try:
        os.chdir(scratch)
        assert job_dir(spark, folder) == first
    finally:
        os.chdir(here)


@pytest.mark.parametrize("text", ["4\n", ".5", "1.", " 1", "1,5", ""])
def test_text_that_is_no_number_fails(spark, text):
    rows = spark.createDataFrame([(text,)], "price string")
    with pytest.raises(Exception, match="not a number"):
        rows.select(strict_double(F.col("price"), "price")).collect()


def test_all_latin_accents_are_removed(spark):
    rows = spark.createDataFrame([("Cạnh Tế Ñandú",)], "name string")
    assert rows.select(fold("name")).first()[0] == "canh te nandu"
