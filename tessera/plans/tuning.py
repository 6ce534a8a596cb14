"""Runnable tuning jobs over the journal and the parameter store."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import logging
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.learn import ensemble, journal, params, validation
from tessera.plans.common import output, tables
from tessera.plans.modelling import (
    FOLDS, KEY, LABEL, _columns, _fit_rows, ensemble_cv_training, ensemble_predictions,
    feature_rows, journal_path, journal_rows, published_store)
from tessera.sources import sinks

log = logging.getLogger(__name__)


def trial_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trials with a parameter map."""
    return journal.parse_trials(tables(spark, tables_dir).trial_log)


def best_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's best finished trial."""
    return journal.best_trials(trial_log_parse(spark, tables_dir))


def trial_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trial counts by state, best score and last finish per model."""
    return journal.history_summary(trial_log_parse(spark, tables_dir))


def search_space_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trial parameters missing, unknown or outside the search space."""
    return journal.space_audit(trial_log_parse(spark, tables_dir))


def best_params_upsert(spark: SparkSession, tables_dir: str, model: str = "lgbm") -> DataFrame:
    """Publish a new parameter store with ``model``'s best trial; others unchanged.

    The journal is the given one plus the trials this library appended.

    Fails before writing if the model has no finished trial or the store holds
    a model twice.  The store is replaced as a whole (a new committed version).
    """
    store_path = output(spark, tables_dir, "param_store")
    store = published_store(spark, tables_dir)
    log_rows = journal_rows(spark, tables_dir)
    trials = journal.parse_trials(log_rows)
    best = journal.best_trials(trials).where(F.col("model") == model).collect()
    if not best:
        raise ValueError(f"model {model!r} has no complete trial")
    row = log_rows.where(
        (F.regexp_replace("study_name", "_study$", "") == model)
        & (F.col("trial_number") == best[0]["trial"])).select("params_json").first()
    update = spark.createDataFrame([(model, float(best[0]["score"]), row["params_json"])],
                                   "model string, score double, params_json string")
    new = journal.upsert_best(store, update)
    folder = sinks.publish_version(new.coalesce(1), store_path)
    return spark.read.parquet(folder)


def _run_trial(rows: DataFrame, model: str, number: int, seed: int, path: str) -> bool:
    """Score the parameters of one trial and append it to the journal; False if it failed.

    The trial is one committed write, so a trial that is cut short leaves nothing behind.
    """
    study, trial_params = f"{model}_study", params.sample_params(model, seed, number)
    now = lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    started = now()
    try:
        results = ensemble.cross_validate(rows, _columns(rows), {model: trial_params},
                                          list(range(FOLDS)), LABEL, seed)
        score = validation.mean_score([r["rmse"] for r in results if r["model"] == model])
        state = "COMPLETE"
        log.info("%s trial %d: score %.6f", model, number, score)
    except (ArithmeticError, ValueError, PySparkException, Py4JJavaError) as error:
        score, state = None, "FAIL"
        log.warning("%s trial %d failed: %s", model, number, error)
    trial = rows.sparkSession.createDataFrame(
        [(study, number, state, score, json.dumps(trial_params), started, now())],
        journal.TRIAL_SCHEMA)
    trial.coalesce(1).write.mode("overwrite").parquet(f"{path}/{study}-{number:06d}")
    return state == "COMPLETE"


def hyperparameter_search(spark: SparkSession, tables_dir: str, model: str = "cat",
                          target: int = 2, seed: int = 42, publish: bool = False,
                          parallel: int = 1, most_failures: int = 10) -> DataFrame:
    """Run trials of ``model`` until ``target`` of them are complete.

    Up to ``parallel`` trials run at the same time, but never more than are still missing.
    Numbers continue after the highest one of the given journal, and each trial's parameters
    depend only on (seed, model, trial number).  Each finished trial is appended to the journal
    at once.  A run that was stopped first redoes the numbers that its unfinished trials left
    open, so numbers and parameters are those of an uninterrupted run, whatever the order in
    which trials finish.  A failed trial keeps its number and the next one makes up for it;
    after ``most_failures`` the search gives up.  Only one search of a model may run at a time.
    With ``publish`` the best trial goes to the parameter store at the end.
    """
    of_model = F.col("study_name") == f"{model}_study"
    given = tables(spark, tables_dir).trial_log.where(of_model).agg(F.max("trial_number")).first()[0]
    known = {r["trial_number"]: r["state"] for r in
             journal_rows(spark, tables_dir).where(of_model).select("trial_number", "state").collect()}
    missing = target - sum(state == "COMPLETE" for state in known.values())
    if missing > 0:
        rows = validation.assign_folds(_fit_rows(feature_rows(spark, tables_dir)),
                                       FOLDS, KEY).checkpoint()
        numbers = (n for n in itertools.count(-1 if given is None else given) if n not in known and n >= 0)
        path, failures, running = journal_path(spark, tables_dir), 0, set()
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            while missing > 0:
                while len(running) < min(parallel, missing):
                    running.add(pool.submit(_run_trial, rows, model, next(numbers), seed, path))
                done, running = wait(running, return_when=FIRST_COMPLETED)
                complete = sum(trial.result() for trial in done)
                missing, failures = missing - complete, failures + len(done) - complete
                if failures >= most_failures:
                    raise RuntimeError(f"{failures} trials of {model} failed")
    if publish:
        best_params_upsert(spark, tables_dir, model)
    parsed = journal.parse_trials(journal_rows(spark, tables_dir))
    return parsed.where(F.col("model") == model)


def hyperparameter_search_parallel(spark: SparkSession, tables_dir: str, model: str = "cat",
                                   target: int = 3, seed: int = 42, parallel: int = 3) -> DataFrame:
    """The search with several trials in flight at once."""
    return hyperparameter_search(spark, tables_dir, model, target, seed, parallel=parallel)


def tune_and_retrain(spark: SparkSession, tables_dir: str, target: int = 1,
                     seed: int = 42) -> DataFrame:
    """Tune all members, publish their best parameters, then train, save and apply the ensemble.

    Returns the trial that each fitted member takes its parameters from.  Models that already
    have ``target`` complete trials get no new one.  If a search stops or fails, the model's best
    trial so far is published before the error goes on.
    """
    for model in params.MODELS:
        try:
            hyperparameter_search(spark, tables_dir, model, target, seed)
        finally:
            trials = journal.parse_trials(journal_rows(spark, tables_dir))
            if not journal.best_trials(trials).where(F.col("model") == model).isEmpty():
                best_params_upsert(spark, tables_dir, model)
    ensemble_cv_training(spark, tables_dir)
    ensemble_predictions(spark, tables_dir)
    trials = journal.parse_trials(journal_rows(spark, tables_dir))
    return journal.best_trials(trials).where(F.col("model").isin(*params.MODELS))
