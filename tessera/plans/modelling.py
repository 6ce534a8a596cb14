"""Runnable model jobs: splitting, folds, preprocessing views, cross-validation,
training, scoring and reloading the averaged ensemble.

The jobs start from the feature table, written once per run below the working
folder so that every fit reads a short lineage.  The cross-validation of the
ensemble (15 member fits) is the expensive step; its results are stored with
a fingerprint of the inputs and the member parameters, so the jobs that report
on the same run (member errors, ensemble errors, training) reuse them instead
of refitting identical models.
"""

from __future__ import annotations

import json
import logging

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.grid import with_centre
from tessera.learn import encoding, ensemble, importance, journal, preprocess, validation
from tessera.learn.params import MODELS
from tessera.operators import assembly, geo, mobility
from tessera.plans.common import (FORMAT_VERSION, anchors, fingerprint, indexed_pings, output,
                                  tables)
from tessera.plans.features import census_rows, feature_rows, price_summary
from tessera.sources import sinks

log = logging.getLogger(__name__)

KEY, LABEL, FLAG, FOLD = "hex_id", "cost_of_living", "train", "fold"
PLACE_NAMES = ["province", "county", "district", "neighbourhood", "closest_city"]
FOLDS = 5
ENCODING_SPLITS = 32
SEED = 42

CV_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("fold", T.IntegerType()),
    T.StructField("rows", T.LongType()), T.StructField("rmse", T.DoubleType()),
    T.StructField("fit_time_s", T.DoubleType()), T.StructField("score_time_s", T.DoubleType()),
])


def _columns(rows: DataFrame) -> preprocess.FeatureColumns:
    """Features of the rows: every column but key, label, flag and fold number."""
    return preprocess.feature_columns(rows, (KEY, LABEL, FLAG, FOLD))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature-table rows split into fitting and scoring roles."""
    rows = feature_rows(spark, tables_dir)
    n_features = len([c for c in rows.columns if c not in (KEY, LABEL, FLAG)])
    split = rows.where(F.col(FLAG).isNotNull())
    return split.select(
        KEY, F.when(F.col(FLAG), "fit").otherwise("score").alias("role"),
        F.when(F.col(FLAG), F.col(LABEL)).alias("label"),
        F.lit(n_features).cast("int").alias("features"))


def _fit_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col(FLAG))


def _score_rows(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col(FLAG))


def cv_fold_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitting rows assigned to five contiguous folds in key order."""
    folded = validation.assign_folds(_fit_rows(feature_rows(spark, tables_dir)), FOLDS, KEY)
    return folded.select(KEY, "fold")


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of the standardised numeric features."""
    rows = feature_rows(spark, tables_dir)
    cols = _columns(rows)
    stats = preprocess.numeric_stats(_fit_rows(rows), cols.numeric)
    if not cols.numeric:
        return spark.createDataFrame([], "hex_id string, train boolean, feature string, value double")
    long = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"),
                 preprocess.standardized(c, *stats[c]).alias("value")) for c in cols.numeric]))
    return (rows.where(F.col(FLAG).isNotNull()).select(KEY, FLAG, long.alias("fv"))
            .select(KEY, FLAG, "fv.feature", "fv.value"))


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of the one-hot encoding: one row per row, feature and kept category."""
    return one_hot_rows(feature_rows(spark, tables_dir))


def one_hot_rows(rows: DataFrame) -> DataFrame:
    """One-hot indicators of every text column, with categories from the fitting rows.

    Null is a category of its own, and of exactly two categories the first in code-point
    order (null last) is left out.  Rows and categories of a feature meet in
    ``ENCODING_SPLITS`` parts, so that no task gets a whole feature.
    """
    def long_form(part: DataFrame) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").cast("string").alias("v"))
                 for c in _columns(rows).categorical]
        empty = F.array().cast("array<struct<feature:string,v:string>>")
        return (part.select(KEY, FLAG, F.explode(F.array(*pairs) if pairs else empty).alias("fv"))
                .select(KEY, FLAG, "fv.feature", "fv.v"))

    found = long_form(_fit_rows(rows)).select("feature", F.col("v").alias("category")).distinct()
    sizes = found.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.min("category").alias("first"))
    kept = (found.join(sizes, "feature")
            .where((F.col("n") != 2) | ~F.col("category").eqNullSafe(F.col("first")))
            .select("feature", "category",
                    F.explode(F.sequence(F.lit(0), F.lit(ENCODING_SPLITS - 1))).alias("split")))
    values = long_form(rows.where(F.col(FLAG).isNotNull())).withColumn(
        "split", F.pmod(F.hash(KEY), F.lit(ENCODING_SPLITS)))
    same = F.col("v").eqNullSafe(F.col("category"))
    return values.join(kept, ["feature", "split"]).select(
        KEY, FLAG, "feature", "category", F.when(same, 1.0).otherwise(0.0).alias("indicator"))


def feature_preprocessing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready vectors: preprocessing fitted on fitting rows, applied to all rows."""
    rows = feature_rows(spark, tables_dir).where(F.col(FLAG).isNotNull())
    prep = preprocess.fit_preprocessing(_fit_rows(rows), _columns(rows))
    return prep.transform(rows).select(
        KEY, FLAG, F.col(LABEL).alias("label"),
        vector_to_array("features").alias("features"))


def cv_baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold, the error of predicting the mean label of the other folds."""
    folded = validation.assign_folds(_fit_rows(feature_rows(spark, tables_dir)), FOLDS, KEY)
    sums = folded.groupBy("fold").agg(F.sum(LABEL).alias("s"), F.count(LABEL).alias("n"))
    total = sums.agg(F.sum("s").alias("S"), F.sum("n").alias("N")).first()
    outside = sums.select(
        "fold", ((F.lit(total["S"]) - F.col("s")) / (F.lit(total["N"]) - F.col("n"))).alias("p"))
    err = folded.join(F.broadcast(outside), "fold").groupBy("fold").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col("p"), 2))).alias("rmse"))
    return err.select(F.col("fold").cast("int"), "rows", "rmse", (-F.col("rmse")).alias("neg_rmse"))


def mean_baseline_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scoring row predicted by the mean fitting label."""
    rows = feature_rows(spark, tables_dir)
    mean = _fit_rows(rows).agg(F.avg(LABEL)).first()[0]
    return _score_rows(rows).select(KEY, F.lit(mean).cast("double").alias(LABEL))


# Parameter store -----------------------------------------------------------------

def journal_path(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the trials that this library added under the current member mapping."""
    return output(spark, tables_dir, f"journal-v{FORMAT_VERSION}")


def journal_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The given journal plus the trials this library appended."""
    given = tables(spark, tables_dir).trial_log
    path = journal_path(spark, tables_dir)
    done = [n for n in sinks.list_names(spark, path)
            if sinks.path_exists(spark, f"{path}/{n}/_SUCCESS")]
    if not done:
        return given
    added = spark.read.schema(journal.TRIAL_SCHEMA).parquet(*[f"{path}/{n}" for n in done])
    return given.unionByName(added)


def published_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parameter store as last published, or the given one."""
    current = sinks.current_version(spark, output(spark, tables_dir, "param_store"))
    store = spark.read.parquet(current) if current else tables(spark, tables_dir).param_store
    journal.check_store(store)
    return store


def effective_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published store after upserting every model that has finished trials."""
    log_rows = journal_rows(spark, tables_dir)
    best = journal.best_trials(journal.parse_trials(log_rows))
    trials = log_rows.select(
        F.regexp_replace("study_name", "_study$", "").alias("model"),
        F.col("trial_number").alias("trial"), "params_json")
    best = best.join(trials, ["model", "trial"]).dropDuplicates(["model"])
    return journal.upsert_best(published_store(spark, tables_dir), best)


def params_from_store(store: DataFrame) -> dict[str, dict]:
    """Tuned parameters of the three members; fails if one has no entry."""
    journal.check_store(store)
    rows = {r["model"]: r["params_json"] for r in store.select("model", "params_json").collect()}
    missing = [m for m in MODELS if m not in rows]
    if missing:
        raise ValueError(f"no tuned parameters for {missing}")
    return {m: json.loads(rows[m]) for m in MODELS}


def member_params(spark: SparkSession, tables_dir: str) -> dict[str, dict]:
    """Tuned parameters of the three members after upserting the journal's best."""
    return params_from_store(effective_store(spark, tables_dir))


def cross_validation(rows: DataFrame, params: dict[str, dict], path: str,
                     reuse: bool = True) -> DataFrame:
    """Fold errors of members and ensemble over the fitting rows of ``rows``,
    written to ``path``; with ``reuse`` a finished result already there is kept."""
    spark = rows.sparkSession
    if not (reuse and sinks.path_exists(spark, f"{path}/_SUCCESS")):
        folded = validation.assign_folds(_fit_rows(rows), FOLDS, KEY).checkpoint()
        results = ensemble.cross_validate(folded, _columns(folded), params,
                                          list(range(FOLDS)), LABEL, SEED, f"{path}-models")
        df = spark.createDataFrame([tuple(r[f.name] for f in CV_SCHEMA.fields) for r in results],
                                   CV_SCHEMA)
        df.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(CV_SCHEMA).parquet(path)


def _cv_path(spark: SparkSession, tables_dir: str, params: dict[str, dict]) -> str:
    return output(spark, tables_dir, f"cv_runs/{fingerprint(spark, tables_dir, params)}")


def _cv_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold errors of members and ensemble, computed once per fingerprint."""
    params = member_params(spark, tables_dir)
    return cross_validation(feature_rows(spark, tables_dir), params,
                            _cv_path(spark, tables_dir, params))


def feature_importance(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Features ranked by how much the ensemble's fold errors grow when they are shuffled.

    The models of the cross-validation are used as they are.
    """
    rows = feature_rows(spark, tables_dir)
    params = member_params(spark, tables_dir)
    path = _cv_path(spark, tables_dir, params)
    cross_validation(rows, params, path)
    folded = validation.assign_folds(_fit_rows(rows), FOLDS, KEY)
    features = [c for c in rows.columns if c not in (KEY, LABEL, FLAG)]
    models = {k: PipelineModel.load(f"{path}-models/{k}") for k in range(FOLDS)}
    return importance.permutation_importance(folded, features, models, LABEL, seed)


def place_name_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place name as the mean label of other cells with that name, in long form."""
    rows = feature_rows(spark, tables_dir).where(F.col(FLAG).isNotNull())
    folds = (validation.assign_folds(_fit_rows(rows), FOLDS, KEY)
             .groupBy(KEY).agg(F.min("fold").alias(FOLD)))
    return encoding.mean_label_encoding(rows.join(folds, KEY, "left"), PLACE_NAMES, KEY, FLAG, LABEL)


def gbt_member_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold errors of each boosted member."""
    cv = _cv_run(spark, tables_dir).where(F.col("model") != "ensemble")
    return cv.select("model", "fold", "rows", "rmse", (-F.col("rmse")).alias("neg_rmse"))


def ensemble_cv_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold errors of the averaged ensemble with fit and score times."""
    cv = _cv_run(spark, tables_dir).where(F.col("model") == "ensemble")
    return cv.select("fold", "rows", "rmse", (-F.col("rmse")).alias("neg_rmse"),
                     "fit_time_s", "score_time_s")


def _model_path(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the saved ensemble; new inputs can be scored with it."""
    return output(spark, tables_dir, f"ensemble_model-v{FORMAT_VERSION}")


def fit_and_save(rows: DataFrame, params: dict[str, dict], path: str) -> PipelineModel:
    """Fit preprocessing and members on every fitting row (seed 42) and save the
    whole model to ``path``, replacing the previous one."""
    fit = _fit_rows(rows)
    fitted = ensemble.fit_ensemble(fit, _columns(fit), params, LABEL, SEED)
    fitted.model.write().overwrite().save(path)
    return fitted.model


def fit_final_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """Fit the ensemble on all fitting rows and save it."""
    return fit_and_save(feature_rows(spark, tables_dir), member_params(spark, tables_dir),
                        _model_path(spark, tables_dir))


def log_scores(scores: DataFrame) -> None:
    """Log per-fold and mean cross-validation scores."""
    rows = scores.orderBy("fold").collect()
    for r in rows:
        log.info("fold %d: rmse %.6f (%d rows)", r["fold"], r["rmse"], r["rows"])
    log.info("mean neg_rmse %.6f", validation.mean_score([r["rmse"] for r in rows]))


def ensemble_cv_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validate the ensemble, log the scores, then fit and save the final model."""
    member_params(spark, tables_dir)
    scores = ensemble_cv_score(spark, tables_dir)
    log_scores(scores)
    fit_final_model(spark, tables_dir)
    return scores


def score_rows(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """hex_id, each member's prediction and their mean for every scoring row."""
    out = ensemble.score(model, _score_rows(rows), list(MODELS))
    return out.select(KEY, *[ensemble.member_column(m) for m in MODELS],
                      F.col(ensemble.PREDICTION).alias(LABEL))


def ensemble_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the unlabelled cells with the saved model (fitted if absent) and
    write the submission CSV."""
    path = _model_path(spark, tables_dir)
    if sinks.path_exists(spark, f"{path}/metadata"):
        model = PipelineModel.load(path)
    else:
        model = fit_final_model(spark, tables_dir)
    scored = score_rows(feature_rows(spark, tables_dir), model)
    sub = output(spark, tables_dir, "submission")
    sinks.write_csv(scored.select(KEY, LABEL), sub)
    return scored


def model_reload_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the saved ensemble and score the unlabelled cells; fails without one."""
    path = _model_path(spark, tables_dir)
    if not sinks.path_exists(spark, f"{path}/metadata"):
        raise FileNotFoundError(f"no saved model at {path}")
    return score_rows(feature_rows(spark, tables_dir), PipelineModel.load(path)).select(KEY, LABEL)


def visited_cell_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the saved model for visited cells that neither cell table lists.

    They get every feature that follows from pings and from the cell's centre; place names
    and census figures are missing.  Without a saved model, training runs first.
    """
    path = _model_path(spark, tables_dir)
    if not sinks.path_exists(spark, f"{path}/metadata"):
        ensemble_cv_training(spark, tables_dir)
    t = tables(spark, tables_dir)
    listed = t.train_cells.select(KEY).union(t.test_cells.select(KEY))
    profile = mobility.cell_mobility_profile(indexed_pings(spark, tables_dir))
    cells = with_centre(profile.select(KEY).join(listed, KEY, "left_anti")).checkpoint()
    unlabelled = cells.select(KEY, F.lit(None).cast("double").alias(LABEL), F.lit(False).alias(FLAG))
    no_address = spark.createDataFrame([], census_rows(spark, tables_dir).schema)
    rows = assembly.feature_table(
        unlabelled, no_address, profile, geo.cell_anchor_features(cells, anchors(spark, tables_dir)),
        t.quality_of_life, price_summary(spark, tables_dir))
    scored = score_rows(rows, PipelineModel.load(path)).select(KEY, LABEL)
    return cells.join(scored, KEY).select(KEY, "lat", "lon", LABEL)
