"""The averaged ensemble of three gradient-boosted tree members.

A fitted ensemble is one ``PipelineModel``: the preprocessing stages, the three
``GBTRegressionModel`` members (each writing its own prediction column) and a
``SQLTransformer`` that averages them.  It saves and loads as a whole.

Fits are distributed MLlib jobs.  Independent fits (members, folds) are
submitted from driver threads so that several run at once; each thread's jobs
are scheduled by Spark like any other.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.learn import params as P
from tessera.learn.encoding import PART, PARTS
from tessera.learn.preprocess import FeatureColumns, fit_preprocessing
from tessera.learn.validation import rmse_by_fold
from tessera.session import checkpoint_dir

PREDICTION = "prediction"
MAX_PARALLEL_FITS = 8


def member_column(model: str) -> str:
    return f"pred_{model}"


def gbt(model: str, member_params: dict, seed: int = 42,
        n_rows: int = 1, label_variance: float = 0.0) -> GBTRegressor:
    settings = P.gbt_settings(model, member_params, n_rows, label_variance)
    # Checkpointing every 10 trees keeps the boosting lineage short; without it a
    # few hundred trees overflow the stack when tasks are serialised.
    return GBTRegressor(featuresCol="features", labelCol="label",
                        predictionCol=member_column(model), seed=seed,
                        checkpointInterval=10, **settings)


def averaging_stage(models: list[str]) -> SQLTransformer:
    mean = " + ".join(member_column(m) for m in models)
    return SQLTransformer(
        statement=f"SELECT *, ({mean}) / {float(len(models))} AS {PREDICTION} FROM __THIS__")


@dataclass
class FitResult:
    model: PipelineModel
    fit_seconds: float
    member_seconds: dict = field(default_factory=dict)


def _labelled(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def fit_ensemble(fit_rows: DataFrame, columns: FeatureColumns, member_params: dict[str, dict],
                 label: str = "cost_of_living", seed: int = 42,
                 pool: ThreadPoolExecutor | None = None, key: str = "hex_id") -> FitResult:
    """Fit preprocessing and the members on ``fit_rows``; members fit concurrently.

    Rows with the same ``key`` never learn from each other's labels in the preprocessing.
    """
    checkpoint_dir(fit_rows.sparkSession)
    start = time.time()
    parted = fit_rows.withColumn(PART, F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int"))
    prep = fit_preprocessing(parted, columns, label=label)
    train = prep.transform(_labelled(parted, label)).select("features", "label").checkpoint()
    size = fit_rows.agg(F.count("*"), F.var_pop(F.col(label).cast("double"))).first()
    models = list(member_params)

    def fit_member(m):
        t = time.time()
        fitted = gbt(m, member_params[m], seed, size[0], size[1] or 0.0).fit(train)
        return m, fitted, time.time() - t

    if pool is None:
        with ThreadPoolExecutor(max_workers=len(models)) as own:
            fitted = list(own.map(fit_member, models))
    else:
        fitted = list(pool.map(fit_member, models))
    by_name = {m: f for m, f, _ in fitted}
    stages = list(prep.stages) + [by_name[m] for m in models] + [averaging_stage(models)]
    return FitResult(PipelineModel(stages), time.time() - start,
                     {m: s for m, _, s in fitted})


def score(model: PipelineModel, rows: DataFrame, models: list[str],
          keep: tuple[str, ...] = ("hex_id",)) -> DataFrame:
    """Member predictions and their mean for every row, the key carried on the row."""
    out = model.transform(rows)
    return out.select(*keep, *[member_column(m) for m in models], PREDICTION)


def cross_validate(rows: DataFrame, columns: FeatureColumns, member_params: dict[str, dict],
                   folds: list[int], label: str = "cost_of_living", seed: int = 42,
                   models_path: str | None = None) -> list[dict]:
    """Fold-wise errors of the members and the ensemble.

    ``rows`` carry a ``fold`` column; every statistic of fold ``k`` is fitted on
    the other folds only.  Folds are fitted concurrently.  With ``models_path`` the
    model fitted without fold ``k`` is saved below it as ``<k>``.
    """
    models = list(member_params)
    member_pool = ThreadPoolExecutor(max_workers=MAX_PARALLEL_FITS)

    def run_fold(k: int) -> list[dict]:
        fit = rows.where(F.col("fold") != k)
        held = rows.where(F.col("fold") == k)
        result = fit_ensemble(fit, columns, member_params, label, seed, member_pool)
        if models_path:
            result.model.write().overwrite().save(f"{models_path}/{k}")
        t = time.time()
        scored = result.model.transform(_labelled(held, label))
        errors = rmse_by_fold(scored, "label", [member_column(m) for m in models] + [PREDICTION])
        score_seconds = time.time() - t
        out = []
        for name in models + ["ensemble"]:
            col = PREDICTION if name == "ensemble" else member_column(name)
            n, rmse = errors.get((col, k), (0, None))
            out.append({"model": name, "fold": k, "rows": n, "rmse": rmse,
                        "fit_time_s": result.fit_seconds, "score_time_s": score_seconds})
        return out

    try:
        with ThreadPoolExecutor(max_workers=len(folds)) as fold_pool:
            results = list(fold_pool.map(run_fold, folds))
    finally:
        member_pool.shutdown()
    return [r for fold_rows in results for r in fold_rows]
