"""The tuning journal: typed trials, best trials, the parameter store and audits.

The journal is an append-only table of trials.  The given journal table is
never modified; trials run by this library are appended below the working
folder, one committed Parquet write per finished trial, and both are read
together.  The parameter store is replaced as a whole by publishing a new
version (see ``sources.sinks.publish_version``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.learn.params import MODELS, SEARCH_SPACES

# A key and the text of the number that follows it.
_NUMBER = r'"((?:[^"\\]|\\.)*)"\s*:\s*(-?[0-9][0-9.eE+-]*)'

TRIAL_SCHEMA = T.StructType([
    T.StructField("study_name", T.StringType()), T.StructField("trial_number", T.LongType()),
    T.StructField("state", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("params_json", T.StringType()),
    T.StructField("datetime_start", T.TimestampNTZType()),
    T.StructField("datetime_complete", T.TimestampNTZType()),
])


def params_map(json_text):
    """JSON object text to map<string,string>: numbers exactly as written,
    strings unquoted, JSON null as null, nested values as JSON text.  The last of
    repeated keys counts.  Anything but an object gives null."""
    parsed = F.from_json(json_text, "map<string,string>")
    keys, numbers = (F.regexp_extract_all(json_text, F.lit(_NUMBER), i) for i in (1, 2))
    written = F.arrays_zip(keys.alias("key"), numbers.alias("text"))

    def as_written(key, value):
        # Parsing rewrites numbers (0.10 becomes 0.1); take the text of the same number.
        same = F.filter(written, lambda x: (x["key"] == key) & (
            x["text"].try_cast("double") == value.try_cast("double")))
        return F.coalesce(F.try_element_at(same, F.lit(-1))["text"], value)

    return F.transform_values(parsed, as_written)


def parse_trials(trial_log: DataFrame) -> DataFrame:
    model = F.regexp_replace(F.col("study_name"), "_study$", "")
    return trial_log.select(
        model.alias("model"), F.col("trial_number").alias("trial"), "state",
        F.col("value").alias("score"), params_map(F.col("params_json")).alias("params"),
        F.col("datetime_start").alias("started"), F.col("datetime_complete").alias("finished"))


def _complete(trials: DataFrame) -> DataFrame:
    return trials.where((F.col("state") == "COMPLETE") & F.col("score").isNotNull()
                        & ~F.isnan("score"))


def best_trials(trials: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each model's highest-scoring finished trial, ties to the lowest number."""
    w = Window.partitionBy("model").orderBy(F.desc("score"), F.asc("trial"))
    ranked = _complete(trials).withColumn("__r", F.row_number().over(w))
    return ranked.where("__r = 1").select("model", "trial", "score", "params", *extra)


def history_summary(trials: DataFrame) -> DataFrame:
    state = F.col("state")
    done = (state == "COMPLETE")
    return trials.groupBy("model").agg(
        F.count(F.lit(1)).alias("trials"),
        F.sum(done.cast("bigint")).alias("complete"),
        F.sum((state == "FAIL").cast("bigint")).alias("failed"),
        F.sum((state == "RUNNING").cast("bigint")).alias("running"),
        F.max(F.when(done & ~F.isnan("score"), F.col("score"))).alias("best_score"),
        F.max("finished").alias("last_finished"))


def _space_table(spark: SparkSession) -> DataFrame:
    rows = [(m, p.name, p.kind, None if p.low is None else float(p.low),
             None if p.high is None else float(p.high), list(p.choices))
            for m, space in SEARCH_SPACES.items() for p in space]
    return spark.createDataFrame(
        rows, "model string, parameter string, kind string, low double, high double, "
              "choices array<string>")


def space_audit(trials: DataFrame) -> DataFrame:
    """Trial parameters that are missing, unknown or outside the search space."""
    spark = trials.sparkSession
    space = F.broadcast(_space_table(spark))
    known = trials.where(F.col("model").isin(*MODELS))
    present = known.select("model", "trial", F.explode_outer("params").alias("parameter", "value"))
    present = present.where(F.col("parameter").isNotNull())
    expected = known.select("model", "trial").distinct().join(space, "model")
    missing = (expected.join(present.where(F.col("value").isNotNull()),
                             ["model", "trial", "parameter"], "left_anti")
               .select("model", "trial", "parameter", F.lit(None).cast("string").alias("value"),
                       F.lit("missing").alias("problem")))
    unknown = (present.join(space, ["model", "parameter"], "left_anti")
               .select("model", "trial", "parameter", "value", F.lit("unknown").alias("problem")))
    num = F.col("value").try_cast("double")
    inside = F.when(F.col("kind") == "choice", F.array_contains("choices", F.col("value"))).when(
        F.col("kind") == "int", num.between(F.col("low"), F.col("high")) & (num == F.floor(num))
    ).otherwise(num.between(F.col("low"), F.col("high")) & ~F.isnan(num))
    outside = (present.where(F.col("value").isNotNull()).join(space, ["model", "parameter"])
               .where(~F.coalesce(inside, F.lit(False)))
               .select("model", "trial", "parameter", "value",
                       F.lit("out_of_range").alias("problem")))
    return missing.unionByName(unknown).unionByName(outside)


def upsert_best(store: DataFrame, best: DataFrame) -> DataFrame:
    """The store with each model of ``best`` replaced or added (score, params_json)."""
    kept = store.join(best.select("model"), "model", "left_anti").select(
        "model", "score", "params_json")
    return kept.unionByName(best.select("model", "score", "params_json"))


def check_store(store: DataFrame) -> None:
    repeated = store.groupBy("model").count().where("count > 1").limit(1).collect()
    if repeated:
        raise ValueError(f"parameter store holds model {repeated[0]['model']!r} more than once")
