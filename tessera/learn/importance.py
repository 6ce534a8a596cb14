"""Permutation importance: how much worse the ensemble gets when a feature is shuffled.

Every fold is scored by the model fitted on the other folds, once as it is and once for each
feature with that feature's values dealt out anew among the rows of the fold.  Nothing is
refitted.  Dealing works by position: the values in random order and the rows in a fixed
order are both numbered, and equal numbers meet.  All features and folds are numbered in one
distributed sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.learn.ensemble import PREDICTION
from tessera.learn.validation import with_positions
from tessera.session import checkpoint_dir


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def shuffled_values(rows: DataFrame, features: list[str], seed: int) -> DataFrame:
    """``(row_id, shuffled, value)``: for every row and feature the text of the value that the
    row gets from some row of the same ``fold``, nulls included.

    ``rows`` need a unique ``row_id``.  The deal depends on the seed and the rows' contents
    only, not on their order.
    """
    content = F.xxhash64(*[F.col(_quoted(c)) for c in rows.columns if c != "row_id"])
    cells = F.explode(F.array(*[F.struct(F.lit(name).alias("shuffled"),
                                         F.col(_quoted(name)).cast("string").alias("value"))
                                for name in features]))
    long = rows.select("fold", "row_id", content.alias("content"), cells.alias("cell")).select(
        "fold", "row_id", "content", "cell.*")
    dice = F.xxhash64("content", "shuffled", F.lit(seed))
    # Both sides have the same number of rows for each fold and feature, so numbers that run
    # through all of them stay within the fold and feature.
    values = with_positions(long.select("fold", "shuffled", "value", dice.alias("dice")),
                            "fold", "shuffled", "dice").select("position", "value")
    takers = with_positions(long.select("fold", "shuffled", "content", "row_id"),
                            "fold", "shuffled", "content").select("position", "row_id", "shuffled")
    return takers.join(values, "position").drop("position")


def permutation_importance(rows: DataFrame, features: list[str], models: dict[int, PipelineModel],
                           label: str, seed: int = 42) -> DataFrame:
    """``(feature, importance, rank)``: mean growth of the folds' errors, the highest first.

    ``models`` holds, for each ``fold`` of the rows, the model fitted without it.  A feature
    whose values are all alike within every fold has importance 0.
    """
    checkpoint_dir(rows.sparkSession)
    rows = rows.withColumn("row_id", F.monotonically_increasing_id()).checkpoint()
    dealt = rows.join(shuffled_values(rows, features, seed), "row_id")
    types = dict(rows.dtypes)
    own = reduce(lambda value, name: value.when(F.col("shuffled") == name,
                                                F.col(_quoted(name)).cast("string")),
                 features, F.when(F.lit(False), F.lit(None).cast("string")))
    changed = dealt.withColumn("moved", ~own.eqNullSafe(F.col("value"))).withColumns({
        name: F.when(F.col("shuffled") == name, F.col("value").cast(types[name]))
        .otherwise(F.col(_quoted(name))) for name in features})
    plain = rows.withColumns({"shuffled": F.lit(None).cast("string"), "moved": F.lit(False)})
    both = changed.drop("value").unionByName(plain).checkpoint()
    error = F.sqrt(F.avg(F.pow(F.col(label) - F.col(PREDICTION), 2)))
    errors = reduce(DataFrame.unionByName, [
        model.transform(both.where(F.col("fold") == fold)).groupBy("fold", "shuffled")
        .agg(error.alias("rmse"), F.max("moved").alias("moved"))
        for fold, model in models.items()]).checkpoint()
    before = errors.where("shuffled is null").select("fold", F.col("rmse").alias("before"))
    growth = F.when(F.col("moved"), F.col("rmse") - F.col("before")).otherwise(0.0)
    # One row per feature from here on.
    order = Window.orderBy(F.desc("importance"), "feature")
    return (errors.where("shuffled is not null").join(before, "fold")
            .groupBy(F.col("shuffled").alias("feature"))
            # Equal errors may differ in their last digits, as rows are summed in any order.
            .agg(F.round(F.avg(growth), 15).alias("importance"))
            .withColumn("rank", F.row_number().over(order)))
