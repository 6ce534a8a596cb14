"""Place names as numbers: the mean label of other cells with the same name."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader,
                             MLWritable, MLWriter)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "__part"  # number of the part of the fitting rows that a row belongs to
PARTS = 5


def _adding(name: str, kind: str):
    return lambda total, fold: total + F.coalesce(fold[name], F.lit(0).cast(kind))


def _gathered(sums: DataFrame, *keys: str) -> DataFrame:
    """Sums of the folds by ``keys``, in the order of the folds."""
    return sums.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("fold", "s", "n"))).alias("folds"))


def _mean(folds: str, own: Column) -> Column:
    """Mean label of all folds but a row's own, which takes no part, not even in rounding."""
    used = F.filter(folds, lambda f: own.isNull() | (f["fold"] != own))
    s, n = (F.aggregate(used, F.lit(0).cast(kind), _adding(name, kind))
            for name, kind in (("s", "double"), ("n", "bigint")))
    return F.when(n > 0, s / n)


def _texts(features: list[str]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").alias("text"))
                               for c in features]))


def mean_label_encoding(rows: DataFrame, features: list[str], key: str, flag: str,
                        label: str) -> DataFrame:
    """``(key, flag, feature, value)`` for every row and text feature.

    Rows whose ``flag`` holds have a label and a ``fold``; they learn from the other folds only,
    so that no label enters its own row.  All other rows learn from all of these.  The value is
    the mean label of the rows learned from that have the same text (null equals null), else
    of all rows learned from, else null.

    Sums are kept by name and fold and added up per name.  A frequent name is summed before
    it is shuffled, and the width of the result doesn't grow with the number of names.
    """
    long = rows.select(key, flag, label, "fold", _texts(features).alias("cell")).select(
        key, flag, label, F.when(F.col(flag), F.col("fold")).alias("fold"), "cell.*")
    by_fold = (long.where(F.col(flag)).groupBy("feature", "text", "fold")
               .agg(F.sum(label).alias("s"), F.count(label).alias("n")))

    names = _gathered(by_fold, "feature", "text").alias("name")
    total = _gathered(by_fold.groupBy("feature", "fold").agg(F.sum("s").alias("s"), F.sum("n").alias("n")),
                     "feature").alias("total")
    row = long.alias("row")
    joined = (row.join(names, (F.col("row.feature") == F.col("name.feature"))
                       & F.col("row.text").eqNullSafe(F.col("name.text")), "left")
              .join(total, F.col("row.feature") == F.col("total.feature"), "left"))
    return joined.select(f"row.{key}", f"row.{flag}", "row.feature",
                         F.coalesce(_mean("name.folds", F.col("fold")),
                                    _mean("total.folds", F.col("fold"))).alias("value"))


class NameMeans(Transformer, MLWritable, MLReadable):
    """Adds a number for each text column: the mean label of the fitting rows with that text.

    Texts that no fitting row has get the mean of all.  Rows with a number in column ``PART``
    learn from the other parts only, so that no label enters its own row.  The means are a
    table, joined to the rows and saved with the model, whatever the number of names.
    """

    features = Param(Params._dummy(), "features", "text columns", TypeConverters.toListString)
    outputs = Param(Params._dummy(), "outputs", "new columns", TypeConverters.toListString)

    def __init__(self, features: list[str] = (), outputs: list[str] = (),
                 names: DataFrame | None = None):
        super().__init__()
        self._set(features=list(features), outputs=list(outputs))
        self.names = names  # feature, text, folds; the row without feature counts all rows

    @classmethod
    def fit(cls, rows: DataFrame, features: list[str], outputs: list[str], label: str) -> NameMeans:
        """Learn from ``rows``, which have a ``PART``."""
        sums = (rows.select(label, F.col(PART).alias("fold"), _texts(features).alias("cell"))
                .groupBy("cell.feature", "cell.text", "fold")
                .agg(F.sum(label).alias("s"), F.count(label).alias("n")))
        total = rows.groupBy(F.col(PART).alias("fold")).agg(F.sum(label).alias("s"),
                                                            F.count(label).alias("n"))
        nothing = F.lit(None).cast("string")
        names = _gathered(sums, "feature", "text").unionByName(
            _gathered(total).select(nothing.alias("feature"), nothing.alias("text"), "folds"))
        return cls(features, outputs, names.checkpoint())

    def _transform(self, rows: DataFrame) -> DataFrame:
        own = F.col(PART) if PART in rows.columns else F.lit(None).cast("int")
        total = self.names.where("feature is null").select(F.col("folds").alias("__all"))
        out = rows.crossJoin(F.broadcast(total))
        for feature, output in zip(self.getOrDefault("features"), self.getOrDefault("outputs")):
            means = self.names.where(F.col("feature") == feature).select(
                F.col("text").alias("__text"), F.col("folds").alias("__folds"))
            out = (out.join(means, F.col(f"`{feature}`").eqNullSafe(F.col("__text")), "left")
                   .withColumn(output, F.coalesce(_mean("__folds", own), _mean("__all", own), F.lit(0.0)))
                   .drop("__text", "__folds"))
        return out.drop("__all")

    def write(self) -> MLWriter:
        return _NameMeansWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _NameMeansReader()


class _NameMeansWriter(MLWriter):
    def __init__(self, stage: NameMeans):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.names.write.parquet(f"{path}/names")


class _NameMeansReader(MLReader):
    def load(self, path: str) -> NameMeans:
        stage = NameMeans(names=self.sparkSession.read.parquet(f"{path}/names"))
        DefaultParamsReader.getAndSetParams(
            stage, DefaultParamsReader.loadMetadata(path, self.sparkSession))
        return stage
