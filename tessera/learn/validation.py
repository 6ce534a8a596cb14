"""Contiguous cross-validation folds and fold-wise error measures.

Folds are contiguous blocks of the fitting rows in key order, the first
``n mod k`` blocks one row longer.  Ranking rows needs their global position,
which is computed without moving all rows into one task: distinct keys are
range-partitioned and sorted, the per-partition row counts (one small row per
partition) give each partition's offset, and a running sum inside each
partition gives each key's first position.  Rows sharing a key take
consecutive positions in a fixed order of their contents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def fold_of_rank(rank: Column, n: int, k: int) -> Column:
    """Fold number of a 0-based position among ``n`` rows cut into ``k`` blocks."""
    q, r = divmod(n, k)
    big = r * (q + 1)
    if q == 0:
        return rank.cast("int")
    return F.when(rank < big, F.floor(rank / (q + 1))).otherwise(
        F.lit(r) + F.floor((rank - big) / q)).cast("int")


def key_positions(rows: DataFrame, key: str = "hex_id", partitions: int | None = None) -> DataFrame:
    """``key, start, copies``: first 0-based position of each key in key order."""
    spark = rows.sparkSession
    checkpoint_dir(spark)
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    ranged = (counts.repartitionByRange(parts, key)
              .withColumn("part", F.spark_partition_id())
              .checkpoint())
    sizes = sorted((r["part"], r["n"]) for r in
                   ranged.groupBy("part").agg(F.sum("copies").alias("n")).collect())
    offsets, total = {}, 0
    for part, n in sizes:
        offsets[part] = total
        total += n
    offset = F.element_at(F.create_map(*[F.lit(x) for kv in offsets.items() for x in kv]),
                          F.col("part")) if offsets else F.lit(0)
    w = (Window.partitionBy("part").orderBy(key)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ranged.select(key, "copies",
                         (offset + F.sum("copies").over(w) - F.col("copies")).alias("start"))


def with_positions(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their 0-based ``position`` when sorted by ``order``, in parallel.

    Rows are sorted in ranges; the sizes of the ranges, one number each, give their offsets.
    """
    checkpoint_dir(rows.sparkSession)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    place = F.monotonically_increasing_id()  # the partition above 33 bits of place in it
    ranged = (rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("__place", place).checkpoint())
    part = F.shiftright("__place", 33)
    offsets, total = [F.lit(-1), F.lit(0)], 0
    for number, n in sorted(ranged.groupBy(part).count().collect()):
        offsets += [F.lit(number), F.lit(total)]
        total += n
    within = F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    start = F.element_at(F.create_map(*offsets).cast("map<bigint,bigint>"), part)
    return ranged.withColumn("position", start + within).drop("__place")


def assign_folds(rows: DataFrame, k: int = 5, key: str = "hex_id") -> DataFrame:
    """``rows`` with an int ``fold`` column: contiguous blocks in key order."""
    positions = key_positions(rows, key)
    n = positions.agg(F.sum("copies")).first()[0] or 0
    content = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    ranked = rows.withColumn("__h", content).withColumn(
        "__j", F.row_number().over(Window.partitionBy(key).orderBy("__h")) - 1)
    with_pos = ranked.join(positions.select(key, "start"), key)
    rank = F.col("start") + F.col("__j")
    return with_pos.withColumn("fold", fold_of_rank(rank, n, k) if n else F.lit(0)).drop(
        "__h", "__j", "start")


def rmse_by_fold(scored: DataFrame, label: str, predictions: list[str]) -> dict:
    """{(prediction column, fold): (rows, rmse)} from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, p in enumerate(predictions):
        aggs.append(F.sqrt(F.avg(F.pow(F.col(label) - F.col(p), 2))).alias(f"r{i}"))
    out = {}
    for row in scored.groupBy("fold").agg(*aggs).collect():
        for i, p in enumerate(predictions):
            out[(p, row["fold"])] = (row["rows"], row[f"r{i}"])
    return out


def mean_score(rmses: list[float]) -> float:
    """The run's score: mean of per-fold negative RMSEs (not a pooled error)."""
    return -sum(rmses) / len(rmses) if rmses else math.nan
