"""Exact quantiles of a few groups that may be too large for one task each.

The built-in exact percentile gathers all distinct values of a group in one place.  Here the
values are counted once, and each wanted position is then narrowed down: the range in which
it lies is cut into bins, the rows of each bin are counted, and the bin with the position
becomes the next range.  Only counts of bins ever meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

BINS = 4096


def group_quantiles(rows: DataFrame, group: str, value: str, shares: dict[str, float]) -> DataFrame:
    """``(group, n, *shares)``: number of values of each group, and its quantiles.

    ``shares`` names each result column and the share of values below it; 0.5 is the median.
    The quantile of the share p lies at position ``p * (n - 1)`` of the sorted values,
    counted from 0, between two values in proportion.  Null and NaN values are left out; null
    is a group of its own, and groups without a value are missing.
    """
    checkpoint_dir(rows.sparkSession)
    number = F.col(value).cast("double")
    counts = (rows.select(F.col(group).alias("group"), number.alias("v"))
              .where("v is not null and not isnan(v)")
              .groupBy("group", "v").agg(F.count("*").alias("n")).checkpoint())
    sizes = counts.groupBy("group").agg(F.sum("n").alias("n"), F.min("v").alias("low"),
                                        F.max("v").alias("high"))
    at = {name: F.lit(share) * (F.col("n") - 1) for name, share in shares.items()}
    wanted = F.array_distinct(F.array(*[edge(place).cast("bigint") for place in at.values()
                                        for edge in (F.floor, F.ceil)]))
    places = sizes.select("group", F.explode(wanted).alias("place"), F.lit(0).cast("bigint")
                          .alias("before"), "low", "high").checkpoint()
    running = (Window.partitionBy("group", "place").orderBy("bin")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = []
    while True:
        found.append(places.where("low = high"))
        places = places.where("low < high").withColumnRenamed("group", "of")
        if places.isEmpty():
            break
        share = F.col("v") / 2 - F.col("low") / 2  # halves, so that no difference overflows
        cut = F.floor(share / (F.col("high") / 2 - F.col("low") / 2) * BINS)
        bins = (counts.join(places, counts["group"].eqNullSafe(places["of"])
                            & F.col("v").between(F.col("low"), F.col("high")))
                .groupBy("group", "place", "before", F.least(cut, F.lit(BINS - 1)).alias("bin"))
                .agg(F.sum("n").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")))
        places = (bins.withColumn("until", F.col("before") + F.sum("n").over(running))
                  .where("place < until and place >= until - n")
                  .select("group", "place", (F.col("until") - F.col("n")).alias("before"),
                          "low", "high").checkpoint())
    values = (reduce(DataFrame.unionByName, found).groupBy("group")
              .agg(F.map_from_entries(F.collect_list(F.struct("place", "low"))).alias("at"))
              .withColumnRenamed("group", "of"))
    joined = sizes.join(values, sizes["group"].eqNullSafe(values["of"]))

    def between(place):
        low, high = (F.element_at("at", edge(place).cast("bigint")) for edge in (F.floor, F.ceil))
        return low + (high - low) * (place - F.floor(place))

    return joined.select(F.col("group").alias(group), "n",
                         *[between(place).alias(name) for name, place in at.items()])


def with_group_median(summary: DataFrame, rows: DataFrame, group: str, value: str,
                      name: str) -> DataFrame:
    """``summary``, one row per ``group`` of ``rows``, with the exact median of ``value``."""
    medians = group_quantiles(rows.select(group, value), group, value, {name: 0.5}).select(
        F.col(group).alias("of"), name)
    return summary.join(medians, summary[group].eqNullSafe(medians["of"]), "left").drop("of")
