"""Assembly of the cell feature table and its validation reports.

The feature table is the labelled and scoring cells, left-joined in order to the
census-matched addresses, the mobility profile and the anchor features (all
keyed by ``hex_id``), then to the city quality indices and mean prices through
the nearest city.  Joins on ``hex_id`` share one hash partitioning, so each
cell-keyed input is shuffled once; the city tables are small fixed tables,
and Spark broadcasts them when their size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.cleaning import strict_double


def tagged_union(train_cells: DataFrame, test_cells: DataFrame) -> DataFrame:
    """Labelled rows flagged ``train = true`` stacked on scoring rows, label as double."""
    train = train_cells.select("hex_id", F.col("cost_of_living").cast("double"),
                               F.lit(True).alias("train"))
    test = test_cells.select(
        "hex_id", strict_double(F.col("cost_of_living"), "cost_of_living").alias("cost_of_living"),
        F.lit(False).alias("train"))
    return train.unionByName(test)


def join_on_city(left: DataFrame, right: DataFrame, left_key: str = "closest_city",
                 right_key: str = "city", suffix: str = "_right") -> DataFrame:
    """Left join on differently named keys, dropping the right key.

    Right columns whose name already exists on the left get ``suffix``.
    """
    taken = set(left.columns)
    renamed = right.select(F.col(right_key).alias("__key"), *[
        F.col(f"`{c}`").alias(c + suffix if c in taken else c)
        for c in right.columns if c != right_key])
    joined = left.join(renamed, F.col(left_key) == F.col("__key"), "left")
    return joined.drop("__key")


def city_attributes(anchor_features: DataFrame, quality: DataFrame,
                    prices: DataFrame) -> DataFrame:
    """hex_id and closest city, then quality indices, then mean prices of that city."""
    base = anchor_features.select("hex_id", "closest_city")
    return join_on_city(join_on_city(base, quality), prices)


def feature_table(cells: DataFrame, census_rows: DataFrame, profile: DataFrame,
                  anchor_features: DataFrame, quality: DataFrame,
                  prices: DataFrame) -> DataFrame:
    """The model's feature table: one row per cell and per combination of its
    address rows (repeated keys multiply rows, as unchecked left joins do)."""
    out = (cells.join(census_rows, "hex_id", "left")
           .join(profile, "hex_id", "left")
           .join(anchor_features, "hex_id", "left"))
    out = join_on_city(out, quality)
    return join_on_city(out, prices)


def key_copies(feature_rows: DataFrame, addresses: DataFrame) -> DataFrame:
    """Cells that occur more than once in the feature table, with their causes."""
    cols = [F.col(f"`{c}`") for c in feature_rows.columns]
    grouped = feature_rows.groupBy("hex_id", "train").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*cols)).alias("distinct_rows"))
    repeated = grouped.where(F.col("copies") > 1)
    addr = addresses.groupBy("hex_id").agg(F.count(F.lit(1)).alias("address_rows"))
    joined = repeated.join(addr, repeated.hex_id.eqNullSafe(addr.hex_id), "left")
    return joined.select(repeated.hex_id, "train", "copies",
                         F.coalesce("address_rows", F.lit(0)).alias("address_rows"),
                         "distinct_rows")


def side_table_keys(census: DataFrame, quality: DataFrame, addresses: DataFrame,
                    train_cells: DataFrame, test_cells: DataFrame) -> DataFrame:
    """Join keys that repeat in a side table: source, key, copies."""
    def repeats(df: DataFrame, source: str, parts: list[str]) -> DataFrame:
        all_null = F.lit(True)
        for p in parts:
            all_null = all_null & F.col(p).isNull()
        if len(parts) == 1:
            key = F.col(parts[0]).cast("string")
        else:
            key = F.concat_ws("|", *[F.coalesce(F.col(p), F.lit("")) for p in parts])
        keyed = df.select(F.when(all_null, F.lit(None)).otherwise(key).alias("key"))
        return (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1)
                .select(F.lit(source).alias("source"), "key", "copies"))

    cells = train_cells.select("hex_id").unionByName(test_cells.select("hex_id"))
    parts = [repeats(census, "census", ["province", "county", "district"]),
             repeats(quality, "quality_of_life", ["city"]),
             repeats(addresses, "addresses", ["hex_id"]),
             repeats(cells, "cells", ["hex_id"])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missingness(feature_rows: DataFrame, exclude=("hex_id", "cost_of_living", "train")) -> DataFrame:
    """Rows missing each feature (null or NaN), split by the train flag."""
    numeric = {f.name for f in feature_rows.schema.fields
               if f.dataType.typeName() in ("double", "float")}
    features = [c for c in feature_rows.columns if c not in exclude]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(features):
        col = F.col(f"`{c}`")
        miss = col.isNull() | F.isnan(col) if c in numeric else col.isNull()
        aggs.append(F.sum(miss.cast("bigint")).alias(f"m{i}"))
    flags = feature_rows.sparkSession.createDataFrame([(True,), (False,)], "train boolean")
    per_flag = flags.join(feature_rows.groupBy("train").agg(*aggs), "train", "left")
    stacked = per_flag.select(
        "train", F.coalesce("__rows", F.lit(0)).alias("rows"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                     F.coalesce(F.col(f"m{i}"), F.lit(0)).alias("missing"))
                            for i, c in enumerate(features)])).alias("m"))
    return stacked.select(
        F.col("m.column").alias("column"), "train", "rows",
        F.col("m.missing").alias("missing"),
        F.when(F.col("rows") > 0, F.col("m.missing") / F.col("rows")).alias("missing_share"))


def cell_coverage(cells_rows: DataFrame, addresses: DataFrame, census_rows: DataFrame,
                  profile: DataFrame, closest: DataFrame) -> DataFrame:
    """Per labelled or scoring row: which inputs reach the cell."""
    addr = addresses.groupBy("hex_id").agg(F.count(F.lit(1)).alias("address_rows"))
    matched = census_rows.groupBy("hex_id").agg(
        F.max(F.col("pop_density_km2").isNotNull()).alias("census_matched"))
    out = (cells_rows.join(addr, "hex_id", "left").join(matched, "hex_id", "left")
           .join(profile.select("hex_id", "devices_count"), "hex_id", "left")
           .join(closest, "hex_id", "left"))
    return out.select(
        "hex_id", "train", F.coalesce("address_rows", F.lit(0)).alias("address_rows"),
        F.coalesce("census_matched", F.lit(False)).alias("census_matched"),
        F.coalesce("devices_count", F.lit(0)).alias("devices_count"), "closest_city")
