"""Declared schemas and readers of the model's input tables.

Every input is read with a declared schema, never an inferred one: cell ids are
text (a CSV reader would turn some of them into numbers), the scoring label is
text as a blank CSV column would be, and place names keep their exact spelling.
Tables live as ``<folder>/<name>.parquet``; a folder of CSV files with headers
can be read through the same schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.sources.sinks import path_exists

# Item columns of the scraped price table, in table order.
PRICE_ITEMS = [
    "meal_inexpensive_restaurant", "meal_for_two_mid_range", "fast_food_combo",
    "domestic_beer_draught", "cappuccino", "soft_drink_033l", "water_033l", "milk_1l",
    "bread_500g", "rice_1kg", "eggs_12", "chicken_fillet_1kg", "apples_1kg",
    "tomato_1kg", "gasoline_1l", "monthly_transport_pass", "taxi_start",
    "utilities_85m2", "mobile_plan_monthly", "internet_60mbps", "fitness_club_monthly",
    "cinema_ticket", "rent_1br_centre", "rent_1br_outside", "price_m2_centre",
    "avg_net_salary",
]

# City index columns of the quality-of-life table, in table order.
QUALITY_INDICES = [
    "purchasing_power_index", "safety_index", "health_care_index", "climate_index",
    "cost_of_living_index", "property_price_to_income_ratio",
    "traffic_commute_time_index", "pollution_index", "quality_of_life_index",
]

# Geocoder place columns of the address table, in table order.
PLACE_COLUMNS = [
    "county", "city", "town", "city_district", "municipality", "village", "locality",
    "suburb", "neighbourhood", "hamlet", "isolated_dwelling", "quarter",
]

# Yes/no count pairs of the census, by stem.
CENSUS_PAIR_STEMS = ["internet", "sewer", "piped_water", "fridge", "vehicle", "computer"]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, D, L = T.StringType(), T.DoubleType(), T.LongType()

SCHEMAS: dict[str, T.StructType] = {
    "pings": _struct([("device_id", L), ("lat", D), ("lon", D), ("timestamp", L)]),
    "train_cells": _struct([("hex_id", S), ("cost_of_living", D)]),
    "test_cells": _struct([("hex_id", S), ("cost_of_living", S)]),
    "addresses": _struct([("hex_id", S), ("lat", D), ("lon", D), ("iso3166_2_lvl4", S)]
                         + [(c, S) for c in PLACE_COLUMNS]),
    "census": _struct(
        [("province", S), ("county", S), ("district", S), ("population", L),
         ("area_km2", D), ("pop_density_km2", D), ("households", L)]
        + [(f"{stem}_{yn}", L) for stem in CENSUS_PAIR_STEMS for yn in ("y", "n")]
        + [("unsatisfied_basic_needs_pct", D)]),
    "prices": _struct([("city", S)] + [(c, S) for c in PRICE_ITEMS]),
    "quality_of_life": _struct([("city", S)] + [(c, D) for c in QUALITY_INDICES]),
    "anchors": _struct([("name", S), ("lat", D), ("lon", D), ("priority", T.IntegerType())]),
    "trial_log": _struct([
        ("study_name", S), ("trial_number", L), ("state", S), ("value", D),
        ("params_json", S), ("datetime_start", T.TimestampNTZType()),
        ("datetime_complete", T.TimestampNTZType())]),
    "param_store": _struct([("model", S), ("score", D), ("params_json", S)]),
}


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "auto") -> DataFrame:
    """Read one input table with its declared schema.

    Parquet files are read with the schema so that a file whose column types
    drifted fails loudly instead of changing the plan; CSV files need a header
    and are parsed with the declared types, so cell ids stay text.  ``auto``
    takes ``<name>.parquet`` if present and ``<name>.csv`` otherwise.
    """
    schema = SCHEMAS[name]
    if fmt == "auto":
        fmt = "parquet"
        if not path_exists(spark, table_path(folder, name, "parquet")) and path_exists(
                spark, table_path(folder, name, "csv")):
            fmt = "csv"
    path = table_path(folder, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return (spark.read.schema(schema)
                .option("header", True).option("mode", "FAILFAST").csv(path))
    raise ValueError(f"unsupported format {fmt!r}")


class Tables:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "auto"):
        self.spark, self.folder, self.fmt = spark, folder, fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name, self.fmt)
