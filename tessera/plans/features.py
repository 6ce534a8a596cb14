"""Runnable jobs for the side tables and the feature table.

Each job takes a session and the folder of input tables.  The feature table
job is the composition the model jobs start from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import assembly, cleaning, geo, matching, mobility, neighbours
from tessera.operators.quantiles import with_group_median
from tessera.plans.common import (anchor_features, anchor_features_schema, anchors,
                                  fingerprint, indexed_pings, output, tables)
from tessera.sources import sinks


def anchor_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lambert ellipsoidal km from every address point to each anchor, one column per anchor."""
    t = tables(spark, tables_dir)
    return geo.anchor_distances(t.addresses, anchors(spark, tables_dir))


def anchor_geodesic_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converged geodesic km from every address point to each anchor."""
    t = tables(spark, tables_dir)
    return geo.anchor_distances(t.addresses, anchors(spark, tables_dir), exact=True)


def nearest_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest anchor city of every address row."""
    return anchor_features(spark, tables_dir).select("hex_id", "closest_city")


def cell_anchor_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the distance features as CSV with a header and return them."""
    path = output(spark, tables_dir, "anchor_features")
    sinks.write_csv(anchor_features(spark, tables_dir), path)
    return sinks.read_csv(spark, path, anchor_features_schema(anchors(spark, tables_dir)))


def label_by_nearest_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label statistics of the labelled cells grouped by their nearest anchor city."""
    t = tables(spark, tables_dir)
    closest = geo.cell_closest_city(anchor_features(spark, tables_dir))
    rows = t.train_cells.join(closest, "hex_id", "left")
    label = F.col("cost_of_living")
    summary = rows.groupBy("closest_city").agg(
        F.count(F.lit(1)).alias("cells"), F.avg(label).alias("mean_label"),
        F.min(label).alias("min_label"), F.max(label).alias("max_label"))
    return with_group_median(summary, rows, "closest_city", "cost_of_living", "median_label")


def province_code_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province name of each address's subdivision code; unknown codes fail the job."""
    return cleaning.province_from_code(tables(spark, tables_dir).addresses)


def admin_hierarchy_coalesce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County, district and neighbourhood from the geocoder's place columns by priority."""
    return cleaning.coalesce_hierarchy(tables(spark, tables_dir).addresses)


def _rewritten(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = cleaning.admin_names(tables(spark, tables_dir).addresses)
    return cleaning.rewrite_names(names)


def address_rewrite_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province, county and district after the ordered first-occurrence rewrites."""
    return _rewritten(spark, tables_dir).select("hex_id", "province", "county", "district")


def fuzzy_name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewritten names replaced by their best census spelling above the threshold."""
    census = tables(spark, tables_dir).census
    rows = address_rewrite_rules(spark, tables_dir)
    return matching.fuzzy_lookup(rows, census, matching.ADMIN_LEVELS).select(
        "hex_id", "province", "county", "district")


def fuzzy_corrections_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place name the fuzzy lookup changed, with score and row count."""
    census = tables(spark, tables_dir).census
    return matching.fuzzy_corrections(address_rewrite_rules(spark, tables_dir), census,
                                      matching.ADMIN_LEVELS)


def normalize_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean province, county, district and neighbourhood per address row."""
    t = tables(spark, tables_dir)
    return matching.normalize_addresses(t.addresses, t.census)


def address_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place names of the nearest addressed cell for listed cells without an address."""
    t = tables(spark, tables_dir)
    listed = t.train_cells.select("hex_id").union(t.test_cells.select("hex_id")).distinct()
    missing = listed.join(t.addresses.select("hex_id"), "hex_id", "left_anti")
    return neighbours.fill_from_nearest(missing, normalize_addresses(spark, tables_dir),
                                        ["province", "county", "district"])


def census_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The census with each yes/no pair turned into the share of yes answers."""
    return cleaning.census_ratios(tables(spark, tables_dir).census)


def census_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised addresses with census figures after the county fallback."""
    return matching.census_fallback_join(normalize_addresses(spark, tables_dir),
                                         census_ratios(spark, tables_dir))


def census_fallback_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised addresses with census figures, falling back to the county row."""
    return census_rows(spark, tables_dir)


def unmatched_addresses_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses whose district finds no census row even after the fallback."""
    rows = matching.fallback_with_before(normalize_addresses(spark, tables_dir),
                                         census_ratios(spark, tables_dir))
    return rows.where(~F.col("census_found")).select(
        "hex_id", "province", "county", "district_before",
        F.col("district").alias("district_after"))


def district_cost_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean label and cell count per normalised district after the fallback."""
    t = tables(spark, tables_dir)
    rows = t.train_cells.join(census_rows(spark, tables_dir), "hex_id", "left")
    return rows.groupBy("province", "county", "district").agg(
        F.count(F.lit(1)).alias("cells"), F.avg("cost_of_living").alias("mean_label"),
        F.max("pop_density_km2").alias("pop_density_km2"))


def price_sentinel_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price text as numbers: the dash becomes null, other text fails the job."""
    return cleaning.cast_prices(tables(spark, tables_dir).prices)


def price_mean_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing prices filled with the item's mean over the whole table."""
    return cleaning.impute_means(price_sentinel_cast(spark, tables_dir))


def price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean imputed prices per city."""
    return cleaning.price_summary(tables(spark, tables_dir).prices)


def tagged_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled and scoring cells stacked with a train flag and a double label."""
    t = tables(spark, tables_dir)
    return assembly.tagged_union(t.train_cells, t.test_cells)


def city_attribute_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City indices and mean prices attached through each row's nearest city."""
    t = tables(spark, tables_dir)
    return assembly.city_attributes(anchor_features(spark, tables_dir), t.quality_of_life,
                                    price_summary(spark, tables_dir))


def build_feature_table(spark: SparkSession, tables_dir: str,
                        profile: DataFrame | None = None,
                        anchor_rows: DataFrame | None = None) -> DataFrame:
    """The feature table from the raw inputs (or from already written parts)."""
    t = tables(spark, tables_dir)
    cells = assembly.tagged_union(t.train_cells, t.test_cells)
    if profile is None:
        profile = mobility.cell_mobility_profile(indexed_pings(spark, tables_dir), cells=cells)
    if anchor_rows is None:
        anchor_rows = anchor_features(spark, tables_dir)
    return assembly.feature_table(
        cells, census_rows(spark, tables_dir),
        profile, anchor_rows, t.quality_of_life, price_summary(spark, tables_dir))


def feature_rows(spark: SparkSession, tables_dir: str, profile: DataFrame | None = None,
                 anchor_rows: DataFrame | None = None) -> DataFrame:
    """The feature table, materialised once per state of the input files.

    It is written below the working folder under a fingerprint of the inputs
    and read back, so model fits and reports read a short lineage and later
    jobs over the same inputs reuse it; a version counts only once committed.
    Parts that are already written can be given.
    """
    path = output(spark, tables_dir, f"model_input/{fingerprint(spark, tables_dir)}")
    if not sinks.path_exists(spark, f"{path}/_SUCCESS"):
        sinks.write_parquet(build_feature_table(spark, tables_dir, profile, anchor_rows), path)
    return spark.read.parquet(path)


def feature_table_build(spark: SparkSession, tables_dir: str,
                        unique_keys: bool = False) -> DataFrame:
    """Write the feature table as Parquet (replaced on rerun) and return it.

    With ``unique_keys`` the job fails before it writes anything if a side table
    repeats a join key, which would multiply rows.
    """
    if unique_keys:
        side_table_key_check(spark, tables_dir, fail=True)
    path = output(spark, tables_dir, "feature_table")
    sinks.write_parquet(feature_rows(spark, tables_dir), path)
    return spark.read.parquet(path)


def feature_table_key_check(spark: SparkSession, tables_dir: str,
                            fail: bool = False) -> DataFrame:
    """Cells multiplied by repeated keys; ``fail`` raises if any is reported."""
    report = assembly.key_copies(feature_rows(spark, tables_dir),
                                 tables(spark, tables_dir).addresses)
    if fail and report.limit(1).count():
        raise ValueError("feature table has cells multiplied by repeated join keys")
    return report


def side_table_key_check(spark: SparkSession, tables_dir: str, fail: bool = False) -> DataFrame:
    """Repeated join keys of the side tables; ``fail`` raises if any is found."""
    t = tables(spark, tables_dir)
    report = assembly.side_table_keys(t.census, t.quality_of_life, t.addresses,
                                      t.train_cells, t.test_cells)
    if fail and report.limit(1).count():
        raise ValueError("side tables have repeated join keys")
    return report


def feature_missingness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per feature column, split by the train flag."""
    return assembly.missingness(feature_rows(spark, tables_dir))


def cell_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which inputs reach each labelled or scoring cell."""
    t = tables(spark, tables_dir)
    cells_rows = (t.train_cells.select("hex_id", F.lit(True).alias("train"))
                  .unionByName(t.test_cells.select("hex_id", F.lit(False).alias("train"))))
    profile = mobility.cell_visitors(indexed_pings(spark, tables_dir))
    closest = geo.cell_closest_city(anchor_features(spark, tables_dir))
    return assembly.cell_coverage(cells_rows, t.addresses, census_rows(spark, tables_dir),
                                  profile, closest)
