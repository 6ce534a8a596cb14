"""Runnable mobility jobs: each takes a session and the folder of input tables.

Jobs that the data team runs for their outputs (indexed pings, the cell
profile) write them below the session's working folder, replacing the previous
version whole, and return the written table read back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.grid import with_centre, with_hex_cell
from tessera.operators import geo, mobility, neighbours
from tessera.operators.quantiles import group_quantiles, with_group_median
from tessera.plans.common import (PROFILE_SCHEMA, anchor_features, anchors, fingerprint,
                                  indexed_pings, output, tables)
from tessera.sources import sinks


def cell_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ping with its resolution-8 cell id; the raw epoch time is kept."""
    return with_hex_cell(tables(spark, tables_dir).pings, "lat", "lon", 8)


def ping_preparation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the indexed ping table as Parquet (replaced on rerun) and return it."""
    path = output(spark, tables_dir, "indexed_pings")
    sinks.write_parquet(indexed_pings(spark, tables_dir), path)
    return spark.read.parquet(path)


def visit_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings that open a visit or lie at their device's latest time."""
    return mobility.visit_compaction(indexed_pings(spark, tables_dir))


def dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from entering a cell to entering the next visit, per visit."""
    return mobility.dwell_times(indexed_pings(spark, tables_dir))


def cell_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per cell, a null device counting once."""
    return mobility.cell_visitors(indexed_pings(spark, tables_dir))


def approx_cell_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct devices per cell from HyperLogLog sketches."""
    return mobility.approx_cell_visitors(indexed_pings(spark, tables_dir))


def cell_median_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median dwell per cell over whole trajectories."""
    return mobility.cell_median_dwell(mobility.dwell_times(indexed_pings(spark, tables_dir)))


def cell_mobility_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cell mobility profile as CSV with a header and return it."""
    path = output(spark, tables_dir, "cell_profile")
    sinks.write_csv(mobility.cell_mobility_profile(indexed_pings(spark, tables_dir)), path)
    return sinks.read_csv(spark, path, PROFILE_SCHEMA)


def approx_median_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell profile with a sketch-based median dwell."""
    return mobility.cell_mobility_profile(indexed_pings(spark, tables_dir), approx_median=True)


def distinct_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cells with their ping counts."""
    return mobility.distinct_cells(indexed_pings(spark, tables_dir))


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return mobility.labelled_cells(t.train_cells, t.test_cells)


def pings_in_labelled_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed pings whose cell is a labelled or scoring cell."""
    return mobility.pings_in_cells(indexed_pings(spark, tables_dir), _cells(spark, tables_dir))


def labelled_cell_mobility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mobility profile of exactly the labelled and scoring cells."""
    profile = mobility.cell_mobility_profile(indexed_pings(spark, tables_dir))
    return mobility.labelled_cell_mobility(profile, _cells(spark, tables_dir))


def device_trajectory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-device ping, visit, cell, time-span and dwell totals."""
    return mobility.device_trajectory_summary(indexed_pings(spark, tables_dir))


def ping_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ping rows counted by defect class."""
    return mobility.ping_quality_report(tables(spark, tables_dir).pings)


def mobility_by_nearest_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled-cell mobility summarised by the cell's nearest anchor city."""
    closest = geo.cell_closest_city(anchor_features(spark, tables_dir))
    cells = labelled_cell_mobility(spark, tables_dir).join(closest, "hex_id", "left")
    summary = cells.groupBy("closest_city").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count("devices_count").alias("cells_with_pings"),
        F.coalesce(F.sum("devices_count"), F.lit(0)).cast("bigint").alias("devices_total"))
    return with_group_median(summary, cells, "closest_city", "duration_s", "median_duration_s")


def cell_profile_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors and median dwell of each cell on each day."""
    return mobility.cell_profile_by_day(indexed_pings(spark, tables_dir))


def cell_residents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residents of each cell, by where devices spend their nights, and other visitors."""
    return mobility.cell_residents(indexed_pings(spark, tables_dir))


def commute_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residents and commuters of each cell where devices live, and how far they commute."""
    return mobility.commute_profile(mobility.dwell_times(indexed_pings(spark, tables_dir)))


def origin_destination_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between cells: where each cell's visitors come from and how long they take."""
    return mobility.origin_destination_flows(indexed_pings(spark, tables_dir))


def surrounding_mobility(spark: SparkSession, tables_dir: str, steps: int = 5) -> DataFrame:
    """Device activity around each listed cell, for cells that few or no pings reached."""
    t, indexed = tables(spark, tables_dir), indexed_pings(spark, tables_dir)
    listed = mobility.labelled_cells(t.train_cells, t.test_cells)
    return neighbours.surrounding_mobility(listed, indexed, mobility.dwell_times(indexed), steps)


def city_dwell_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles of all dwell times around each anchor city.

    A dwell belongs to the anchor nearest to the centre of its cell.
    """
    dwells = dwell_times(spark, tables_dir).select("hex_id", "dwell_s")
    places = anchors(spark, tables_dir)
    distances = geo.anchor_distances(with_centre(dwells.select("hex_id").distinct()), places,
                                     exact=True)
    cells = distances.select("hex_id", geo.nearest_anchor_expr(places).alias("city"))
    quartiles = group_quantiles(dwells.join(cells, "hex_id"), "city", "dwell_s",
                                {"q1_s": 0.25, "median_s": 0.5, "q3_s": 0.75})
    return (tables(spark, tables_dir).anchors.select(F.col("name").alias("city"))
            .join(quartiles, "city", "left")
            .select("city", F.coalesce("n", F.lit(0)).cast("bigint").alias("dwells"),
                    "q1_s", "median_s", "q3_s"))


def cell_profile_resumable_write(spark: SparkSession, tables_dir: str,
                                 batch_size: int = 50, batches_per_job: int = 10_000,
                                 stop_after: int | None = None) -> DataFrame:
    """Write the cell profile in batches of cells, resuming after a stop.

    The profile is computed once over whole trajectories and materialised in
    the working folder, each cell assigned to a batch by a hash of its id and
    the rows sorted by batch.  Batches are then appended to the output in waves:
    one Spark job writes up to ``batches_per_job`` batches to a folder of the
    wave, and only after that job has committed are its batches recorded
    as finished.  A restart reuses the materialised profile, skips recorded
    batches and rewrites the others.  The first unfinished batch names the folder,
    so a wave that was cut short is replaced and no batch is ever duplicated
    or left partial.  ``stop_after`` ends the run after that many newly
    written batches (a controlled stop).
    """
    root = output(spark, tables_dir,
                  f"cell_profile_waves_{batch_size}/{fingerprint(spark, tables_dir)}")
    staged, out, ledger = f"{root}/staged", f"{root}/profile", f"{root}/finished"
    if not sinks.path_exists(spark, f"{staged}/READY"):
        profile = mobility.cell_mobility_profile(indexed_pings(spark, tables_dir))
        sinks.write_parquet(profile, f"{staged}/rows")
        rows = spark.read.parquet(f"{staged}/rows")
        n_batches = max(1, math.ceil(rows.count() / batch_size))
        batched = rows.withColumn("batch", F.pmod(F.xxhash64("hex_id"), F.lit(n_batches)))
        sinks.write_parquet(batched.repartitionByRange("batch").sortWithinPartitions("batch"),
                            f"{staged}/by_batch")
        sinks.touch(spark, f"{staged}/READY", str(n_batches))
    n_batches = int(sinks.read_small_text(spark, f"{staged}/READY"))
    # Waves are recorded by name as <first batch>-<last batch>, and finished in order.
    start = max((int(name.split("-")[1]) + 1 for name in sinks.list_names(spark, ledger)), default=0)
    stop = n_batches if stop_after is None else min(n_batches, start + stop_after)
    for first in range(start, stop, batches_per_job):
        last = min(first + batches_per_job, stop) - 1
        part = spark.read.parquet(f"{staged}/by_batch").where(F.col("batch").between(first, last))
        sinks.write_csv(part.select("hex_id", "devices_count", "duration_s"), f"{out}/from-{first:09d}")
        sinks.touch(spark, f"{ledger}/{first:09d}-{last:09d}")
    return (spark.read.schema(PROFILE_SCHEMA).option("header", True)
            .option("recursiveFileLookup", "true").csv(out))
