"""Mobility operators: from raw location pings to per-cell visitor profiles.

A device's trajectory is its pings in time order.  A *visit* starts when the
device enters a cell different from the one of its previous ping; the *dwell*
of a visit lasts until the device enters the cell of its next visit.  Pings at
the device's latest timestamp are always kept, so ties for last give
zero-second dwells.

Trajectories are not processed one device per task.  One very active device can
hold a large share of all pings, so every per-device step partitions by
``(device_id, time bucket)`` and repairs the bucket edges with a per-bucket
summary that has at most ``span / bucket`` rows per device.  The pings are
shuffled once; the summaries are small.  Every result depends only on the set
of rows, never on input order, partitioning or batching.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.geodesy import lambert_km
from tessera.functions.grid import valid_point, with_centre, with_hex_cell
from tessera.functions.timecols import epoch_to_ntz, ntz_to_epoch

DEFAULT_BUCKET_S = 3600


def index_pings(pings: DataFrame, resolution: int = 8) -> DataFrame:
    """Attach each ping's cell and turn epoch seconds into a zone-less timestamp.

    One row per input row, nothing filtered: rows with null or junk coordinates
    keep a null ``hex_id``.
    """
    base = pings.select(
        F.col("device_id").cast("bigint").alias("device_id"),
        F.col("lat"), F.col("lon"),
        epoch_to_ntz(F.col("timestamp").cast("bigint")).alias("timestamp"))
    return with_hex_cell(base, "lat", "lon", resolution)


def _points(indexed: DataFrame, bucket_s: int) -> DataFrame:
    """Pings that take part in trajectories, with epoch seconds and time bucket.

    Every step below asks for exactly these columns, so that Spark shuffles the pings
    once and reuses the exchange; timestamps are made from the seconds at the end.
    """
    t = ntz_to_epoch("timestamp")
    return (indexed
            .where(F.col("device_id").isNotNull() & F.col("hex_id").isNotNull()
                   & F.col("timestamp").isNotNull())
            .select("device_id", "hex_id", t.alias("t"))
            .withColumn("b", F.floor(F.col("t") / F.lit(bucket_s)))
            .where("b is not null"))  # joins on b ask for this on one side only


def _bucket_window() -> Window:
    return Window.partitionBy("device_id", "b").orderBy("t", "hex_id")


def _device_window() -> Window:
    return Window.partitionBy("device_id").orderBy("b")


def _kept_pings(indexed: DataFrame, bucket_s: int) -> DataFrame:
    pts = _points(indexed, bucket_s)
    w = _bucket_window()
    local = (pts.withColumn("prev_local", F.lag("hex_id").over(w))
             .withColumn("bucket_last", F.lead("t").over(w).isNull()))
    # One row per (device, bucket): its last ping in (time, cell) order.  It is
    # taken from the already partitioned rows, so it needs no shuffle of its own.
    whole = _device_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    edges = local.where("bucket_last").select(
        "device_id", "b",
        F.lag("hex_id").over(_device_window()).alias("prev_bucket_hex"),
        F.max("t").over(whole).alias("device_last_t"),
    )
    prev = F.coalesce(F.col("prev_local"), F.col("prev_bucket_hex"))
    keep = prev.isNull() | (F.col("hex_id") != prev) | (F.col("t") == F.col("device_last_t"))
    return (local.join(edges, ["device_id", "b"])
            .where(keep)
            .select("device_id", "hex_id", "t", "b"))


def visit_compaction(indexed: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Keep a ping when it opens a visit or lies at the device's latest timestamp.

    Per device, pings are ordered by timestamp, ties by ``hex_id``; pings with a
    null device, cell or time take no part.
    """
    return _kept_pings(indexed, bucket_s).select(
        "device_id", "hex_id", epoch_to_ntz("t").alias("timestamp"))


def _dwell_rows(indexed: DataFrame, bucket_s: int) -> DataFrame:
    kept = _kept_pings(indexed, bucket_s)
    w = _bucket_window()
    local = (kept.withColumn("next_local", F.lead("t").over(w))
             .withColumn("bucket_first", F.lag("t").over(w).isNull()))
    firsts = local.where("bucket_first").select(
        "device_id", "b",
        F.lead("t").over(_device_window()).alias("next_bucket_t"))
    nxt = F.coalesce(F.col("next_local"), F.col("next_bucket_t"))
    return (local.join(firsts, ["device_id", "b"])
            .where(nxt.isNotNull())
            .select("device_id", "hex_id", epoch_to_ntz("t").alias("entered"),
                    (nxt - F.col("t")).cast("bigint").alias("dwell_s")))


def dwell_times(indexed: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Seconds from entering a cell to entering the next visit, per visit.

    A device's final visit has no successor and gives no row; gaps are not capped.
    """
    return _dwell_rows(indexed, bucket_s)


def origin_destination_flows(indexed: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Trips between each two cells: their number, devices and exact median travel time.

    A trip is two consecutive pings of a device in different cells.  It takes the seconds
    between them, however long the gap.
    """
    w, here = _bucket_window(), F.struct("hex_id", "t")
    local = (_points(indexed, bucket_s).withColumn("last_local", F.lag(here).over(w))
             .withColumn("bucket_last", F.lead("t").over(w).isNull()))
    edges = local.where("bucket_last").select(
        "device_id", "b", F.lag(here).over(_device_window()).alias("last_before"))
    moves = (local.join(edges, ["device_id", "b"])
             .withColumn("origin", F.coalesce("last_local", "last_before"))
             .where("origin.hex_id != hex_id"))
    return (moves.groupBy(F.col("origin.hex_id").alias("from_hex"), F.col("hex_id").alias("to_hex"))
            .agg(F.count("*").alias("trips"), F.count_distinct("device_id").alias("devices_count"),
                 F.median((F.col("t") - F.col("origin.t")).cast("double")).alias("median_travel_s")))


def cell_visitors(indexed: DataFrame) -> DataFrame:
    """Distinct devices per cell, a null device counting as one more device.

    Deduplicating ``(cell, device)`` first spreads a busy cell over many
    shuffle partitions; the per-cell count is then a cheap partial aggregate.
    """
    pairs = (indexed.where(F.col("hex_id").isNotNull())
             .select("hex_id", "device_id").distinct())
    return pairs.groupBy("hex_id").agg(F.count(F.lit(1)).alias("devices_count"))


def approx_cell_visitors(indexed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct devices per cell, null device counted once.

    A sketch lists its devices while they are few, so the many quiet cells need little memory.
    """
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))  # a power of two
    has_null = F.max(F.col("device_id").isNull().cast("int"))
    est = F.hll_sketch_estimate(F.hll_sketch_agg("device_id", registers)) + has_null
    return (indexed.where(F.col("hex_id").isNotNull())
            .groupBy("hex_id")
            .agg(F.greatest(est, F.lit(1)).cast("bigint").alias("devices_count")))


def cell_median_dwell(dwells: DataFrame) -> DataFrame:
    """Exact interpolated median dwell per cell.

    The median aggregate keeps one count per distinct dwell value of a group and
    merges partial maps map-side, so a busy cell costs memory in its number of
    distinct dwell values, not in its number of visits.
    """
    return (dwells.groupBy("hex_id")
            .agg(F.median(F.col("dwell_s").cast("double")).alias("duration_s")))


def approx_cell_median_dwell(dwells: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median dwell per cell from a quantile sketch: one of the cell's own values."""
    return (dwells.groupBy("hex_id")
            .agg(F.percentile_approx(F.col("dwell_s"), 0.5, accuracy)
                 .cast("double").alias("duration_s")))


def cell_mobility_profile(indexed: DataFrame, bucket_s: int = DEFAULT_BUCKET_S,
                          approx_median: bool = False, cells: DataFrame | None = None) -> DataFrame:
    """Visitor count and median dwell per cell over whole trajectories.

    Both sides are aggregated by ``hex_id`` and therefore already partitioned on
    the join key, so the join adds no shuffle.  Cells without dwell keep a null.
    With ``cells`` only the cells listed there are counted; trajectories stay whole.
    """
    dwells = dwell_times(indexed, bucket_s)
    if cells is not None:
        listed = cells.select("hex_id")
        dwells, indexed = (rows.join(listed, "hex_id", "left_semi") for rows in (dwells, indexed))
    medians = approx_cell_median_dwell(dwells) if approx_median else cell_median_dwell(dwells)
    return (cell_visitors(indexed).join(medians, "hex_id", "left")
            .select("hex_id", "devices_count", "duration_s"))


def cell_profile_by_day(indexed: DataFrame) -> DataFrame:
    """Visitor count and median dwell per cell and calendar day (UTC).

    Trajectories are not cut by day: a dwell counts whole on the day on which it began.
    """
    day = F.to_date("timestamp").alias("day")
    seen = (indexed.where("hex_id is not null and timestamp is not null")
            .select("hex_id", day, "device_id").distinct()
            .groupBy("hex_id", "day").agg(F.count("*").alias("devices_count")))
    dwells = (dwell_times(indexed).groupBy("hex_id", F.to_date("entered").alias("day"))
              .agg(F.median(F.col("dwell_s").cast("double")).alias("duration_s")))
    return seen.join(dwells, ["hex_id", "day"], "left")


def distinct_cells(indexed: DataFrame) -> DataFrame:
    """Distinct non-null cells with their number of ping rows."""
    return (indexed.where(F.col("hex_id").isNotNull())
            .groupBy("hex_id").agg(F.count(F.lit(1)).alias("pings")))


def labelled_cells(train_cells: DataFrame, test_cells: DataFrame) -> DataFrame:
    """Distinct cells of the labelled and scoring tables, flagged when labelled."""
    both = (train_cells.select("hex_id", F.lit(True).alias("train"))
            .unionByName(test_cells.select("hex_id", F.lit(False).alias("train"))))
    return (both.where(F.col("hex_id").isNotNull())
            .groupBy("hex_id").agg(F.max("train").alias("train")))


def pings_in_cells(indexed: DataFrame, cells: DataFrame) -> DataFrame:
    """Indexed pings whose cell is one of ``cells`` (distinct hex_id with a flag)."""
    return indexed.join(cells, "hex_id", "inner").select(
        "device_id", "lat", "lon", "timestamp", "hex_id", "train")


def labelled_cell_mobility(profile: DataFrame, cells: DataFrame) -> DataFrame:
    """Profile of exactly the given cells; cells no ping reached keep nulls."""
    return cells.join(profile, "hex_id", "left").select(
        "hex_id", "train", "devices_count", "duration_s")


def device_trajectory_summary(indexed: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Per device: pings, visits, cells, first and last time and total dwell.

    Every kept ping but a device's final one opens exactly one dwell row, so
    visits are the dwell rows plus one and need no second pass over the pings.
    """
    pts = _points(indexed, bucket_s)
    base = pts.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("pings"),
        epoch_to_ntz(F.min("t")).alias("first_seen"), epoch_to_ntz(F.max("t")).alias("last_seen"))
    cells = (pts.select("device_id", "hex_id").distinct()
             .groupBy("device_id").agg(F.count(F.lit(1)).alias("cells")))
    dwell = dwell_times(indexed, bucket_s).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("dwells"), F.sum("dwell_s").alias("dwell_s"))
    return (base.join(cells, "device_id", "left").join(dwell, "device_id", "left")
            .select("device_id", "pings",
                    (F.coalesce("dwells", F.lit(0)) + F.lit(1)).cast("bigint").alias("visits"),
                    "cells", "first_seen", "last_seen",
                    F.coalesce("dwell_s", F.lit(0)).cast("bigint").alias("dwell_s")))


NIGHT = (3 * 3600, 11 * 3600)  # 22:00 to 06:00 local time, in UTC
WORK = (14 * 3600, 22 * 3600)  # 09:00 to 17:00 local time, in UTC
WORKDAYS = 5  # Monday to Friday


def _seconds_until(t: Column, hours: tuple[int, int], weekdays: int) -> Column:
    """Seconds up to ``t`` that fall in ``hours`` of the first ``weekdays`` days of a week,
    counted from a fixed Monday."""
    start, end = hours
    day = F.floor(t / 86400) + F.lit(3)  # the epoch was a Thursday
    weekday = F.pmod(day, F.lit(7))
    today = F.greatest(F.lit(0), F.least(F.pmod(t, F.lit(86400)) - start, F.lit(end - start)))
    days = F.floor(day / 7) * weekdays + F.least(weekday, F.lit(weekdays))
    return days * (end - start) + F.when(weekday < weekdays, today).otherwise(0)


def _seconds_inside(hours: tuple[int, int], weekdays: int = 7) -> Column:
    """The part of a dwell's seconds that falls in ``hours`` of those days."""
    start = ntz_to_epoch("entered")
    return (_seconds_until(start + F.col("dwell_s"), hours, weekdays)
            - _seconds_until(start, hours, weekdays))


def home_cells(dwells: DataFrame, night: tuple[int, int] = NIGHT) -> DataFrame:
    """``(device_id, hex_id, night_s)``: the cell in which each device spends most night time.

    ``night`` gives its start and end in seconds after midnight UTC.  Dwells of any length
    count, with the part that falls in nights.  Ties go to the smallest id; devices without
    night time have no home.
    """
    by_cell = (dwells.groupBy("device_id", "hex_id").agg(F.sum(_seconds_inside(night)).alias("night_s"))
               .where("night_s > 0"))
    best = F.min(F.struct((-F.col("night_s")).alias("less"), "hex_id")).alias("best")
    return by_cell.groupBy("device_id").agg(best).select(
        "device_id", "best.hex_id", (-F.col("best.less")).alias("night_s"))


def cell_residents(indexed: DataFrame, night: tuple[int, int] = NIGHT) -> DataFrame:
    """Devices at home in each cell with pings, and all others that were seen there."""
    seen = (indexed.where("hex_id is not null").select("hex_id", "device_id").distinct()
            .groupBy("hex_id").agg(F.count("device_id").alias("devices")))
    homes = home_cells(dwell_times(indexed), night).groupBy("hex_id").agg(
        F.count("*").alias("residents"))
    residents = F.coalesce("residents", F.lit(0)).cast("bigint")
    return seen.join(homes, "hex_id", "left").select(
        "hex_id", residents.alias("residents"), (F.col("devices") - residents).alias("visitors"))


def commute_profile(dwells: DataFrame, night: tuple[int, int] = NIGHT,
                    work: tuple[int, int] = WORK, workdays: int = WORKDAYS) -> DataFrame:
    """Residents of each home cell, how many of them commute, and the median distance.

    A device lives where it spends most night time, and works where it spends most working
    time; ties go to the smallest id.  It commutes if these are two cells.  The distance is
    that between their centres.
    """
    by_cell = dwells.groupBy("device_id", "hex_id").agg(
        F.sum(_seconds_inside(night)).alias("night_s"),
        F.sum(_seconds_inside(work, workdays)).alias("work_s"))

    def main_cell(seconds: str) -> Column:
        ranked = F.struct((-F.col(seconds)).alias("less"), "hex_id")
        return F.min(F.when(F.col(seconds) > 0, ranked))["hex_id"]

    people = (by_cell.groupBy("device_id")
              .agg(main_cell("night_s").alias("home"), main_cell("work_s").alias("workplace"))
              .where("home is not null"))
    for place in ("home", "workplace"):
        people = with_centre(people, hex_id=place).withColumnsRenamed(
            {"lat": f"{place}_lat", "lon": f"{place}_lon"})
    km = F.when(F.col("workplace") != F.col("home"),
                lambert_km("home_lat", "home_lon", "workplace_lat", "workplace_lon"))
    return (people.select(F.col("home").alias("hex_id"), km.alias("km")).groupBy("hex_id")
            .agg(F.count("*").alias("residents"), F.count("km").alias("commuters"),
                 F.median("km").alias("median_commute_km")))


PING_DEFECTS = ["total", "null_device", "null_coordinates", "invalid_coordinates",
                "zero_coordinates", "null_timestamp", "repeated_row"]


def _defect_conditions() -> dict[str, Column]:
    lat, lon = F.col("lat"), F.col("lon")
    both = lat.isNotNull() & lon.isNotNull()
    return {
        "null_device": F.col("device_id").isNull(),
        "null_coordinates": lat.isNull() | lon.isNull(),
        "invalid_coordinates": both & ~valid_point(lat, lon),
        "zero_coordinates": (lat == 0.0) & (lon == 0.0),
        "null_timestamp": F.col("timestamp").isNull(),
    }


def ping_quality_report(pings: DataFrame) -> DataFrame:
    """Rows per defect class of raw pings, all classes listed.

    Rows are first grouped on all four columns (nulls equal), which yields the
    repeat count and still lets every class be counted from the group sizes.
    """
    groups = pings.groupBy("device_id", "lat", "lon", "timestamp").agg(
        F.count(F.lit(1)).alias("n"))
    aggs = [F.sum("n").alias("total"),
            (F.sum("n") - F.count(F.lit(1))).alias("repeated_row")]
    aggs += [F.sum(F.when(cond, F.col("n")).otherwise(0)).alias(name)
             for name, cond in _defect_conditions().items()]
    totals = groups.agg(*aggs)
    return (totals.select([F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in PING_DEFECTS])
            .unpivot([], PING_DEFECTS, "defect", "rows"))
