"""Mobility operators: golden trajectories, bucket independence and a brute-force check."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tessera.functions.timecols import epoch_to_ntz
from tessera.operators import mobility as M

GOLDEN = [(1, "A", 0), (1, "A", 10), (1, "B", 30), (1, "A", 100), (1, "A", 160),
          (2, "A", 0), (2, "C", 50), (3, "D", 5), (4, "E", 0), (4, "E", 20), (4, "E", 20)]


def _indexed(spark, rows):
    df = spark.createDataFrame(rows, "device_id bigint, hex_id string, t bigint")
    return df.select("device_id", F.lit(0.0).alias("lat"), F.lit(0.0).alias("lon"),
                     epoch_to_ntz("t").alias("timestamp"), "hex_id")


def _secs(df, col):
    return df.withColumn(col, F.timestamp_diff("SECOND", F.lit("1970-01-01").cast(
        "timestamp_ntz"), F.col(col)))


@pytest.mark.parametrize("bucket", [1, 20, 3600])
def test_golden_profile(spark, bucket):
    got = sorted(M.cell_mobility_profile(_indexed(spark, GOLDEN), bucket).collect())
    assert [tuple(r) for r in got] == [("A", 2, 50.0), ("B", 1, 70.0), ("C", 1, None),
                                       ("D", 1, None), ("E", 1, 10.0)]


@pytest.mark.parametrize("bucket", [1, 3600])
def test_golden_visits_and_dwells(spark, bucket):
    idx = _indexed(spark, GOLDEN)
    kept = _secs(M.visit_compaction(idx, bucket), "timestamp").collect()
    assert sorted((r.device_id, r.hex_id, r.timestamp) for r in kept if r.device_id in (1, 4)) == [
        (1, "A", 0), (1, "A", 100), (1, "A", 160), (1, "B", 30),
        (4, "E", 0), (4, "E", 20), (4, "E", 20)]
    dwells = _secs(M.dwell_times(idx, bucket), "entered").collect()
    assert sorted((r.device_id, r.hex_id, r.entered, r.dwell_s) for r in dwells) == [
        (1, "A", 0, 30), (1, "A", 100, 60), (1, "B", 30, 70), (2, "A", 0, 50),
        (4, "E", 0, 20), (4, "E", 20, 0)]


def test_cutting_pings_to_one_cell_is_not_done(spark):
    # Filtering to cell A before the windows would give 160 s; whole trajectories give 50 s.
    got = {r.hex_id: r.duration_s for r in M.cell_mobility_profile(_indexed(spark, GOLDEN)).collect()}
    assert got["A"] == 50.0


def _brute(rows):
    """Reference trajectories in plain Python, one device at a time."""
    by_dev = {}
    for d, h, t in rows:
        if d is None or h is None or t is None:
            continue
        by_dev.setdefault(d, []).append((t, h))
    dwells = []
    for d, pts in by_dev.items():
        pts.sort()
        last = pts[-1][0]
        kept = [p for i, p in enumerate(pts) if i == 0 or p[1] != pts[i - 1][1] or p[0] == last]
        for a, b in zip(kept, kept[1:]):
            dwells.append((d, a[1], a[0], b[0] - a[0]))
    cells = {}
    for d, h, _ in rows:
        if h is not None:
            cells.setdefault(h, set()).add(d)
    per_cell = {}
    for _, h, _, s in dwells:
        per_cell.setdefault(h, []).append(s)
    profile = {h: (len(devs), float(statistics.median(per_cell[h])) if h in per_cell else None)
               for h, devs in cells.items()}
    return sorted(dwells), profile


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force_with_ties_nulls_and_late_rows(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(400):
        dev = rng.choice([1, 2, 3, 4, 5, None])
        cell = rng.choice(["A", "B", "C", None])
        t = rng.choice([None] + list(range(0, 20000, 7)))
        rows.append((dev, cell, t))
    rows += rows[:20]  # exact repeats
    rng.shuffle(rows)
    idx = _indexed(spark, rows).repartition(5)
    want_dwells, want_profile = _brute(rows)
    got = _secs(M.dwell_times(idx, 600), "entered").collect()
    assert sorted((r.device_id, r.hex_id, r.entered, r.dwell_s) for r in got) == want_dwells
    prof = {r.hex_id: (r.devices_count, r.duration_s)
            for r in M.cell_mobility_profile(idx, 600).collect()}
    assert prof == want_profile


def test_device_summary_law(spark):
    rows = [(d, rng_cell, t) for d in range(1, 6) for rng_cell, t in
            zip("ABABBA", [3, 9, 9, 40, 41, 100 * d])]
    out = M.device_trajectory_summary(_indexed(spark, rows), 16).collect()
    for r in out:
        span = (r.last_seen - r.first_seen).total_seconds()
        assert r.dwell_s == span
        assert r.visits <= r.pings


def test_visitors_count_null_device_once(spark):
    rows = [(1, "A", 0), (2, "A", 5), (None, "A", 9), (None, "A", 11), (1, None, 3)]
    got = {r.hex_id: r.devices_count for r in M.cell_visitors(_indexed(spark, rows)).collect()}
    assert got == {"A": 3}


def test_approx_visitors_and_median_bounds(spark):
    rows = [(d, "A" if d % 3 else "B", t) for d in range(300) for t in (0, 50 + d, 400)]
    idx = _indexed(spark, rows)
    exact = {r.hex_id: r.devices_count for r in M.cell_visitors(idx).collect()}
    approx = {r.hex_id: r.devices_count for r in M.approx_cell_visitors(idx).collect()}
    assert set(exact) == set(approx)
    for h, n in exact.items():
        assert abs(approx[h] - n) <= 0.05 * n
    dwells = M.dwell_times(idx)
    values = {}
    for r in dwells.collect():
        values.setdefault(r.hex_id, []).append(r.dwell_s)
    for r in M.approx_cell_median_dwell(dwells).collect():
        vs = values[r.hex_id]
        n = len(vs)
        assert r.duration_s in vs
        assert sum(v <= r.duration_s for v in vs) >= 0.49 * n
        assert sum(v >= r.duration_s for v in vs) >= 0.49 * n


def test_quality_report_classes(spark):
    rows = [(1, 0.0, 0.0, 5), (1, 0.0, 0.0, 5), (None, 91.0, 1.0, None), (2, None, 3.0, 7),
            (3, float("nan"), 1.0, 8)]
    df = spark.createDataFrame(rows, "device_id bigint, lat double, lon double, timestamp bigint")
    got = {r.defect: r.rows for r in M.ping_quality_report(df).collect()}
    assert got == {"total": 5, "null_device": 1, "null_coordinates": 1,
                   "invalid_coordinates": 2, "zero_coordinates": 2, "null_timestamp": 1,
                   "repeated_row": 1}


def test_estimates_of_quiet_cells_are_exact(spark):
    """A sketch of few devices lists them; cell ``c<n>`` has ``n`` made-up ones."""
    rows = spark.range(1, 121).selectExpr(
        "concat('c', id) hex_id", "explode(transform(sequence(1L, id), d -> d * 7919 + id)) device_id")
    got = {r["hex_id"]: r["devices_count"] for r in M.approx_cell_visitors(rows).collect()}
    assert got == {f"c{n}": n for n in range(1, 121)}


def test_profile_of_listed_cells_keeps_trajectories_whole(spark, sf0001):
    indexed = M.index_pings(spark.read.parquet(f"{sf0001}/pings.parquet"))
    whole = {r["hex_id"]: tuple(r) for r in M.cell_mobility_profile(indexed).collect()}
    some = sorted(whole)[::3]
    cells = spark.createDataFrame([(c,) for c in some + some[:2] + ["nowhere"]], "hex_id string")
    got = M.cell_mobility_profile(indexed, cells=cells).collect()
    assert sorted(tuple(r) for r in got) == [whole[c] for c in some]
