"""Streaming jobs: late pings, stops and restarts give the batch answer exactly."""

from __future__ import annotations

import os
import random
import time

from tessera.operators import mobility as M
from tessera.sources.tables import SCHEMAS
from tessera.streaming import pings as S


def _ping_files(spark, folder, n_files=3, seed=5):
    """Small ping files; later files hold pings that belong earlier in time.

    The devices, coordinates and times are made up for the test.
    """
    rng = random.Random(seed)
    rows = []
    for _ in range(300):
        rows.append((rng.choice([1, 2, 3, None]), -2.0 + rng.choice([0.0, 0.01, 0.02]),
                     -79.0 + rng.choice([0.0, 0.01]), rng.choice(range(1_709_251_200, 1_709_300_000, 97))))
    rows += rows[:10]
    files = [rows[i::n_files] for i in range(n_files)]
    for i, part in enumerate(files):
        spark.createDataFrame(part, SCHEMAS["pings"]).coalesce(1).write.parquet(
            os.path.join(folder, f"incoming/pings-{i}.parquet"))
        time.sleep(1.1)  # distinct modification times keep the arrival order
    return rows


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def test_dwell_stream_with_late_pings_and_restart(spark, scratch):
    rows = _ping_files(spark, scratch)
    source = os.path.join(scratch, "incoming", "*.parquet")
    root = os.path.join(scratch, "state")
    S.track_dwells(spark, source, root, stop_after_batches=1)
    S.track_dwells(spark, source, root)
    S.track_dwells(spark, source, root)  # nothing new: no change
    batch = M.index_pings(spark.createDataFrame(rows, SCHEMAS["pings"]))
    cols = ["device_id", "hex_id", "entered", "dwell_s"]
    assert _rows(S.current_dwells(spark, root), cols) == _rows(M.dwell_times(batch), cols)
    prof = ["hex_id", "devices_count", "duration_s"]
    assert _rows(S.current_profile(spark, root), prof) == _rows(M.cell_mobility_profile(batch), prof)


def test_index_stream_exactly_once(spark, scratch):
    rows = _ping_files(spark, scratch, n_files=2)
    source = os.path.join(scratch, "incoming", "*.parquet")
    target, ckpt = os.path.join(scratch, "indexed"), os.path.join(scratch, "ckpt")
    S.index_stream(spark, source, target, ckpt)
    out = S.index_stream(spark, source, target, ckpt)
    cols = ["device_id", "lat", "lon", "timestamp", "hex_id"]
    want = M.index_pings(spark.createDataFrame(rows, SCHEMAS["pings"]))
    assert _rows(out, cols) == _rows(want, cols)


def _write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["pings"]).coalesce(1).write.parquet(
            os.path.join(folder, f"incoming/pings-{i}.parquet"))
        time.sleep(1.1)


def test_pings_late_by_days_change_only_what_follows(spark, scratch):
    """Made-up pings over ten days: repeats, ties, pings before a device's first, new devices."""
    rng = random.Random(11)
    start, day = 1_709_251_200, 86400
    cell = lambda: (-2.0 + rng.choice([0.0, 0.01, 0.02]), -79.0)
    batches = []
    for i in range(6):
        rows = [(rng.randrange(1, 9 + i), *cell(), start + (i + 4) * day + rng.randrange(0, day, 1800))
                for _ in range(60)]
        rows += [(rng.randrange(1, 12), *cell(), start + rng.randrange(0, (i + 5) * day, 1800))
                 for _ in range(12)]
        rows += [rows[3], rows[3], (1, *cell(), max(r[3] for r in rows if r[0] == 1))]
        batches.append(rows)
    _write_batches(spark, scratch, batches)
    root = os.path.join(scratch, "state")
    S.track_dwells(spark, os.path.join(scratch, "incoming", "*.parquet"), root)
    everything = spark.createDataFrame([r for rows in batches for r in rows], SCHEMAS["pings"])
    cols = ["device_id", "hex_id", "entered", "dwell_s"]
    assert _rows(S.current_dwells(spark, root), cols) == _rows(
        M.dwell_times(M.index_pings(everything)), cols)


def test_work_follows_the_new_pings(spark, scratch):
    """A batch of two made-up pings writes a handful of dwells, however long the history."""
    start = 1_709_251_200
    history = [(d, -2.0 + 0.01 * (i % 2), -79.0, start + 600 * i) for d in (1, 2, 3) for i in range(400)]
    news = [(1, -2.0, -79.0, start + 600 * 500), (2, -2.05, -79.0, start + 600 * 397 + 1)]
    _write_batches(spark, scratch, [history, news])
    root = os.path.join(scratch, "state")
    S.track_dwells(spark, os.path.join(scratch, "incoming", "*.parquet"), root)
    assert spark.read.parquet(f"{root}/dwells/batch=0").count() == 3 * 399
    assert spark.read.parquet(f"{root}/dwells/batch=1").count() <= 6
    # A replay of the last batch replaces what its first attempt wrote.
    before = _rows(S.current_dwells(spark, root), ["device_id", "entered", "dwell_s"])
    S._store_batch(spark.createDataFrame(news, SCHEMAS["pings"]), 1, root)
    assert _rows(S.current_dwells(spark, root), ["device_id", "entered", "dwell_s"]) == before
    want = M.dwell_times(M.index_pings(spark.createDataFrame(history + news, SCHEMAS["pings"])))
    assert before == _rows(want, ["device_id", "entered", "dwell_s"])


def test_waiting_files_are_taken_together(spark, scratch):
    rows = _ping_files(spark, scratch)
    source, root = os.path.join(scratch, "incoming", "*.parquet"), os.path.join(scratch, "state")
    S.track_dwells(spark, source, root, batch_bytes=1 << 30)
    assert [n for n in os.listdir(f"{root}/dwells") if n.startswith("batch=")] == ["batch=0"]
    cols = ["device_id", "hex_id", "entered", "dwell_s"]
    batch = M.index_pings(spark.createDataFrame(rows, SCHEMAS["pings"]))
    assert _rows(S.current_dwells(spark, root), cols) == _rows(M.dwell_times(batch), cols)
