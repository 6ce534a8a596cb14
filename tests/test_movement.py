"""Commutes and trips of a few made-up devices, worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tessera.functions.geodesy import vincenty_inverse_km
from tessera.functions.grid import with_centre, with_surroundings
from tessera.operators import mobility

A, B, C = "8:-1000:0", "8:-998:1", "8:-900:-40"


def _dwells(spark, rows):
    return spark.createDataFrame(
        [(device, cell, dt.datetime.fromisoformat(entered), int(hours * 3600))
         for device, cell, entered, hours in rows],
        "device_id bigint, hex_id string, entered timestamp_ntz, dwell_s bigint")


def test_commutes_by_night_and_working_time(spark):
    dwells = _dwells(spark, [
        (1, A, "2024-01-02 02:00", 10), (1, B, "2024-01-02 13:00", 9),  # Tuesday: A to B
        (2, A, "2024-01-02 00:00", 24),  # lives and works in A
        (3, A, "2024-01-05 03:00", 2), (3, C, "2024-01-05 21:00", 1),  # Friday evening in C
        (4, A, "2024-01-06 03:00", 8), (4, B, "2024-01-06 14:00", 8),  # no work on a Saturday
        (5, B, "2024-01-02 14:00", 1),  # no night, no home
        (6, B, "2024-01-02 03:00", 1), (6, A, "2024-01-03 14:00", 2), (6, C, "2024-01-04 14:00", 2),
    ])
    got = {r["hex_id"]: r for r in mobility.commute_profile(dwells).collect()}
    centre = {r["hex_id"]: (r["lat"], r["lon"]) for r in with_centre(
        spark.createDataFrame([(A,), (B,), (C,)], "hex_id string")).collect()}

    def km(a, b):
        return float(vincenty_inverse_km(*[np.array([x]) for x in centre[a] + centre[b]])[0])

    assert {cell: (r["residents"], r["commuters"]) for cell, r in got.items()} == {A: (4, 2), B: (1, 1)}
    assert got[A]["median_commute_km"] == pytest.approx((km(A, B) + km(A, C)) / 2, rel=1e-4)
    assert got[B]["median_commute_km"] == pytest.approx(km(B, C if C < A else A), rel=1e-4)


def test_working_time_over_a_weekend(spark):
    dwells = _dwells(spark, [(1, A, "2024-01-05 21:00", 66), (1, B, "2023-12-20 14:00", 2.5)])
    inside = dwells.select("hex_id", mobility._seconds_inside(mobility.WORK, mobility.WORKDAYS))
    assert dict(map(tuple, inside.collect())) == {A: 7200, B: 9000}


def test_trips_cross_hours_and_keep_their_direction(spark):
    seconds = [(1, A, 0), (1, A, 10), (1, B, 30), (1, A, 100), (1, A, 160), (1, B, 90000),
               (2, A, 5), (2, B, 5), (None, A, 0), (2, None, 7), (1, B, 30)]
    rows = [(d, h, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)) for d, h, s in seconds]
    indexed = spark.createDataFrame(rows, "device_id bigint, hex_id string, timestamp timestamp_ntz")
    got = sorted(map(tuple, mobility.origin_destination_flows(indexed).collect()))
    assert got == sorted([(A, B, 3, 2, 20.0), (B, A, 1, 1, 70.0)])
    assert mobility.origin_destination_flows(indexed.limit(0)).collect() == []


@pytest.mark.parametrize("steps", [0, 1, 5])
def test_surroundings_are_all_cells_within_reach(spark, steps):
    cells = spark.createDataFrame([("8:-3:2",), ("elsewhere",), (None,)], "hex_id string")
    got = [r["around"] for r in with_surroundings(cells, steps).collect()]
    want = {f"8:{q - 3}:{r + 2}" for q in range(-9, 10) for r in range(-9, 10)
            if max(abs(q), abs(r), abs(q + r)) <= steps}
    assert len(got) == len(want) and set(got) == want
