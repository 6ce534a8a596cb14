"""Nearest known cells and exact quantiles against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tessera.functions.grid import with_centre, with_coordinates, with_hex_cell
from tessera.operators.neighbours import fill_from_nearest, nearest_cells
from tessera.operators.quantiles import group_quantiles


def _steps(a, b):
    dq, dr = a[0] - b[0], a[1] - b[1]
    return max(abs(dq), abs(dr), abs(dq + dr))


@pytest.mark.parametrize("spread, n_donors", [(3, 20), (40, 300), (30_000, 200), (5, 1)])
def test_nearest_cells_equal_brute_force(spark, spread, n_donors):
    dice = random.Random(spread)
    cell = lambda: (dice.randint(-spread, spread), dice.randint(-2 * spread, spread // 2))
    donors = {cell() for _ in range(n_donors)} | {(7 * spread, 0)}
    cells = {cell() for _ in range(150)} | {(-100 * spread, 3)}
    name = lambda at: f"8:{at[0]}:{at[1]}"
    table = lambda ids: spark.createDataFrame([(i,) for i in ids], "hex_id string")
    got = {r["hex_id"]: (r["steps"], r["donor_hex_id"]) for r in nearest_cells(
        table([name(c) for c in cells]), table([name(d) for d in donors] * 2 + ["7:0:0", "x"])).collect()}
    assert got == {name(c): min((_steps(c, d), name(d)) for d in donors) for c in cells}


def test_resolutions_and_odd_ids(spark):
    cells = spark.createDataFrame([("8:0:0",), ("9:1:1",), ("8:0",), ("a:b:c",), ("8:1:1\n",),
                                   ("8:99999999999999999999:0",)], "hex_id string")
    rows = spark.createDataFrame([("8:2:-1", "p", "c", "z"), ("8:2:-1", "p", "c", "d"),
                                  ("8:0:1", None, "c", "d"), ("8:2:1", "a", "a", "a")],
                                 "hex_id string, province string, county string, district string")
    names = ["province", "county", "district"]
    got = sorted(map(tuple, fill_from_nearest(cells, rows, names).collect()))
    assert got[0] == ("8:0", None, None, None, None, None)
    assert [row for row in got if row[1]] == [("8:0:0", "8:2:-1", 2, "p", "c", "d")]
    assert len(got) == 6
    assert fill_from_nearest(cells, rows.limit(0), names).where("donor_hex_id is null").count() == 6


def test_centre_lies_in_its_cell(spark):
    ids = [(f"8:{q}:{r}",) for q in range(-9000, 9000, 1371) for r in range(-3000, 3000, 977)]
    cells = spark.createDataFrame(ids, "hex_id string").where("true")
    again = with_hex_cell(with_centre(cells), name="again").where("again is not null")
    assert again.count() > 50 and again.where("again <> hex_id").count() == 0
    assert with_coordinates(cells).where("q is null").count() == 0


def test_quantiles_equal_the_sorted_values(spark):
    dice = np.random.default_rng(3)
    groups = {"even": dice.integers(0, 9, 500), "wide": np.exp(dice.normal(0, 30, 700)),
              "one": [5.0], "same": [2.5] * 40, "close": 1 + dice.random(300) * 1e-12,
              None: -dice.integers(0, 10**12, 333), "ends": [-1.7e308, 1.7e308, 0.0]}
    rows = [(name, float(v)) for name, values in groups.items() for v in values]
    rows += [("even", None), ("empty", None), ("even", float("nan"))]
    shares = {"low": 0.25, "median": 0.5, "top": 1.0}
    got = {r["g"]: tuple(r)[1:] for r in group_quantiles(
        spark.createDataFrame(rows, "g string, v double"), "g", "v", shares).collect()}
    assert got.keys() == groups.keys()
    for name, values in groups.items():
        assert got[name][0] == len(values)
        if name != "ends":
            assert got[name][1:] == pytest.approx(np.quantile(values, [*shares.values()]), rel=1e-12)
