"""Hexagonal cell ids computed with native Spark expressions.

Points are projected onto an equal-area cylinder (``x = R*lon``,
``y = R*sin(lat)``), scaled by the cell edge and binned into a pointy-top hex
lattice in axial coordinates with cube rounding.  Resolution 8 uses a 0.5327 km
edge; every resolution step below 8 grows the edge by sqrt(7), as hierarchical
hex grids do.  Ids are ``"<res>:<q>:<r>"``.  The computation is a few short
projections, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0072  # authalic (equal-area) radius of the WGS-84 ellipsoid
EDGE_KM_AT_8 = 0.5327  # cell edge at resolution 8: mean cell area 0.737 km²


def edge_km(resolution: int) -> float:
    return EDGE_KM_AT_8 * math.sqrt(7.0) ** (8 - resolution)


def valid_point(lat: Column, lon: Column) -> Column:
    """True for finite coordinates inside [-90, 90] x [-180, 180]; null for a null part."""
    return (~F.isnan(lat) & ~F.isnan(lon)
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))


def with_hex_cell(df: DataFrame, lat: str = "lat", lon: str = "lon", resolution: int = 8,
                  name: str = "hex_id") -> DataFrame:
    """``df`` with the cell id of its point as column ``name``.

    The binning runs as three short successive projections (projected
    coordinates, axial coordinates, rounding) whose intermediates are each
    computed once; a single nested expression would repeat them many times.
    """
    e = edge_km(resolution)
    la, lo = F.col(lat), F.col(lon)
    tmp = ["__x", "__y", "__q", "__r", "__rq", "__rr", "__rs", "__dq", "__dr", "__ds"]
    staged = df.withColumns({
        "__x": F.lit(EARTH_RADIUS_KM) * F.radians(lo) / F.lit(e),
        "__y": F.lit(EARTH_RADIUS_KM) * F.sin(F.radians(la)) / F.lit(e),
    })
    staged = staged.withColumns({
        "__q": F.col("__x") / F.lit(math.sqrt(3.0)) - F.col("__y") / F.lit(3.0),
        "__r": F.lit(2.0) * F.col("__y") / F.lit(3.0),
    })
    q, r = F.col("__q"), F.col("__r")
    staged = staged.withColumns({
        "__rq": F.floor(q + F.lit(0.5)), "__rr": F.floor(r + F.lit(0.5)),
        "__rs": F.floor(-q - r + F.lit(0.5)),
    })
    rq, rr, rs = F.col("__rq"), F.col("__rr"), F.col("__rs")
    staged = staged.withColumns({
        "__dq": F.abs(rq - q), "__dr": F.abs(rr - r), "__ds": F.abs(rs - (-q - r)),
    })
    dq, dr, ds = F.col("__dq"), F.col("__dr"), F.col("__ds")
    q_fix = (dq > dr) & (dq > ds)
    r_fix = ~q_fix & (dr > ds)
    cube_q = F.when(q_fix, -rr - rs).otherwise(rq)
    cube_r = F.when(r_fix, -rq - rs).otherwise(rr)
    cell = F.concat_ws(":", F.lit(str(resolution)), cube_q.cast("bigint").cast("string"),
                       cube_r.cast("bigint").cast("string"))
    return staged.withColumn(name, F.when(valid_point(la, lo), cell)).drop(*tmp)


def with_coordinates(df: DataFrame, hex_id: str = "hex_id") -> DataFrame:
    """``df`` with the resolution ``res`` and the axial coordinates ``q``, ``r`` and
    ``s = q + r`` of a cell id; all null for text of another form."""
    parts = F.split(F.when(F.col(hex_id).rlike(r"^[0-9]+:-?[0-9]+:-?[0-9]+\z"), F.col(hex_id)), ":")
    numbers = {name: parts[i].try_cast("bigint") for i, name in enumerate(("res", "q", "r"))}
    named = df.withColumns(numbers)
    whole = F.col("res").isNotNull() & F.col("q").isNotNull() & F.col("r").isNotNull()
    return named.withColumns({name: F.when(whole, F.col(name)) for name in numbers}).withColumn(
        "s", F.col("q") + F.col("r"))


def with_surroundings(df: DataFrame, steps: int, hex_id: str = "hex_id",
                      name: str = "around") -> DataFrame:
    """One row for each cell at most ``steps`` away, the cell itself included, as ``name``.

    Ids that are none of the grid's have no surroundings and give no row.
    """
    moves = [F.struct(F.lit(q).alias("q"), F.lit(r).alias("r")) for q in range(-steps, steps + 1)
             for r in range(max(-steps, -steps - q), min(steps, steps - q) + 1)]
    near = with_coordinates(df, hex_id).where("q is not null").withColumn(
        "__move", F.explode(F.array(*moves)))
    return near.withColumn(name, F.concat_ws(":", "res", F.col("q") + F.col("__move.q"),
                                             F.col("r") + F.col("__move.r"))
                           ).drop("res", "q", "r", "s", "__move")


def with_centre(df: DataFrame, resolution: int = 8, hex_id: str = "hex_id") -> DataFrame:
    """``df`` with the centre ``lat``, ``lon`` in degrees of each cell id of one resolution."""
    e = edge_km(resolution) / EARTH_RADIUS_KM
    height = F.lit(1.5 * e) * F.col("r")
    return with_coordinates(df, hex_id).withColumns({
        "lat": F.degrees(F.asin(F.least(F.greatest(height, F.lit(-1.0)), F.lit(1.0)))),
        "lon": F.degrees(F.lit(math.sqrt(3.0) * e) * (F.col("q") + F.col("r") / 2)),
    }).drop("res", "q", "r", "s")
