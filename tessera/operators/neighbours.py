"""Nearest known cell of every other cell, at any distance and without comparing all pairs.

Cells of the hexagonal grid have two coordinates ``q`` and ``r``; the steps between two cells
are the largest of the differences in ``q``, in ``r`` and in ``q + r``.  The known cells are
summed up in square blocks of falling size.  From the least and greatest coordinates in a
block follows how near its nearest cell can be and how far its farthest is.  A search starts
with the one block that holds everything and opens block after block: whatever is farther
away than the farthest cell of another block is given up.  A search keeps only the few blocks
around its nearest cells, however far away they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.grid import with_coordinates, with_surroundings
from tessera.session import checkpoint_dir

_AXES = ("q", "r", "s")
_BITS = 2  # a block is opened into 4 x 4 smaller ones


def _bounds(blocks: DataFrame, *keys: str) -> DataFrame:
    """Least and greatest coordinates of the known cells by block."""
    ends = [f(f"{axis}_{end}").alias(f"{axis}_{end}")
            for axis in _AXES for end, f in (("min", F.min), ("max", F.max))]
    return blocks.groupBy(*keys).agg(*ends, F.min("donor_hex_id").alias("donor_hex_id"))


def _nearest_possible() -> Column:
    """Fewest steps from a cell to any point between a block's least and greatest coordinates."""
    return F.greatest(*[F.greatest(F.col(f"{a}_min") - F.col(a), F.col(a) - F.col(f"{a}_max"),
                                   F.lit(0)) for a in _AXES])


def _farthest_possible() -> Column:
    """Most steps from a cell to any of the known cells of a block."""
    return F.greatest(*[F.greatest(F.abs(F.col(f"{a}_min") - F.col(a)),
                                   F.abs(F.col(f"{a}_max") - F.col(a))) for a in _AXES])


def nearest_cells(cells: DataFrame, donors: DataFrame) -> DataFrame:
    """``(hex_id, donor_hex_id, steps)`` for each of the distinct ``cells (hex_id)``.

    The donor is the nearest of ``donors (hex_id)`` with the same resolution, the smallest id
    by code point if several are as near.  Without any, or if an id is none of the grid's,
    donor and steps are null.
    """
    checkpoint_dir(cells.sparkSession)
    searches = with_coordinates(cells.select("hex_id"))
    known = with_coordinates(donors.select("hex_id").distinct()).where("q is not null")
    known = known.select("res", F.col("hex_id").alias("donor_hex_id"), *[
        F.col(axis).alias(f"{axis}_{end}") for axis in _AXES for end in ("min", "max")]).checkpoint()
    ends = known.agg(*[f(axis + end) for axis in ("q", "r")
                       for f, end in ((F.min, "_min"), (F.max, "_max"))]).first()
    if ends[0] is None:
        return cells.select("hex_id", F.lit(None).cast("string").alias("donor_hex_id"),
                            F.lit(None).cast("bigint").alias("steps"))
    size = max(ends[1] - ends[0], ends[3] - ends[2])
    levels = -(-size.bit_length() // _BITS)

    def blocks(level: int) -> DataFrame:
        places = {axis: F.shiftright(F.col(f"{axis}_min") - F.lit(least), _BITS * level)
                  for axis, least in (("q", ends[0]), ("r", ends[2]))}
        return _bounds(known.withColumns({f"block_{a}": place for a, place in places.items()}),
                       "res", "block_q", "block_r")

    frontier = searches.where("q is not null").withColumns(
        {"block_q": F.lit(0).cast("bigint"), "block_r": F.lit(0).cast("bigint")})
    near = Window.partitionBy("hex_id")
    for level in range(levels, -1, -1):
        opened = blocks(level)
        if level < levels:
            opened = opened.withColumns({"above_q": F.shiftright("block_q", _BITS),
                                         "above_r": F.shiftright("block_r", _BITS)})
        else:
            opened = opened.withColumns({"above_q": F.col("block_q"), "above_r": F.col("block_r")})
        above = frontier.withColumnsRenamed({"block_q": "above_q", "block_r": "above_r"})
        frontier = (above.join(opened, ["res", "above_q", "above_r"])
                    .withColumn("reach", F.min(_farthest_possible()).over(near))
                    .where(_nearest_possible() <= F.col("reach"))
                    .select("hex_id", "res", *_AXES, "block_q", "block_r", "donor_hex_id", "reach"))
        if level:
            frontier = frontier.drop("donor_hex_id", "reach")
    found = frontier.groupBy("hex_id").agg(F.min("donor_hex_id").alias("donor_hex_id"),
                                           F.min("reach").cast("bigint").alias("steps"))
    return cells.select("hex_id").join(found, "hex_id", "left")


def surrounding_mobility(cells: DataFrame, indexed: DataFrame, dwells: DataFrame,
                         steps: int = 5) -> DataFrame:
    """Device activity around each of ``cells (hex_id)``, at most ``steps`` away.

    Gives the number of surrounding cells with a ping, the distinct devices seen in them (null
    is one more device) and the exact median of all their dwells.  Devices and dwell times are
    counted by cell before they meet the cells whose surroundings they are in.
    """
    cells = cells.select("hex_id").distinct()
    around = with_surroundings(cells, steps).select(F.col("hex_id").alias("centre"),
                                                    F.col("around").alias("hex_id"))
    seen = indexed.where("hex_id is not null").select("hex_id", "device_id").distinct()
    devices = (around.join(seen, "hex_id").select("centre", "device_id").distinct()
               .groupBy("centre").agg(F.count("*").alias("devices_count")))
    visited = (around.join(seen.select("hex_id").distinct(), "hex_id")
               .groupBy("centre").agg(F.count("*").alias("visited_cells")))
    times = dwells.groupBy("hex_id", "dwell_s").agg(F.count("*").alias("n"))
    medians = (around.join(times, "hex_id").groupBy("centre")
               .agg(F.percentile(F.col("dwell_s").cast("double"), 0.5, F.col("n")).alias("duration_s")))
    result = cells.withColumnRenamed("hex_id", "centre")
    for part in (visited, devices, medians):
        result = result.join(part, "centre", "left")
    return result.select(F.col("centre").alias("hex_id"), *[
        F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("visited_cells", "devices_count")],
        "duration_s")


def fill_from_nearest(cells: DataFrame, addressed: DataFrame, names: list[str]) -> DataFrame:
    """``cells (hex_id)`` with the ``names`` of their nearest addressed cell.

    Only rows of ``addressed (hex_id, *names)`` in which no name is missing count.  All names
    come from one row, the smallest by code point if the donor has several.
    """
    checkpoint_dir(cells.sparkSession)
    donors = (addressed.na.drop(subset=["hex_id", *names]).groupBy("hex_id")
              .agg(F.min(F.struct(*names)).alias("place")).checkpoint())
    nearest = nearest_cells(cells, donors)
    places = donors.select(F.col("hex_id").alias("donor_hex_id"), "place")
    return nearest.join(places, "donor_hex_id", "left").select(
        "hex_id", "donor_hex_id", "steps", *[F.col(f"place.{name}").alias(name) for name in names])
