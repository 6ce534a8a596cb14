"""Anchor-city features: distance from each point to each anchor, and the nearest one.

Each anchor is a column of the result, so the anchor table is part of the schema and
the driver has to read it.  Its rows become literal constants of the plan: distances are
pure projections inside whole-stage code generation and need no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geodesy import geodesic_km, lambert_km


@dataclass(frozen=True)
class Anchor:
    name: str
    lat: float
    lon: float
    priority: int

    @property
    def column(self) -> str:
        return f"{self.name.lower()}_km"


def load_anchors(anchors: DataFrame) -> list[Anchor]:
    """Anchor rows ordered by priority; each names one distance column."""
    rows = anchors.select("name", "lat", "lon", "priority").collect()
    found = sorted((Anchor(r["name"], float(r["lat"]), float(r["lon"]), int(r["priority"]))
                    for r in rows), key=lambda a: (a.priority, a.name))
    columns = [a.column for a in found]
    if len(set(columns)) != len(columns):
        raise ValueError("anchor names must differ after lower-casing")
    return found


def anchor_distances(points: DataFrame, anchors: list[Anchor], exact: bool = False,
                     keep: tuple[str, ...] = ("hex_id", "lat", "lon")) -> DataFrame:
    """One ``<name>_km`` column per anchor: ellipsoidal km from the row's point.

    ``exact`` solves the geodesic to convergence instead of Lambert's formula.
    Columns follow the anchor table's order.
    """
    dist = geodesic_km if exact else lambert_km
    cols = [dist("lat", "lon", a.lat, a.lon).alias(a.column) for a in anchors]
    return points.select(*keep, *cols)


def nearest_anchor_expr(anchors: list[Anchor]) -> Column:
    """Name of the anchor with the smallest known distance column.

    Ties go to the lowest priority number; a row with no known distance gets the
    anchor with the highest priority number.
    """
    candidates = F.array(*[F.struct(F.col(a.column).alias("km"), F.lit(a.priority).alias("p"),
                                    F.lit(a.name).alias("name")) for a in anchors])
    best = F.array_min(F.filter(candidates, lambda x: x["km"].isNotNull()))
    fallback = max(anchors, key=lambda a: a.priority).name
    return F.coalesce(best["name"], F.lit(fallback))


def nearest_anchor(distances: DataFrame, anchors: list[Anchor]) -> DataFrame:
    return distances.select("hex_id", nearest_anchor_expr(anchors).alias("closest_city"))


def cell_anchor_features(points: DataFrame, anchors: list[Anchor]) -> DataFrame:
    """hex_id, lat, lon, one distance per anchor and the nearest anchor's name."""
    dist = anchor_distances(points, anchors)
    return dist.withColumn("closest_city", nearest_anchor_expr(anchors))


def cell_closest_city(features: DataFrame) -> DataFrame:
    """One nearest city per cell: the smallest non-null name among the cell's rows."""
    return features.groupBy("hex_id").agg(F.min("closest_city").alias("closest_city"))
