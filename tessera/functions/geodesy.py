"""Distances on the WGS-84 ellipsoid.

``lambert_km`` is Lambert's closed formula for long lines, written as native
column expressions (within about a metre of the true geodesic at country scale,
where the spherical haversine is off by kilometres).  ``geodesic_km`` solves
Vincenty's inverse problem to convergence; it runs as a vectorised pandas UDF
over Arrow batches because the iteration has no closed form.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.grid import valid_point

WGS84_A_KM = 6378.137  # semi-major axis
WGS84_F = 1.0 / 298.257223563  # flattening
WGS84_B_KM = WGS84_A_KM * (1.0 - WGS84_F)


def _col(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(float(c))


def _reduced_latitude(lat_deg: Column) -> Column:
    return F.atan(F.lit(1.0 - WGS84_F) * F.tan(F.radians(lat_deg)))


def lambert_km(lat1, lon1, lat2, lon2) -> Column:
    """Lambert's ellipsoidal distance in km; null for null or invalid coordinates."""
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    b1, b2 = _reduced_latitude(lat1), _reduced_latitude(lat2)
    dlon = F.radians(lon2) - F.radians(lon1)
    hav = (F.pow(F.sin((b2 - b1) / 2.0), 2)
           + F.cos(b1) * F.cos(b2) * F.pow(F.sin(dlon / 2.0), 2))
    sigma = F.lit(2.0) * F.asin(F.sqrt(F.least(F.greatest(hav, F.lit(0.0)), F.lit(1.0))))
    p, q = (b1 + b2) / 2.0, (b2 - b1) / 2.0
    x = ((sigma - F.sin(sigma)) * F.pow(F.sin(p), 2) * F.pow(F.cos(q), 2)
         / F.pow(F.cos(sigma / 2.0), 2))
    y = ((sigma + F.sin(sigma)) * F.pow(F.cos(p), 2) * F.pow(F.sin(q), 2)
         / F.pow(F.sin(sigma / 2.0), 2))
    km = F.lit(WGS84_A_KM) * (sigma - F.lit(WGS84_F / 2.0) * (x + y))
    valid = valid_point(lat1, lon1) & valid_point(lat2, lon2)
    return F.when(valid, F.when(sigma == 0.0, F.lit(0.0)).otherwise(km))


def vincenty_inverse_km(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray,
                        lon2: np.ndarray, tol: float = 1e-12,
                        max_iter: int = 200) -> np.ndarray:
    """Vincenty's inverse solution on arrays of degrees; NaN where undefined."""
    a, b, f = WGS84_A_KM, WGS84_B_KM, WGS84_F
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    big_l = np.radians(lon2) - np.radians(lon1)
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    sin_s = cos_s = sigma = cos2a = cos2sm = np.zeros_like(lam)
    active = np.ones_like(lam, dtype=bool)
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(max_iter):
            sl, cl = np.sin(lam), np.cos(lam)
            sin_s = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
            cos_s = su1 * su2 + cu1 * cu2 * cl
            sigma = np.arctan2(sin_s, cos_s)
            sin_a = np.where(sin_s == 0, 0.0, cu1 * cu2 * sl / sin_s)
            cos2a = 1 - sin_a ** 2
            cos2sm = np.where(cos2a == 0, 0.0, cos_s - 2 * su1 * su2 / cos2a)
            c = f / 16 * cos2a * (4 + f * (4 - 3 * cos2a))
            new = big_l + (1 - c) * f * sin_a * (
                sigma + c * sin_s * (cos2sm + c * cos_s * (-1 + 2 * cos2sm ** 2)))
            done = np.abs(new - lam) < tol
            lam = np.where(active, new, lam)
            active &= ~done
            if not active.any():
                break
        u_sq = cos2a * (a * a - b * b) / (b * b)
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        d_sigma = big_b * sin_s * (cos2sm + big_b / 4 * (
            cos_s * (-1 + 2 * cos2sm ** 2)
            - big_b / 6 * cos2sm * (-3 + 4 * sin_s ** 2) * (-3 + 4 * cos2sm ** 2)))
        dist = b * big_a * (sigma - d_sigma)
    return np.where(sin_s == 0, 0.0, dist)


@F.pandas_udf(T.DoubleType())
def _geodesic_udf(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series,
                  lon2: pd.Series) -> pd.Series:
    arrays = [s.to_numpy(dtype="float64", na_value=math.nan) for s in (lat1, lon1, lat2, lon2)]
    out = vincenty_inverse_km(*arrays)
    return pd.Series(out).where(~np.isnan(out), None)


def geodesic_km(lat1, lon1, lat2, lon2) -> Column:
    """Geodesic distance in km, converged far below a millimetre; null when invalid."""
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    valid = valid_point(lat1, lon1) & valid_point(lat2, lon2)
    return F.when(valid, _geodesic_udf(lat1, lon1, lat2, lon2))
