"""Great-circle geometry on a spherical Earth, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km (IUGG mean radius R1), the sphere all distances use.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    # Clamp rounding noise just above 1 for antipodal points.
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def grid_cell(coord: Column, cells_per_degree: int = 10) -> Column:
    """Index of the grid cell holding a coordinate, taken on its value rounded to
    six decimals so that 41.3 lands in cell 413 despite binary representation."""
    micro = F.round(coord * F.lit(1_000_000)).cast("long")
    width = 1_000_000 // cells_per_degree
    return ((micro - F.pmod(micro, F.lit(width))) / F.lit(width)).cast("int")


def unit_vector_km(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Earth-centred cartesian coordinates in km of a point on the sphere.

    The straight-line (chord) distance between two such points never exceeds
    their great-circle distance, so a cubic grid over these coordinates finds
    every pair within a given arc length among neighbouring cells.
    """
    p, l = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_KM)
    return r * F.cos(p) * F.cos(l), r * F.cos(p) * F.sin(l), r * F.sin(p)
