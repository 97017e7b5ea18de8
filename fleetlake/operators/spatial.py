"""Proximity operators on GPS points: stop detection and near-point pairing.

Both avoid comparing everything with everything.  Stop detection is a
sequential scan, but a stop can never span two consecutive pings more than twice
the stop radius apart, so each truck's pings are cut at such jumps and the cut
segments are scanned independently.  Segments shorter than a stop are dropped,
segments that never leave the radius of their first ping are one stop each, and
only the rest reach Python.  Pairing puts points in a cubic grid over Earth-centred
coordinates, so candidate pairs come only from cells within reach and an equi-join
finds them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector_km
from fleetlake.operators.sequence import SCAN_BUCKET, with_previous, with_running_max

STOP_SCHEMA = T.StructType(
    [
        T.StructField("truck_id", T.StringType()),
        T.StructField("stop_start", T.TimestampType()),
        T.StructField("stop_end", T.TimestampType()),
        T.StructField("pings", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)


def haversine_np(lat1, lon1, lat2, lon2):
    """Haversine distance in km (numpy), same sphere as the Spark expression."""
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dphi = p2 - p1
    dlam = np.radians(lon2) - np.radians(lon1)
    h = np.sin(dphi / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dlam / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def scan_stops(ts_us: np.ndarray, lat: np.ndarray, lon: np.ndarray, radius_km: float, min_us: int):
    """Stops of one time-ordered point sequence: (first index, last index) pairs.

    From an anchor, the run takes following points while each is within
    ``radius_km`` of the anchor; a run lasting ``min_us`` or more is a stop and
    the scan resumes after it, otherwise at the point after the anchor.
    """
    n = len(ts_us)
    out = []
    i = 0
    chunk = 64
    while i < n - 1:
        end = n - 1
        j = i + 1
        while j < n:
            k = min(n, j + chunk)
            far = np.nonzero(haversine_np(lat[i], lon[i], lat[j:k], lon[j:k]) > radius_km)[0]
            if far.size:
                end = j + far[0] - 1
                break
            j = k
            chunk *= 2
        chunk = 64
        if ts_us[end] - ts_us[i] >= min_us:
            out.append((i, end))
            i = end + 1
        else:
            i += 1
    return out


def dwell_stops(points: DataFrame, radius_km: float = 0.2, min_minutes: float = 15.0) -> DataFrame:
    """Stops in each truck's time-ordered points (``truck_id``, ``event_ts``,
    ``latitude``, ``longitude``; event_ts unique per truck)."""
    min_us = int(min_minutes * 60_000_000)
    cols = ["truck_id", "event_ts", "latitude", "longitude"]
    if SCAN_BUCKET in points.columns:
        cols.append(SCAN_BUCKET)
    p = with_previous(points.select(*cols), "truck_id", "event_ts", ["latitude", "longitude"])
    step = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    # A jump over twice the radius cannot lie inside one run (triangle inequality).
    cut = F.col("prev_event_ts").isNull() | (step > F.lit(2 * radius_km))
    seg = with_running_max(
        p.withColumn("_cut_ts", F.when(cut, F.col("event_ts"))), "truck_id", "event_ts", "_cut_ts", "segment"
    ).select("truck_id", "segment", "event_ts", "latitude", "longitude")
    summary = seg.groupBy("truck_id", "segment").agg(
        F.min_by(F.struct("latitude", "longitude"), F.col("event_ts")).alias("_anchor"),
        F.min("event_ts").alias("stop_start"),
        F.max("event_ts").alias("stop_end"),
        F.count(F.lit(1)).alias("pings"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
    ).filter(F.unix_micros("stop_end") - F.unix_micros("stop_start") >= F.lit(min_us))
    # A segment whose pings all lie within the radius of its first ping is one
    # stop as a whole: resolved here with partial aggregates, however long a
    # truck stood still.  Only the other segments need the sequential scan.
    reach = (
        seg.join(summary.select("truck_id", "segment", "_anchor"), ["truck_id", "segment"])
        .groupBy("truck_id", "segment")
        .agg(
            F.max(
                haversine_km(F.col("_anchor.latitude"), F.col("_anchor.longitude"), F.col("latitude"), F.col("longitude"))
            ).alias("_reach_km")
        )
    )
    summary = summary.join(reach, ["truck_id", "segment"])
    whole = summary.filter(F.col("_reach_km") <= F.lit(radius_km)).select(*STOP_SCHEMA.names)
    mixed = summary.filter(F.col("_reach_km") > F.lit(radius_km)).select("truck_id", "segment")
    candidates = seg.join(mixed, ["truck_id", "segment"], "left_semi")

    def per_segment(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("event_ts")
        ts = pdf["event_ts"].astype("datetime64[us]").astype("int64").to_numpy()
        lat = pdf["latitude"].to_numpy(dtype=float)
        lon = pdf["longitude"].to_numpy(dtype=float)
        rows = []
        for a, b in scan_stops(ts, lat, lon, radius_km, min_us):
            rows.append(
                (pdf["truck_id"].iloc[0], pdf["event_ts"].iloc[a], pdf["event_ts"].iloc[b], b - a + 1,
                 float(lat[a:b + 1].mean()), float(lon[a:b + 1].mean()))
            )
        return pd.DataFrame(rows, columns=STOP_SCHEMA.names)

    scanned = candidates.groupBy("truck_id", "segment").applyInPandas(per_segment, STOP_SCHEMA)
    return whole.unionByName(scanned)


#: Edge of a grid cell as a multiple of the pairing distance.  In larger cells fewer
#: points lie near a border, so fewer copies are made; each then meets more candidates.
CELL_EDGE = 4
#: Room for rounding at the border of a cell: a millimetre.
ROUNDING_KM = 1e-6


def _in_grid(within_km: float, cell: Callable[[Column], Column]) -> list[Column]:
    """What ``cell`` makes of a point's place on each axis, counted in cell edges."""
    return [cell(axis / (CELL_EDGE * within_km)) for axis in unit_vector_km(F.col("latitude"), F.col("longitude"))]


def _number(within_km: float, x: Column, y: Column, z: Column) -> Column:
    """One number for the grid cell at ``x``, ``y``, ``z``."""
    side = 2 * math.ceil(EARTH_RADIUS_KM / (CELL_EDGE * within_km)) + 5
    return (x * side + y) * side + z


def with_near_cells(points: DataFrame, within_km: float) -> DataFrame:
    """A copy of each point for every grid cell (``_cell``) that may hold a point ``within_km`` of it."""
    reach = (within_km + ROUNDING_KM) / (CELL_EDGE * within_km)
    xs, ys, zs = _in_grid(within_km, lambda at: F.sequence(F.floor(at - reach), F.floor(at + reach)))
    copies = points.select("*", F.explode(xs).alias("_x"), ys.alias("_ys"), zs.alias("_zs"))
    copies = copies.select("*", F.explode("_ys").alias("_y")).select("*", F.explode("_zs").alias("_z"))
    return copies.select(*points.columns, _number(within_km, F.col("_x"), F.col("_y"), F.col("_z")).alias("_cell"))


def near_pairs(points: DataFrame, id_col: str, within_km: float, bucket_cols: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of points with ``a < b`` by ``id_col`` that share the ``bucket_cols``
    values and lie at most ``within_km`` apart (great-circle).

    Output: ``bucket_cols``, ``a``, ``b``, ``km`` plus each side's latitude and
    longitude.  Points sit in a cubic grid over Earth-centred coordinates; the chord
    between two points never exceeds their arc, so a pair within reach also is within
    reach on every axis.  The point with the smaller id goes to each cell within reach
    (3.4 of them on average), the other only to its own, so each candidate pair is met
    exactly once by an equi-join.
    """
    base = points.select(*bucket_cols, id_col, "latitude", "longitude")
    probe = with_near_cells(base, within_km).select(
        *bucket_cols, "_cell", F.col(id_col).alias("_p"), F.col("latitude").alias("_p_lat"), F.col("longitude").alias("_p_lon")
    )
    build = base.select(
        *bucket_cols, _number(within_km, *_in_grid(within_km, F.floor)).alias("_cell"),
        F.col(id_col).alias("_q"), F.col("latitude").alias("_q_lat"), F.col("longitude").alias("_q_lon"),
    )
    joined = probe.join(build, [*bucket_cols, "_cell"]).filter(F.col("_p") < F.col("_q"))
    km = haversine_km(F.col("_p_lat"), F.col("_p_lon"), F.col("_q_lat"), F.col("_q_lon"))
    near = joined.withColumn("km", km).filter(F.col("km") <= F.lit(within_km))
    return near.select(
        *bucket_cols,
        F.col("_p").alias("a"),
        F.col("_q").alias("b"),
        "km",
        F.col("_p_lat").alias("a_latitude"),
        F.col("_p_lon").alias("a_longitude"),
        F.col("_q_lat").alias("b_latitude"),
        F.col("_q_lon").alias("b_longitude"),
    )
