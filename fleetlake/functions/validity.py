"""Ping validation rules shared by Silver, its quarantine and the audits.

A ping is valid when it names a truck (any non-NULL text, compared exactly),
its event time parses, and both coordinates are real numbers inside their
inclusive bounds.  NULL and NaN coordinates fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LATITUDE_BOUNDS = (-90.0, 90.0)
LONGITUDE_BOUNDS = (-180.0, 180.0)

# Reject reasons in the order the checks apply.
MISSING_TRUCK_ID = "missing_truck_id"
BAD_EVENT_TS = "bad_event_ts"
BAD_LATITUDE = "bad_latitude"
BAD_LONGITUDE = "bad_longitude"


def coordinate_ok(c: Column, bounds: tuple[float, float]) -> Column:
    """True for a non-NULL, non-NaN value inside the inclusive bounds (never NULL)."""
    lo, hi = bounds
    return F.coalesce(~F.isnan(c) & c.between(lo, hi), F.lit(False))


def is_valid_ping(truck_id: Column, parsed_ts: Column, latitude: Column, longitude: Column) -> Column:
    """Whether a ping with an already parsed event time passes every rule."""
    return (
        truck_id.isNotNull()
        & parsed_ts.isNotNull()
        & coordinate_ok(latitude, LATITUDE_BOUNDS)
        & coordinate_ok(longitude, LONGITUDE_BOUNDS)
    )


def reject_reason(truck_id: Column, parsed_ts: Column, latitude: Column, longitude: Column) -> Column:
    """The first rule a ping fails, or NULL when it is valid."""
    return (
        F.when(truck_id.isNull(), F.lit(MISSING_TRUCK_ID))
        .when(parsed_ts.isNull(), F.lit(BAD_EVENT_TS))
        .when(~coordinate_ok(latitude, LATITUDE_BOUNDS), F.lit(BAD_LATITUDE))
        .when(~coordinate_ok(longitude, LONGITUDE_BOUNDS), F.lit(BAD_LONGITUDE))
    )
