import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.functions.geo import grid_cell, haversine_km
from fleetlake.functions.ids import truck_id_fault
from fleetlake.functions.time import parse_event_time, utc_date, utc_hour
from fleetlake.functions.validity import reject_reason

UTC = dt.timezone.utc


def _one(spark, expr, schema, *values):
    return [r[0] for r in spark.createDataFrame([(v,) for v in values], schema).select(expr).collect()]


def test_spellings_and_rejects(spark):
    texts = [
        "2026-03-10T23:55:09.207266-05:00",
        "2026-03-11 04:55:09.207266",
        "2026-03-11T04:55:09.207266Z",
        "2026-03-11T05:55:09.207266+01:00",
        "2026-02-30T10:00:00Z",
        "2026-03-01T25:00:00Z",
        "2026-03-01T10:61:00Z",
        "not-a-time",
        "N/A",
        "NaN",
        "",
        "1772409600",
        "2026-03-01",
        "10:00:00",
        "2026-03-01T10:00",
        "2026-03-01T10:00:00.1234567Z",
    ]
    got = _one(spark, parse_event_time(F.col("t")), "t string", *texts)
    instant = dt.datetime(2026, 3, 11, 4, 55, 9, 207266)
    assert got[:4] == [instant] * 4
    assert got[4:] == [None] * 12


@settings(max_examples=25, deadline=None)
@given(
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2100, 1, 1)),
    st.sampled_from([0, 1, 5, 6, -5, -6, 14, -12]),
    st.booleans(),
)
def test_offsets_shift_the_instant(spark, when, offset_h, whole_seconds):
    when = when.replace(microsecond=0) if whole_seconds else when
    tz = dt.timezone(dt.timedelta(hours=offset_h))
    local = when.replace(tzinfo=UTC).astimezone(tz)
    frac = "" if whole_seconds else f".{local.microsecond:06d}"
    sign = "+" if offset_h >= 0 else "-"
    text = local.strftime("%Y-%m-%dT%H:%M:%S") + frac + f"{sign}{abs(offset_h):02d}:00"
    zulu = when.strftime("%Y-%m-%dT%H:%M:%S") + frac + "Z"
    a, b = _one(spark, parse_event_time(F.col("t")), "t string", text, zulu)
    assert a == b == when


def test_utc_calendar_helpers(spark):
    ts = [dt.datetime(2026, 3, 2, 23, 59, 59, 999999, tzinfo=UTC), dt.datetime(2026, 3, 3, 0, 0, tzinfo=UTC)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    rows = df.select(utc_date(F.col("t")), utc_hour(F.col("t"))).collect()
    assert [r[0] for r in rows] == [dt.date(2026, 3, 2), dt.date(2026, 3, 3)]
    assert rows[0][1] == dt.datetime(2026, 3, 2, 23, 0)


def test_grid_cells_use_six_decimal_value(spark):
    assert _one(spark, grid_cell(F.col("x")), "x double", 41.3, -87.65, 0.0, -0.000001, 89.99999) == [
        413, -877, 0, -1, 899
    ]


def test_truck_id_faults(spark):
    ids = [None, "", " TRK-00000007", "TRK-00000007 ", "trk-00000007", "TRK-TEST-BENCH", "TRK-00000007", "TRK-0000007"]
    assert _one(spark, truck_id_fault(F.col("t")), "t string", *ids) == [
        "null", "empty", "padded", "padded", "lower_case", "other", None, "other"
    ]


def test_reject_reason_order_and_bounds(spark):
    rows = [
        (None, "2026-03-01T10:00:00Z", 0.0, 0.0),
        ("T", "junk", None, None),
        ("T", "2026-03-01T10:00:00Z", float("nan"), 0.0),
        ("T", "2026-03-01T10:00:00Z", 90.0, 180.000001),
        ("T", "2026-03-01T10:00:00Z", 90.0, -180.0),
        ("T", "2026-03-01T10:00:00Z", -90.0, 0.0),
        ("", "2026-03-01T10:00:00Z", 0.0, 0.0),
    ]
    df = spark.createDataFrame(rows, "truck_id string, t string, lat double, lon double")
    got = [r[0] for r in df.select(
        reject_reason(F.col("truck_id"), parse_event_time(F.col("t")), F.col("lat"), F.col("lon"))
    ).collect()]
    assert got == ["missing_truck_id", "bad_event_ts", "bad_latitude", "bad_longitude", None, None, None]


def test_haversine_known_distances(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (90.0, 0.0, -90.0, 0.0), (41.0, -87.0, 41.0, -87.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    r = 6371.0088
    assert abs(got[0] - r * math.pi / 180) < 1e-9
    assert abs(got[1] - r * math.pi) < 1e-9
    assert got[2] == 0.0
