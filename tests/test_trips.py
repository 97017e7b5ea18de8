"""Which stored trips new pings reach."""

import datetime as dt

from fleetlake.streaming.trips import joined_spans


def at(minute: float) -> dt.datetime:
    return dt.datetime(2026, 3, 2) + dt.timedelta(minutes=minute)


def test_new_pings_are_joined_as_spans(spark):
    live = [("A", at(0), at(10), 0), ("A", at(60), at(70), 0), ("A", at(200), at(210), 0), ("B", at(0), at(10), 0)]
    live = spark.createDataFrame(live, "truck_id string, trip_start timestamp, trip_end timestamp, written_by long")
    # One ping is just 30 minutes behind a trip, and many follow each other closely.
    new = [("A", at(40)), ("C", at(0))] + [("A", at(300 + i / 10)) for i in range(400)]
    new = spark.createDataFrame(new, "truck_id string, event_ts timestamp")
    found = {tuple(r) for r in joined_spans(live, new, 1800).collect()}
    assert found == {
        ("A", at(0), 0, at(0), at(70)), ("A", at(40), None, at(0), at(70)), ("A", at(60), 0, at(0), at(70)),
        ("A", at(300), None, at(300), at(339.9)), ("C", at(0), None, at(0), at(0)),
    }
