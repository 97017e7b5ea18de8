"""Duty periods, convoy sessions, locations and journeys against plain Python over the same rows."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from fleetlake.operators.duty import duty_periods
from fleetlake.operators.locations import with_location
from fleetlake.operators.spatial import haversine_np
from fleetlake.plans import journeys, spatial
from fleetlake.plans.common import silver


def near(a, b):
    return a == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_duty_periods(spark):
    rng = random.Random(3)
    drives = []
    for driver in ["Ann", "ann", "Bo ", None]:
        t = 0
        for _ in range(300):
            t += rng.choice([0, 60, 900, 5 * 3600, 10 * 3600, 11 * 3600 - 1])
            drives.append((driver, rng.choice("XYZ"), t, t + rng.choice([1, 600, 1800])))
    rows = spark.createDataFrame(drives, "driver string, truck_id string, s long, e long")
    found = duty_periods(rows.select("driver", "truck_id", F.timestamp_seconds("s").alias("start"), F.timestamp_seconds("e").alias("end")))
    want = {}
    for driver in {d[0] for d in drives} - {None}:
        last = opened = None
        for _, truck, s, e in sorted((d for d in drives if d[0] == driver), key=lambda d: d[2:]):
            if last is None or s - last >= 36000:
                opened, last = s, s
                want[driver, s] = [s, 0, set()]
            period = want[driver, opened]
            period[1] += max(0, e - max(s, last))
            last = max(last, e)
            period[0] = last
            period[2].add(truck)
    got = {(r["driver"], r["a"]): (r["b"], r["h"], r["trucks"]) for r in found.select(
        "driver", F.unix_seconds("duty_start").alias("a"), F.unix_seconds("duty_end").alias("b"), F.col("driving_hours").alias("h"), "trucks").collect()}
    assert got.keys() == want.keys() and len(want) > 30
    for k, (end, covered, trucks) in want.items():
        assert got[k][0] == end and near(got[k][1], covered / 3600) and got[k][2] == len(trucks)


def test_convoy_sessions_add_up(spark, sf001):
    sessions = journeys.convoy_sessions(spark, sf001).collect()
    per_pair = defaultdict(list)
    for r in sessions:
        per_pair[r["truck_a"], r["truck_b"]].append(r)
    pairs = {(r["truck_a"], r["truck_b"]): r for r in spatial.convoy_pairs(spark, sf001).collect()}
    assert per_pair.keys() == pairs.keys() and pairs
    for k, rows in per_pair.items():
        rows.sort(key=lambda r: r["session_start"])
        assert sum(r["minutes"] for r in rows) == pairs[k]["minutes"]
        assert (rows[0]["session_start"], rows[-1]["session_end"]) == (pairs[k]["first_minute"], pairs[k]["last_minute"])
        assert all((b["session_start"] - a["session_end"]).total_seconds() > 1800 for a, b in zip(rows, rows[1:]))
        assert all(r["km"] == 0 for r in rows if r["minutes"] == 1)


def groups(points, reach_km):
    """Labels of points linked by steps within reach, each pair compared."""
    label = list(range(len(points)))
    for i, (lat, lon) in enumerate(points):
        for j in range(i):
            if haversine_np(lat, lon, *points[j]) <= reach_km:
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    return label


@pytest.mark.parametrize("spread", [0.002, 0.01, 0.03])
def test_locations_match_all_pairs(spark, spread):
    rng = random.Random(int(spread * 1000))
    points = [(45 + rng.uniform(0, spread), 179.999 + rng.uniform(0, spread)) for _ in range(150)]
    points += [(lat, lon - 360 if lon > 180 else lon) for lat, lon in points[:50]] + [(90.0, 7.0), (90.0, 100.0), (-90.0, 0.0)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "i int, latitude double, longitude double")
    got = {r["i"]: tuple(r["location"]) for r in with_location(rows, 0.25).collect()}
    want = groups(points, 0.25)
    pairs = {(got[i], want[i]) for i in range(len(points))}
    assert len(pairs) == len(set(got.values())) == len(set(want))
