import numpy as np
from pyspark.sql import functions as F

from fleetlake.operators.spatial import haversine_np, near_pairs, with_near_cells
from fleetlake.plans import spatial
from fleetlake.plans.common import silver
from tests.oracle import assert_matches_sql


def brute_force_stops(pdf, radius_km=0.2, min_minutes=15):
    """The stop scan over each truck's whole history, one anchor at a time."""
    out = []
    for truck, g in pdf.sort_values(["truck_id", "event_ts"]).groupby("truck_id", sort=False):
        ts = g["event_ts"].astype("datetime64[us]").astype("int64").to_numpy()
        lat, lon = g["latitude"].to_numpy(float), g["longitude"].to_numpy(float)
        i, n = 0, len(g)
        while i < n - 1:
            j = i + 1
            while j < n and haversine_np(lat[i], lon[i], lat[j], lon[j]) <= radius_km:
                j += 1
            end = j - 1
            if ts[end] - ts[i] >= min_minutes * 60_000_000:
                out.append((truck, ts[i], ts[end], end - i + 1, lat[i:end + 1].mean(), lon[i:end + 1].mean()))
                i = end + 1
            else:
                i += 1
    return sorted(out)


def test_dwell_stops_match_brute_force(spark, sf001):
    got = spatial.dwell_stops(spark, sf001).toPandas()
    got_rows = sorted(
        (r.truck_id, np.datetime64(r.stop_start, "us").astype("int64"), np.datetime64(r.stop_end, "us").astype("int64"),
         r.pings, r.latitude, r.longitude)
        for r in got.itertuples()
    )
    want = brute_force_stops(silver(spark, sf001).toPandas())
    assert len(got_rows) == len(want)
    for g, w in zip(got_rows, want):
        assert g[:4] == w[:4]
        assert abs(g[4] - w[4]) < 1e-9 and abs(g[5] - w[5]) < 1e-9


def test_convoy_pairs_match_oracle(spark, sf001):
    assert_matches_sql(spatial.convoy_pairs(spark, sf001), sf001, spatial.CONVOY_PAIRS_SQL)


def test_convoy_groups_are_components(spark, sf001):
    pairs = [(r.truck_a, r.truck_b) for r in spatial.convoy_pairs(spark, sf001).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    want = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r.truck_id: (r.group_id, r.group_size) for r in spatial.convoy_groups(spark, sf001).collect()}
    assert got == want


def test_dwell_edge_cases_match_brute_force(spark):
    import datetime as dt

    import pandas as pd

    from fleetlake.operators.spatial import dwell_stops

    # Made-up pings for the test: a device parked at one spot, a run lasting
    # exactly 15 minutes, a stop broken by a fix about 201 m away, and a truck
    # that keeps moving.
    t0 = dt.datetime(2026, 3, 5, 8, 0)
    rows = []
    rows += [("PARKED", t0 + dt.timedelta(minutes=m), 41.0, -87.0) for m in range(0, 90)]
    rows += [("EXACT15", t0 + dt.timedelta(minutes=m), 42.0, -88.0 + 0.00001 * m) for m in range(0, 16)]
    rows += [("EXACT15", t0 + dt.timedelta(minutes=40), 42.5, -88.0)]
    off = 0.201 / 111.195
    rows += [("BROKEN", t0 + dt.timedelta(minutes=m), 43.0, -89.0) for m in range(0, 10)]
    rows += [("BROKEN", t0 + dt.timedelta(minutes=10), 43.0 + off, -89.0)]
    rows += [("BROKEN", t0 + dt.timedelta(minutes=m), 43.0, -89.0) for m in range(11, 30)]
    rows += [("MOVING", t0 + dt.timedelta(minutes=m), 44.0 + 0.01 * m, -90.0) for m in range(0, 60)]
    pdf = pd.DataFrame(rows, columns=["truck_id", "event_ts", "latitude", "longitude"])
    df = spark.createDataFrame(pdf).withColumn("event_ts", F.col("event_ts").cast("timestamp"))
    got = sorted(
        (r.truck_id, np.datetime64(r.stop_start, "us").astype("int64"), np.datetime64(r.stop_end, "us").astype("int64"),
         r.pings)
        for r in dwell_stops(df).collect()
    )
    want = [w[:4] for w in brute_force_stops(df.toPandas())]
    assert got == want
    assert {g[0] for g in got} == {"PARKED", "EXACT15", "BROKEN"}


def test_daily_dwell_summary_adds_up(spark, sf001):
    import datetime as dt

    stops = spatial.dwell_stops(spark, sf001).collect()
    want = {}
    for s in stops:
        key = (s.truck_id, s.stop_start.date())
        m = (s.stop_end - s.stop_start) / dt.timedelta(minutes=1)
        n, total, longest = want.get(key, (0, 0.0, 0.0))
        want[key] = (n + 1, total + m, max(longest, m))
    got = {(r.truck_id, r.day): (r.stops, r.dwell_minutes, r.longest_stop_minutes)
           for r in spatial.daily_dwell_summary(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k, (n, total, longest) in want.items():
        assert got[k][0] == n and abs(got[k][1] - total) < 1e-6 and abs(got[k][2] - longest) < 1e-6


def test_near_pairs_cross_cells_with_few_copies(spark):
    # Made-up points, some exactly on axes and borders of the grid, in two buckets.
    rng = np.random.default_rng(5)
    centres = [(0.0, 0.0), (41.3, -90.2), (-33.0, 179.999), (89.99, 10.0)]
    rows = [
        (i, i % 2, float(np.clip(lat + rng.normal(0, 0.01), -90, 90)) if i % 7 else lat, lon + float(rng.normal(0, 0.01)) if i % 7 else lon)
        for i, (lat, lon) in enumerate(centres * 60)
    ]
    points = spark.createDataFrame(rows, "id long, bucket long, latitude double, longitude double")
    want = {
        (b, i, j)
        for i, b, lat, lon in rows
        for j, c, lat2, lon2 in rows
        if i < j and b == c and haversine_np(lat, lon, lat2, lon2) <= 0.5
    }
    got = [(r.bucket, r.a, r.b) for r in near_pairs(points, "id", 0.5, ("bucket",)).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    # Both sides of the join together: a copy for every cell in reach, and one in the own cell.
    spread = spark.range(20_000).select((F.rand(1) * 20 + 30).alias("latitude"), (F.rand(2) * 20 - 100).alias("longitude"))
    assert with_near_cells(spread, 0.5).count() < 4 * 20_000
