"""Approximate and sampling queries checked against exact answers computed here."""

import math

from fleetlake.plans import quality, volume
from fleetlake.plans.common import with_silver
from tests.oracle import duck


def _within_rank(value, sorted_values, q, slack):
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if abs(v - value) <= 1e-6]
    return any(abs(r - target) <= slack for r in ranks)


def test_distinct_trucks_within_five_percent(spark, sf001):
    got = {(r.region, r.day): (r.pings, r.trucks_approx) for r in volume.approx_distinct_trucks_by_region_day(spark, sf001).collect()}
    sql = with_silver() + """
      SELECT t.region, CAST(timezone('UTC', s.event_ts) AS DATE) AS day, count(*), count(DISTINCT s.truck_id)
      FROM silver s LEFT JOIN trucks t USING (truck_id) GROUP BY ALL"""
    want = {(r, d): (p, t) for r, d, p, t in duck(sf001).execute(sql).fetchall()}
    assert set(got) == set(want)
    for k, (p, t) in want.items():
        assert got[k][0] == p
        assert abs(got[k][1] - t) <= 0.05 * t


def test_lag_quantiles_rank_error(spark, sf001):
    got = {r.day: r for r in quality.ingestion_lag_quantiles(spark, sf001).collect()}
    sql = with_silver() + """
      SELECT CAST(timezone('UTC', ingestion_ts) AS DATE) AS day,
             list((epoch_us(ingestion_ts) - epoch_us(parsed_ts)) / 1e6 ORDER BY (epoch_us(ingestion_ts) - epoch_us(parsed_ts)))
      FROM valid GROUP BY ALL"""
    rows = duck(sf001).execute(sql).fetchall()
    assert len(rows) == len(got)
    for day, lags in rows:
        r = got[day]
        assert r.valid_rows == len(lags)
        slack = 0.01 * len(lags)
        for q, v in ((0.5, r.p50_lag_s), (0.95, r.p95_lag_s), (0.99, r.p99_lag_s)):
            assert _within_rank(v, lags, q, slack)


def test_stratified_sample_sizes_and_repeatability(spark, sf001):
    a = quality.stratified_ping_sample(spark, sf001, seed=7)
    b = quality.stratified_ping_sample(spark, sf001, seed=7)
    assert a.exceptAll(b).count() == 0
    counts = {r.truck_id: r["count"] for r in a.groupBy("truck_id").count().collect()}
    sql = with_silver() + " SELECT truck_id, count(*) FROM silver GROUP BY truck_id"
    want = {t: min(n, 100) for t, n in duck(sf001).execute(sql).fetchall()}
    assert counts == want
    silver_keys = duck(sf001).execute(with_silver() + " SELECT truck_id, latitude, longitude FROM silver").fetchall()
    assert a.select("truck_id", "latitude", "longitude").distinct().count() <= len(silver_keys)
    assert a.select("truck_id", "event_ts").distinct().count() == a.count()
