import datetime as dt

import pytest

from fleetlake.operators.dimension import version_history
from fleetlake.plans import roster
from fleetlake.streaming.dimension import append_history, read_history
from fleetlake.streaming.layout import Environment
from tests.oracle import assert_matches_sql

CASES = [
    (roster.truck_dimension_upsert, roster.TRUCK_DIMENSION_UPSERT_SQL, None),
    (roster.roster_duplicate_keys, roster.ROSTER_DUPLICATE_KEYS_SQL, None),
    (roster.roster_scd2_history, roster.ROSTER_SCD2_HISTORY_SQL, None),
    (roster.pings_enriched_asof_roster, roster.PINGS_ENRICHED_ASOF_ROSTER_SQL, None),
    (roster.gold_with_roster_changes, roster.GOLD_WITH_ROSTER_CHANGES_SQL, "position_updated_at"),
    (roster.gold_rebuild_from_silver, roster.GOLD_REBUILD_FROM_SILVER_SQL, "position_updated_at"),
    (roster.gold_vs_recompute_drift, roster.GOLD_VS_RECOMPUTE_DRIFT_SQL, None),
]


@pytest.mark.parametrize("query,sql,clock", CASES, ids=[q.__name__ for q, _, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql, clock):
    tables_dir = request.getfixturevalue(which)
    df = query(spark, tables_dir)
    if clock:
        assert df.filter(df[clock].isNull()).count() == 0
        df = df.drop(clock)
    assert_matches_sql(df, tables_dir, sql)


def test_backfill_equals_rebuild(spark, sf001):
    """After a backfill, Gold equals a rebuild from Silver in every fixed column."""
    cols = ["truck_id", "latitude", "longitude", "event_ts", "make", "model", "capacity_lbs", "home_depot", "region", "driver"]
    a = roster.gold_dimension_backfill(spark, sf001).select(*cols)
    b = roster.gold_rebuild_from_silver(spark, sf001).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_versions_of_many_loads_take_no_join_each(spark, scratch_dir):
    # Made-up roster: each load changes one truck, repeats another and sends two rows for a third.
    n, day = 12, dt.datetime(2026, 3, 1)
    kind = "truck_id string, make string, model string, capacity_lbs int, home_depot string, region string, driver string"
    truck = lambda name, driver: (name, "M", None, 1, "D", "R", driver)
    trucks = spark.createDataFrame([truck("A", "0"), truck("B", "b"), truck("C", "c")], kind)
    rows = [(i, day + dt.timedelta(days=i), *truck(*t)) for i in range(1, n + 1) for t in (("A", str(i // 2)), ("B", "b"), ("C", "x"), ("C", "y"), ("D", None))]
    loads = spark.createDataFrame(rows, f"load_id int, loaded_at timestamp, {kind}")
    env = Environment(scratch_dir)
    assert append_history(spark, env, trucks, loads.where("load_id <= 3")) == [1, 2, 3]
    spark.sparkContext.setJobGroup("history", "")
    try:
        assert append_history(spark, env, trucks, loads) == list(range(4, n + 1))
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("history"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 3 * (n - 3)
    key = lambda r: tuple(str(v) for v in r)
    found = sorted(map(tuple, read_history(spark, env).select("truck_id", "valid_from", "valid_to", "driver").collect()), key=key)
    want = sorted(map(tuple, version_history(trucks, loads).select("truck_id", "valid_from", "valid_to", "driver").collect()), key=key)
    assert found == want and len(found) == 3 + n // 2 + 1
