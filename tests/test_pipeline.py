"""Named tables and the run log, over landing files made up for the test."""

import pytest
from pyspark.sql import functions as F

from fleetlake.streaming.bronze import run_bronze
from fleetlake.streaming.catalog import create_tables, migrate_gold, open_table, refresh_tables
from fleetlake.streaming.dimension import load_roster
from fleetlake.streaming.layout import Environment
from fleetlake.streaming.pipeline import read_run_log, run_pipeline

from .test_bronze import land

ROSTER = "truck_id string, make string, model string, capacity_lbs int, home_depot string, region string, driver string"


def ping(truck, minute, latitude=1.0):
    return {"truck_id": truck, "latitude": latitude, "longitude": 2.0, "event_ts": f"2026-03-02T10:{minute:02}:00Z"}


def set_up(spark, env):
    create_tables(spark, env)
    migrate_gold(spark, env)
    load_roster(spark, env, spark.createDataFrame([("A", "m", "o", 1, "d", "r", "Ann"), ("Z", *[None] * 6)], ROSTER))
    refresh_tables(spark, env)


def contents(spark, env):
    tables = ["bronze_pings", "silver_pings", "truck_details", "gold_truck_positions"]
    return {t: sorted(map(str, open_table(spark, env, t).collect())) for t in tables}


def test_environments_stay_apart_and_reruns_change_nothing(spark, scratch_dir):
    envs = [Environment(f"{scratch_dir}/{name}", f"pipeline_test_{name}") for name in ("dev", "prod")]
    for i, env in enumerate(envs):
        set_up(spark, env)
        assert open_table(spark, env, "gold_truck_positions").columns[-1] == "position_updated_at"
        land(env, "a.json", [ping("A", m) for m in range(i + 1)])
        assert set(run_pipeline(spark, env).values()) == {"succeeded"}
    before = [contents(spark, env) for env in envs]
    assert [len(b["silver_pings"]) for b in before] == [1, 2]
    assert all("Ann" in b["gold_truck_positions"][0] and len(b["truck_details"]) == 2 for b in before)
    for env in envs:
        set_up(spark, env)
        run_pipeline(spark, env)
    assert [contents(spark, env) for env in envs] == before
    with pytest.raises(ValueError, match="another environment"):
        create_tables(spark, Environment(f"{scratch_dir}/other", envs[0].database))


def test_run_log_adds_up_over_failures(spark, scratch_dir):
    env = Environment(scratch_dir)
    roster = spark.createDataFrame([("A", *[None] * 6)], ROSTER)

    def fail(*_):
        raise RuntimeError("made up for the test")

    land(env, "a.json", [ping("A", 1), ping("A", 1), ping("B", 1), " "])
    run_pipeline(spark, env, lambda: roster)
    land(env, "b.json", [ping("A", 2), ping("A", 3, 91.0), "no json"])
    assert run_pipeline(spark, env, lambda: roster, {"silver": fail}) == {"bronze": "succeeded", "silver": "failed", "gold": "skipped"}
    land(env, "c.json", [ping("A", 4), ping("C", 1)])
    # Bronze writes its batch, then fails: the next success counts it.
    run_pipeline(spark, env, lambda: roster, {"bronze": lambda: run_bronze(spark, env, on_written=fail)})
    run_pipeline(spark, env, lambda: roster)
    run_pipeline(spark, env, lambda: roster)
    log = read_run_log(spark, env)
    rows = {(r["run"], r["stage"]): (r["status"], r["rows_read"], r["rows_written"], r["rows_rejected"]) for r in log.collect()}
    none = (0, 0, 0)
    assert rows == {
        (1, "bronze"): ("succeeded", 3, 3, 0), (1, "silver"): ("succeeded", 3, 2, 0), (1, "gold"): ("succeeded", 2, 2, 0),
        (2, "bronze"): ("succeeded", 3, 3, 0), (2, "silver"): ("failed", *none), (2, "gold"): ("skipped", *none),
        (3, "bronze"): ("failed", *none), (3, "silver"): ("skipped", *none), (3, "gold"): ("skipped", *none),
        (4, "bronze"): ("succeeded", 2, 2, 0), (4, "silver"): ("succeeded", 5, 3, 2), (4, "gold"): ("succeeded", 3, 2, 0),
        (5, "bronze"): ("succeeded", *none), (5, "silver"): ("succeeded", *none), (5, "gold"): ("succeeded", *none),
    }
    assert log.where(F.col("error").contains("made up")).count() == 2
    assert log.where("(started_at is null) != (status = 'skipped') or ended_at < started_at").count() == 0
