"""A lost checkpoint: the stages run again over the same input and change nothing."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlake.functions.time import parse_event_time
from fleetlake.operators.graph import connected_components
from fleetlake.sources.tables import raw_pings, trucks
from fleetlake.streaming.gold import read_gold, run_gold
from fleetlake.streaming.layout import Environment
from fleetlake.streaming.silver import read_silver, run_silver
from fleetlake.streaming.tables import committed_attempts

from .conftest import data_root


class NewCheckpoints(Environment):
    def checkpoint(self, stage: str) -> str:
        return super().checkpoint(stage) + "-new"


def test_stages_survive_a_new_checkpoint(spark, scratch_dir):
    tables = os.path.join(data_root(), "sf0.001")
    env, again = Environment(scratch_dir), NewCheckpoints(scratch_dir)
    waves = raw_pings(spark, tables).withColumn("wave", F.ntile(3).over(Window.orderBy("ingestion_ts")))
    waves = waves.cache()
    for i in (1, 2, 3):
        waves.where(F.col("wave") == i).drop("wave").write.mode("append").parquet(env.bronze)
        run_silver(spark, env)
        run_gold(spark, env, trucks(spark, tables))
    silver, gold = read_silver(spark, env.silver).toPandas(), read_gold(spark, env).toPandas()
    sides = {t: len(committed_attempts(spark, t)) for t in (env.quarantine, env.silver_batches, env.gold_changes)}
    run_silver(spark, again)
    run_gold(spark, again, trucks(spark, tables))
    after = read_silver(spark, env.silver)
    assert after.count() == len(silver) == after.select("truck_id", "event_ts").distinct().count()
    keys = ["truck_id"]
    assert read_gold(spark, env).toPandas().sort_values(keys).reset_index(drop=True).equals(gold.sort_values(keys).reset_index(drop=True))
    assert all(len(committed_attempts(spark, t)) > n for t, n in sides.items())


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 300).selectExpr("id AS a", "id + 1 AS b").unionByName(spark.createDataFrame([(900, 900)], "a long, b long"))
    found = {r["vertex"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 1 for i in range(1, 301)}, 900: 900}


def test_time_with_a_final_newline_is_no_time(spark):
    rows = spark.createDataFrame([("2026-03-02T10:00:00Z",), ("2026-03-02T10:00:00Z\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_event_time("t")).collect()] == [False, True]
