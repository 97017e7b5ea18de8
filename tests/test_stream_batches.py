"""How the stages read the files of a batch."""

from fleetlake.streaming.bronze import BRONZE_SCHEMA
from fleetlake.streaming.layout import Environment
from fleetlake.streaming.silver import SilverBatchWriter, run_silver


def test_silver_lists_the_files_of_a_batch_in_few_tasks(spark, scratch_dir, monkeypatch):
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, seen = spark.conf.get(name), []
    monkeypatch.setattr(SilverBatchWriter, "__call__", lambda _, batch, __: seen.append(int(batch.sparkSession.conf.get(name))))
    env = Environment(scratch_dir)
    spark.createDataFrame([("A", 1.0, 2.0, "2026-03-02T00:00:00Z", None, "a")], BRONZE_SCHEMA).write.parquet(env.bronze)
    run_silver(spark, env)
    assert seen == [4 * spark.sparkContext.defaultParallelism]
    assert spark.conf.get(name) == before
