"""Streaming ping counts in 10-minute event-time windows.

Two policies:

* ``run_window_counts`` reads Silver as a stream (each ping once) and keeps a
  count per truck and window in Spark's checkpointed state store with no
  watermark, so late pings of any age correct their window.  Every batch writes
  the windows it updated; the table answers with each window's latest count.
* ``run_watermarked_counts`` reads Bronze, validates, drops copies within the
  watermark and counts with a one-hour event-time watermark: a window is emitted
  once, when the watermark passes its end, and pings later than that are
  dropped.  State stays bounded.  Pings dated more than an hour after their own
  arrival are kept and counted apart, since a single far-future ping would
  otherwise move the watermark years ahead and drop every real ping after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.operators.refine import valid_pings
from fleetlake.streaming.bronze import BRONZE_COLUMNS, BRONZE_SCHEMA
from fleetlake.streaming.layout import Environment
from fleetlake.streaming.silver import SILVER_SCHEMA
from fleetlake.streaming.tables import latest_rows, numbered_on, read_batches, run_stream, write_batch

WINDOW = "10 minutes"
COUNT_SCHEMA = T.StructType(
    [
        T.StructField("truck_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("pings", T.LongType()),
    ]
)
AHEAD_SCHEMA = T.StructType([SILVER_SCHEMA["truck_id"], SILVER_SCHEMA["event_ts"]])


def _counts(stream: DataFrame) -> DataFrame:
    g = stream.groupBy("truck_id", F.window("event_ts", WINDOW).alias("w")).agg(F.count(F.lit(1)).alias("pings"))
    return g.select("truck_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pings")


def run_window_counts(spark: SparkSession, env: Environment, table: str) -> None:
    """Update the per-truck 10-minute counts from Silver rows not counted before."""
    silver = spark.readStream.schema(SILVER_SCHEMA).parquet(env.silver)
    write = numbered_on(spark, env.checkpoint("window_counts"), table, lambda df, batch_id: write_batch(df, table, batch_id))
    q = (
        _counts(silver)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", env.checkpoint("window_counts"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_window_counts(spark: SparkSession, table: str) -> DataFrame:
    return latest_rows(read_batches(spark, table, COUNT_SCHEMA), ["truck_id", "window_start"])


def run_watermarked_counts(spark: SparkSession, env: Environment, table: str, lateness: str = "1 hour",
                           max_ahead_seconds: int = 3600, bronze_path: str | None = None,
                           max_files_per_trigger: int = 1) -> None:
    """Append each closed 10-minute window's count, dropping pings later than ``lateness``.

    Pings dated more than ``max_ahead_seconds`` after their arrival go to a table beside it.
    """
    raw = (
        spark.readStream.schema(BRONZE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(bronze_path or env.bronze)
        .select(*BRONZE_COLUMNS)
    )
    ahead = F.unix_micros("event_ts") > F.unix_micros("ingestion_ts") + F.lit(max_ahead_seconds * 1_000_000)
    valid = valid_pings(raw)
    _run(spark, valid.filter(ahead).select(*AHEAD_SCHEMA.names), env.checkpoint("pings_ahead"), f"{table}_ahead")
    deduped = valid.filter(~ahead).withWatermark("event_ts", lateness).dropDuplicatesWithinWatermark(["truck_id", "event_ts"])
    _run(spark, _counts(deduped), env.checkpoint("watermarked_counts"), table)


def _run(spark: SparkSession, stream: DataFrame, checkpoint: str, table: str) -> None:
    """Append what the stream gives since its last run, a folder for each batch."""
    write = numbered_on(spark, checkpoint, table, lambda df, batch_id: write_batch(df, table, batch_id))
    run_stream(spark, stream.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint))


def read_watermarked_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts of closed windows, and of pings ``dated_ahead`` of their arrival, each ping once."""
    closed = latest_rows(read_batches(spark, table, COUNT_SCHEMA), ["truck_id", "window_start"])
    ahead = _counts(read_batches(spark, f"{table}_ahead", AHEAD_SCHEMA).select(*AHEAD_SCHEMA.names).distinct())
    return closed.withColumn("dated_ahead", F.lit(False)).unionByName(ahead.withColumn("dated_ahead", F.lit(True)))
