"""Keep the trip table current as Silver grows.

Trips are maximal runs of a truck's pings with no silence over 30 minutes.  A
new ping can only affect trips within 30 minutes of it, so each micro-batch:

1. reduces its pings to spans without a silence of over 30 minutes, and joins
   these with the stored trips that are no farther from them;
2. reads from Silver only the pings inside the joined spans, which are bounded
   by silences of over 30 minutes on both sides, and recomputes trips over them;
3. writes the recomputed trips and retires the touched ones.

A late ping extends a trip, bridges two trips into one, or starts its own; no
ping is dropped.  Rows are written per batch id and the state a batch reads
excludes its own earlier attempt, so a replayed batch rewrites the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.time import seconds_between
from fleetlake.operators.sequence import with_previous, within_spans
from fleetlake.plans.movement import TRIP_GAP_SECONDS, legs, trips, with_trip_start
from fleetlake.streaming.layout import Environment
from fleetlake.streaming.silver import SILVER_SCHEMA, read_silver
from fleetlake.streaming.tables import BATCH, numbered_on, read_batches, write_batch

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("truck_id", T.StringType()),
        T.StructField("trip_start", T.TimestampType()),
        T.StructField("trip_end", T.TimestampType()),
        T.StructField("pings", T.LongType()),
        T.StructField("km", T.DoubleType()),
        T.StructField("start_latitude", T.DoubleType()),
        T.StructField("start_longitude", T.DoubleType()),
        T.StructField("end_latitude", T.DoubleType()),
        T.StructField("end_longitude", T.DoubleType()),
    ]
)
RETIRED_SCHEMA = T.StructType(
    [
        T.StructField("truck_id", T.StringType()),
        T.StructField("trip_start", T.TimestampType()),
        T.StructField("written_by", T.LongType()),
    ]
)


def _paths(table: str) -> tuple[str, str]:
    return f"{table}/trips", f"{table}/retired"


def current_trips(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """Live trips (with the batch that wrote them as ``written_by``)."""
    trips_path, retired_path = _paths(table)
    written = read_batches(spark, trips_path, TRIP_SCHEMA, before).withColumnRenamed(BATCH, "written_by")
    retired = read_batches(spark, retired_path, RETIRED_SCHEMA, before).drop(BATCH)
    return written.join(retired, ["truck_id", "trip_start", "written_by"], "left_anti")


def joined_spans(live: DataFrame, new: DataFrame, gap_seconds: int) -> DataFrame:
    """Live trips and spans of new pings (``written_by`` is NULL), as far as new pings reach.

    ``lo`` to ``hi`` is the span that a row forms together with all those at most
    ``gap_seconds`` from it.  A truck has few rows here: between any two trips it
    is silent for longer than that.
    """
    timed = with_previous(new, "truck_id", "event_ts", [])
    timed = timed.withColumn("gap_s", seconds_between(F.col("event_ts"), F.col("prev_event_ts")))
    arrived = with_trip_start(timed, gap_seconds).groupBy("truck_id", "trip_start").agg(F.max("event_ts").alias("trip_end"))
    known = live.select("truck_id", "trip_start", "trip_end", "written_by").join(new.select("truck_id").distinct(), "truck_id", "left_semi")
    both = known.unionByName(arrived.withColumn("written_by", F.lit(None).cast("long")))
    in_order = Window.partitionBy("truck_id").orderBy("trip_start", "trip_end")
    before = F.max("trip_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.col("before").isNull() | (seconds_between(F.col("trip_start"), F.col("before")) > F.lit(float(gap_seconds)))
    marked = both.withColumn("before", before).withColumn("start", F.when(apart, F.col("trip_start")))
    joined = marked.withColumn("lo", F.max("start").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    span = Window.partitionBy("truck_id", "lo")
    reached = joined.withColumn("hi", F.max("trip_end").over(span)).withColumn("reached", F.max(F.col("written_by").isNull()).over(span))
    return reached.where("reached").select("truck_id", "trip_start", "written_by", "lo", "hi")


class TripBatchWriter:
    def __init__(self, env: Environment, table: str, gap_seconds: int = TRIP_GAP_SECONDS):
        self.env = env
        self.table = table
        self.gap_seconds = gap_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select("truck_id", "event_ts").persist()
        try:
            if new.isEmpty():
                return
            joined = joined_spans(current_trips(spark, self.table, before=batch_id), new, self.gap_seconds).persist()
            spans = joined.select("truck_id", "lo", "hi").distinct()
            pings = read_silver(spark, self.env.silver).select("truck_id", "event_ts", "latitude", "longitude")
            inside = within_spans(pings, spans, ["truck_id"], F.col("event_ts").between(F.col("lo"), F.col("hi")))
            rebuilt = trips(legs(inside), self.gap_seconds)
            write_batch(rebuilt.select(*TRIP_SCHEMA.names), _paths(self.table)[0], batch_id)
            touched = joined.where(F.col("written_by").isNotNull())
            write_batch(touched.select("truck_id", "trip_start", "written_by"), _paths(self.table)[1], batch_id)
            joined.unpersist()
        finally:
            new.unpersist()


def run_trip_table(spark: SparkSession, env: Environment, table: str) -> None:
    """Fold every Silver row not processed before into the trip table."""
    stream = spark.readStream.schema(SILVER_SCHEMA).parquet(env.silver)
    write = numbered_on(spark, env.checkpoint("trips"), _paths(table)[0], TripBatchWriter(env, table))
    q = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", env.checkpoint("trips"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_trip_table(spark: SparkSession, table: str) -> DataFrame:
    return current_trips(spark, table).select(*TRIP_SCHEMA.names)
