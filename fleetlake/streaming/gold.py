"""Gold: keep one current, enriched position per truck as Silver grows.

Each micro-batch of new Silver rows is reduced to its newest ping per truck,
enriched from the truck dimension read at the start of the run, and merged
newer-wins into Gold: a truck's row changes only when the batch holds a strictly
newer ping, so late or replayed pings never move it backwards.  Gold has one row
per truck, so each change is written as a new snapshot of the whole table; the
change feed and per-batch counts are written per batch id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.operators.keyed import enrich, latest_per_key
from fleetlake.operators.merge import newer_wins
from fleetlake.sources import snapshots
from fleetlake.sources.tables import TRUCK_ATTRIBUTES
from fleetlake.streaming.layout import Environment
from fleetlake.streaming.silver import SILVER_ROWS
from fleetlake.streaming.tables import numbered_on, one_row, run_stream, schema_of, stream_table, write_batch

GOLD_BASE_SCHEMA = T.StructType(
    [
        T.StructField("truck_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("capacity_lbs", T.IntegerType()),
        T.StructField("home_depot", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("driver", T.StringType()),
    ]
)
POSITION_UPDATED_AT = T.StructField("position_updated_at", T.TimestampType())
GOLD_COLUMNS = (*GOLD_BASE_SCHEMA.names, POSITION_UPDATED_AT.name)
GOLD_COUNTS = "batch_id long, silver_rows long, trucks_processed long, trucks_changed long"
Clock = Callable[[], dt.datetime]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def create_gold(spark: SparkSession, env: Environment) -> None:
    """Create an empty Gold table in its original layout if none exists."""
    if not snapshots.versions(spark, env.gold):
        snapshots.write_new_version(spark.createDataFrame([], GOLD_BASE_SCHEMA), env.gold)


def add_position_updated_at(spark: SparkSession, env: Environment) -> bool:
    """Migration: add ``position_updated_at`` to Gold when it is missing.

    Existing rows read NULL in it.  Returns whether the column was added; a
    rerun finds it present and does nothing.
    """
    current = snapshots.read_latest(spark, env.gold)
    if current is None or POSITION_UPDATED_AT.name in current.columns:
        return False
    snapshots.write_new_version(
        current.withColumn(POSITION_UPDATED_AT.name, F.lit(None).cast("timestamp")), env.gold
    )
    return True


def read_gold(spark: SparkSession, env: Environment, before_batch: int | None = None) -> DataFrame:
    g = snapshots.read_latest(spark, env.gold, before_batch)
    if g is None:
        return spark.createDataFrame([], T.StructType(GOLD_BASE_SCHEMA.fields + [POSITION_UPDATED_AT]))
    return g


def changes_since(held: DataFrame, batch: DataFrame) -> DataFrame:
    """Change feed of merging ``batch`` (Silver rows) into positions ``held``,
    one micro-batch per ``ingestion_ts`` in arrival order.

    Per (truck, ingestion_ts) only the newest ping matters; a running maximum
    over those, seeded with the held position, tells which ones move Gold.
    """
    per_batch = latest_per_key(
        batch.select("truck_id", "latitude", "longitude", "event_ts", "ingestion_ts"),
        ["truck_id", "ingestion_ts"],
        "event_ts",
    ).withColumn("_held", F.lit(False))
    seed = held.select(
        "truck_id", "latitude", "longitude", "event_ts", F.lit(None).cast("timestamp").alias("ingestion_ts"),
        F.lit(True).alias("_held"),
    )
    w = Window.partitionBy("truck_id").orderBy(F.col("ingestion_ts").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    both = seed.unionByName(per_batch).withColumn("prev_event_ts", F.max("event_ts").over(w))
    moved = both.filter(~F.col("_held") & (F.col("prev_event_ts").isNull() | (F.col("event_ts") > F.col("prev_event_ts"))))
    return moved.select(
        "ingestion_ts",
        "truck_id",
        F.when(F.col("prev_event_ts").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        "event_ts",
        "latitude",
        "longitude",
        "prev_event_ts",
    )


class GoldBatchWriter:
    """The per-micro-batch newer-wins merge into Gold (used with ``foreachBatch``)."""

    def __init__(self, env: Environment, dimension: DataFrame, clock: Clock = utc_now,
                 on_written: Callable[[int], None] | None = None):
        self.env = env
        self.dimension = dimension
        self.clock = clock
        self.on_written = on_written

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            silver_rows = batch.count()
            if not silver_rows:
                return
            stamp = self.clock()
            # Merge against Gold as it stood before this batch, so a replay after a
            # crash recomputes the same changes instead of finding them applied.
            gold = read_gold(spark, self.env, before_batch=batch_id).persist()
            latest = latest_per_key(batch.select("truck_id", "latitude", "longitude", "event_ts"), ["truck_id"], "event_ts").persist()
            source = enrich(latest, self.dimension, "truck_id", TRUCK_ATTRIBUTES).withColumn(
                POSITION_UPDATED_AT.name, F.lit(stamp).cast("timestamp")
            ).select(*gold.columns)
            merged = newer_wins(gold, source, ["truck_id"], "event_ts").persist()
            try:
                changed = merged.filter(F.col("_from_source") == 1).count()
                feed = changes_since(gold, batch)
                write_batch(feed, self.env.gold_changes, batch_id)
                counts = one_row(spark, (batch_id, silver_rows, latest.count(), changed), schema_of(GOLD_COUNTS))
                write_batch(counts, self.env.gold_batches, batch_id)
                if changed:
                    snapshots.write_new_version(merged.drop("_from_source"), self.env.gold, batch_id)
            finally:
                merged.unpersist()
                latest.unpersist()
                gold.unpersist()
            if self.on_written is not None:
                self.on_written(batch_id)
        finally:
            batch.unpersist()


def run_gold(spark: SparkSession, env: Environment, dimension: DataFrame | Callable[[], DataFrame],
             clock: Clock = utc_now, on_written: Callable[[int], None] | None = None,
             silver_path: str | None = None, migrate: bool = True) -> None:
    """Merge every Silver row not processed before into Gold, then stop.

    The migration runs first, unless ``migrate`` is off: Gold then keeps its columns.  ``dimension`` (or a function returning it) is
    read once at the start of the run, so dimension changes reach Gold only with
    a truck's next newer ping.
    """
    create_gold(spark, env)
    if migrate:
        add_position_updated_at(spark, env)
    dim = dimension() if callable(dimension) else dimension
    dim = dim.select("truck_id", *TRUCK_ATTRIBUTES).persist()
    try:
        stream = stream_table(spark, env, "silver_pings", silver_path or env.silver, SILVER_ROWS)
        write = numbered_on(spark, env.checkpoint("gold"), env.gold_changes, GoldBatchWriter(env, dim, clock, on_written))
        run_stream(spark, stream.writeStream.foreachBatch(write).option("checkpointLocation", env.checkpoint("gold")))
    finally:
        dim.unpersist()


def replace_gold(spark: SparkSession, env: Environment, gold: DataFrame) -> int:
    """Atomically replace Gold with ``gold`` (a new snapshot version); readers see
    either the old or the new table, never a mix."""
    create_gold(spark, env)
    return snapshots.write_new_version(gold.select(*GOLD_COLUMNS), env.gold)


def rebuild_gold(spark: SparkSession, env: Environment, silver_rows: DataFrame, dimension: DataFrame,
                 clock: Clock = utc_now) -> int:
    """Recompute Gold from all of Silver with ``dimension`` and swap it in."""
    latest = latest_per_key(silver_rows.select("truck_id", "latitude", "longitude", "event_ts"), ["truck_id"], "event_ts")
    rebuilt = enrich(latest, dimension, "truck_id", TRUCK_ATTRIBUTES).withColumn(
        POSITION_UPDATED_AT.name, F.lit(clock()).cast("timestamp")
    )
    return replace_gold(spark, env, rebuilt)


def backfill_gold(spark: SparkSession, env: Environment, dimension: DataFrame, clock: Clock = utc_now) -> int:
    """Refresh Gold's attributes from ``dimension`` without moving positions;
    ``position_updated_at`` changes only on rows whose attributes changed."""
    from fleetlake.plans.roster import backfill_attributes

    refreshed = backfill_attributes(read_gold(spark, env), dimension, F.lit(clock()).cast("timestamp"))
    return replace_gold(spark, env, refreshed)
