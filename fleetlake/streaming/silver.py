"""Silver: stream Bronze into the valid, unique ping history.

Each micro-batch is validated (before any deduplication), reduced to the first
arrival per (truck_id, instant), and only keys absent from Silver are appended:
Silver is insert-only and is itself the deduplication state, so no streaming
state store grows and late pings of any age are kept.

Silver is partitioned by the UTC date of the event, and the existence check
reads only the dates present in the batch.  A batch replayed after a crash finds
its own rows already present and appends nothing more, so replays are harmless.
Rejected rows go to a quarantine table and per-batch counts to a small table,
both written per batch attempt; readers take each batch's newest attempt, so a
replay supersedes rather than duplicates them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.time import utc_date
from fleetlake.operators.merge import new_rows
from fleetlake.operators.refine import PING_KEY, SILVER_COLUMNS, first_arrival, refine, with_reject_reason
from fleetlake.streaming.bronze import BRONZE_COLUMNS, BRONZE_SCHEMA
from fleetlake.streaming.layout import Environment
from fleetlake.streaming.tables import last_batch, numbered_on, one_row, read_batches, rename, run_stream, schema_of, stream_table, write_batch

PARTITION = "event_date"
INSERTED_BY = "inserted_by_batch"
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("truck_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("ingestion_ts", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField(INSERTED_BY, T.LongType()),
        T.StructField(PARTITION, T.DateType()),
    ]
)
#: What readers of Silver see.
SILVER_ROWS = T.StructType([f for f in SILVER_SCHEMA if f.name in SILVER_COLUMNS])
SILVER_COUNTS = "batch_id long, raw_rows long, valid_rows long, deduped_rows long, inserted_rows long"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """The Silver table without its partition column."""
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_COLUMNS)


def read_quarantine(spark: SparkSession, env: Environment) -> DataFrame:
    """Every raw ping that Silver rejected, unchanged, with the first rule it fails."""
    schema = T.StructType([*BRONZE_SCHEMA, T.StructField("reason", T.StringType())])
    return read_batches(spark, env.quarantine, schema).drop("batch_id")


class SilverBatchWriter:
    """The per-micro-batch merge into Silver (used with ``foreachBatch``)."""

    def __init__(self, env: Environment, on_written: Callable[[int], None] | None = None):
        self.env = env
        self.on_written = on_written

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Parse and validate once; every write and count below reuses it.
        checked = with_reject_reason(batch).persist()
        try:
            if checked.isEmpty():
                return
            write_batch(
                checked.filter(F.col("reason").isNotNull()).select(*BRONZE_COLUMNS, "reason"),
                self.env.quarantine,
                batch_id,
            )
            valid = (
                checked.filter(F.col("reason").isNull())
                .withColumnRenamed("event_ts", "event_ts_text")
                .withColumnRenamed("parsed_ts", "event_ts")
            )
            deduped = first_arrival(valid).select(*SILVER_COLUMNS).withColumn(PARTITION, utc_date(F.col("event_ts")))
            deduped.persist()
            try:
                # One small job gives the batch's event dates and its deduplicated count.
                per_date = {r[0]: r[1] for r in deduped.groupBy(PARTITION).count().collect()}
                deduped_rows = sum(per_date.values())
                inserted = self._insert_new(spark, deduped, batch_id, list(per_date))
                totals = checked.agg(
                    F.count(F.lit(1)).alias("raw_rows"),
                    F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_rows"),
                ).first()
                counts = one_row(
                    spark, (batch_id, totals.raw_rows, totals.valid_rows, deduped_rows, inserted), schema_of(SILVER_COUNTS)
                )
                write_batch(counts, self.env.silver_batches, batch_id)
            finally:
                deduped.unpersist()
            if self.on_written is not None:
                self.on_written(batch_id)
        finally:
            checked.unpersist()

    def _insert_new(self, spark: SparkSession, deduped: DataFrame, batch_id: int, dates: list) -> int:
        """Append the batch's keys that Silver lacked before the batch; returns how many.

        Rows carry the batch that inserted them.  A replay counts its keys
        against earlier batches only, and appends just those its failed attempt
        did not write.
        """
        path = self.env.silver
        rows = deduped.withColumn(INSERTED_BY, F.lit(batch_id).cast("long"))
        if not _exists(spark, path):
            rows.hint("rebalance", PARTITION).write.mode("append").partitionBy(PARTITION).parquet(path)
            return deduped.count()
        # Only the event dates present in the batch can hold its keys.
        existing = spark.read.schema(SILVER_SCHEMA).parquet(path).filter(F.col(PARTITION).isin(dates))
        earlier = existing.filter(F.col(INSERTED_BY) < F.lit(batch_id))
        fresh = new_rows(earlier, rows, PING_KEY).persist()
        try:
            n = fresh.count()
            own = existing.filter(F.col(INSERTED_BY) == F.lit(batch_id))
            missing = new_rows(own, fresh, PING_KEY)
            # Rebalance lets AQE pack small date partitions into few files and
            # split a large one (the current day) across tasks.
            missing.hint("rebalance", PARTITION).write.mode("append").partitionBy(PARTITION).parquet(path)
            return n
        finally:
            fresh.unpersist()


def run_silver(spark: SparkSession, env: Environment, bronze_path: str | None = None,
               on_written: Callable[[int], None] | None = None, max_files_per_trigger: int | None = None) -> None:
    """Process every Bronze row not processed before, then stop.

    ``bronze_path`` defaults to the environment's Bronze table.  ``on_written``
    is called after a batch's writes and before its progress is committed.
    """
    stream = stream_table(spark, env, "bronze_pings", bronze_path or env.bronze, BRONZE_SCHEMA, max_files_per_trigger)
    stream = stream.select(*BRONZE_COLUMNS)
    write = numbered_on(spark, env.checkpoint("silver"), env.quarantine, SilverBatchWriter(env, on_written))
    run_stream(spark, stream.writeStream.foreachBatch(write).option("checkpointLocation", env.checkpoint("silver")))


def rebuild_silver(spark: SparkSession, env: Environment) -> None:
    """Recompute Silver from all of Bronze and put it in the old table's place.

    The new table is written aside and takes the old one's name by a rename; the old
    one and the stream's checkpoint keep their data under names with ``replaced``.
    The next run reads Bronze again and finds every ping held.
    """
    bronze = spark.read.schema(BRONZE_SCHEMA).option("recursiveFileLookup", "true").parquet(env.bronze)
    rows = refine(bronze).withColumn(INSERTED_BY, F.lit(last_batch(spark, env.quarantine)).cast("long"))
    rows = rows.withColumn(PARTITION, utc_date(F.col("event_ts")))
    name = uuid.uuid4().hex
    rows.hint("rebalance", PARTITION).write.partitionBy(PARTITION).parquet(f"{env.silver}-{name}")
    for path in (env.checkpoint("silver"), env.silver):
        if _exists(spark, path):
            rename(spark, path, f"{path}-replaced-{name}")
    rename(spark, f"{env.silver}-{name}", env.silver)
