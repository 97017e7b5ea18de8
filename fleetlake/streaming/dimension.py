"""Load roster files into the truck dimension table, one load at a time.

Each load overwrites the six attributes of trucks it names (NULLs included) and
inserts new trucks; nothing is deleted.  Keys repeated with different rows in a
load are rejected from it, and those rows are written to a rejects table.  Loads already
applied are skipped, and reapplying one would give the same table anyway.  The
type-2 version history is kept beside it, appending only the versions each load
starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.operators.dimension import accepted_load_rows, apply_load, rejected_load_rows, upsert
from fleetlake.sources import snapshots
from fleetlake.sources.tables import ROSTER_COLUMNS, TRUCK_ATTRIBUTES, TRUCK_COLUMNS
from fleetlake.streaming.layout import Environment
from fleetlake.streaming.tables import committed_attempts, exists, one_row, read_batches, schema_of, write_batch

APPLIED = "_applied_loads"
REJECTS_SCHEMA = schema_of(
    "load_id long, loaded_at timestamp, truck_id string, make string, model string, capacity_lbs int, "
    "home_depot string, region string, driver string, copies long"
)


def init_dimension(spark: SparkSession, env: Environment, initial: DataFrame) -> None:
    """Create the dimension from an initial full roster if it has no version yet."""
    if not snapshots.versions(spark, env.dimension):
        snapshots.write_new_version(initial.select(*TRUCK_COLUMNS), env.dimension)


def load_roster(spark: SparkSession, env: Environment, roster: DataFrame) -> bool:
    """Upsert a full roster with one row per truck; returns whether it changed anything."""
    current = read_dimension(spark, env)
    merged = upsert(current, roster.select(*TRUCK_COLUMNS))
    if merged.exceptAll(current).isEmpty():
        return False
    snapshots.write_new_version(merged, env.dimension)
    return True


def read_dimension(spark: SparkSession, env: Environment) -> DataFrame:
    return snapshots.read_latest(spark, env.dimension).select(*TRUCK_COLUMNS)


def applied_loads(spark: SparkSession, env: Environment) -> set[int]:
    path = f"{env.dimension_rejects}/{APPLIED}"
    if not exists(spark, path):
        return set()
    return {r[0] for r in spark.read.parquet(path).select("load_id").distinct().collect()}


def apply_roster_loads(spark: SparkSession, env: Environment, loads: DataFrame) -> list[int]:
    """Apply, in load_id order, every load in ``loads`` not applied before.

    Returns the load ids applied.  Only the list of load ids (one per daily
    load) comes to the driver.
    """
    done = applied_loads(spark, env)
    todo = sorted({r[0] for r in loads.select("load_id").distinct().collect()} - done)
    for load_id in todo:
        load = loads.filter(F.col("load_id") == F.lit(load_id))
        write_batch(rejected_load_rows(load.select(*ROSTER_COLUMNS)), env.dimension_rejects, load_id)
        snapshots.write_new_version(apply_load(read_dimension(spark, env), load), env.dimension)
        one_row(spark, (load_id,), schema_of("load_id long")).write.mode("append").parquet(
            f"{env.dimension_rejects}/{APPLIED}"
        )
    return todo


def read_rejects(spark: SparkSession, env: Environment) -> DataFrame:
    """Every row that a roster load was refused, with how often it stood in the load (``copies``)."""
    return read_batches(spark, env.dimension_rejects, REJECTS_SCHEMA).drop("batch_id")


# --- version history ----------------------------------------------------------

_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("truck_id", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("capacity_lbs", T.IntegerType()),
        T.StructField("home_depot", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("driver", T.StringType()),
    ]
)


def _history_path(env: Environment) -> str:
    return env.dimension + "_history"


def read_history(spark: SparkSession, env: Environment) -> DataFrame:
    """The type-2 history: versions with valid_to (next version's start) and is_current."""
    rows = read_batches(spark, _history_path(env), _HISTORY_SCHEMA).drop("batch_id")
    w = Window.partitionBy("truck_id").orderBy(F.col("valid_from").asc_nulls_first())
    return rows.select(
        "truck_id", "valid_from", F.lead("valid_from").over(w).alias("valid_to"),
        "make", "model", "capacity_lbs", "home_depot", "region", "driver",
    ).withColumn("is_current", F.col("valid_to").isNull())


def append_history(spark: SparkSession, env: Environment, initial: DataFrame, loads: DataFrame) -> list[int]:
    """Append, per roster load not recorded yet (in load order), only the versions
    it starts: accepted rows whose attributes differ from the truck's current
    version, or trucks without one.  The initial roster is version zero."""
    path = _history_path(env)
    recorded = set(committed_attempts(spark, path))
    if 0 not in recorded:
        write_batch(initial.select("truck_id", F.lit(None).cast("timestamp").alias("valid_from"), *TRUCK_ATTRIBUTES),
                    path, 0)
    todo = sorted({r[0] for r in loads.select("load_id").distinct().collect()} - recorded)
    if not todo:
        return todo
    started = started_versions(read_history(spark, env).filter("is_current"), loads.filter(F.col("load_id").isin(todo))).persist()
    try:
        for load_id in todo:
            write_batch(started.filter(F.col("load_id") == F.lit(load_id)).drop("load_id"), path, int(load_id))
    finally:
        started.unpersist()
    return todo


def started_versions(current: DataFrame, loads: DataFrame) -> DataFrame:
    """The versions that ``loads`` start one after the other, with their ``load_id``.

    Each truck's accepted rows are compared with the one before, the first with its
    ``current`` version.  One window does that for all loads, so the number of loads
    adds no joins; it holds a truck's rows, one per load at most.
    """
    attributes = F.struct(*TRUCK_ATTRIBUTES).alias("attributes")
    held = current.select(F.lit(None).cast("long").alias("load_id"), "truck_id", "valid_from", attributes)
    sent = accepted_load_rows(loads).select(F.col("load_id").cast("long"), "truck_id", F.col("loaded_at").alias("valid_from"), attributes)
    before = F.lag("attributes").over(Window.partitionBy("truck_id").orderBy(F.col("load_id").asc_nulls_first()))
    both = held.unionByName(sent).withColumn("before", before)
    starts = both.filter(F.col("load_id").isNotNull() & ~F.col("attributes").eqNullSafe(F.col("before")))
    return starts.select("load_id", "truck_id", "valid_from", "attributes.*")
