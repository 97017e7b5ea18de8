"""Bronze, Silver and Gold in order with one call, and a log of how each stage went."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.streaming.bronze import run_bronze
from fleetlake.streaming.catalog import refresh_tables
from fleetlake.streaming.dimension import read_dimension
from fleetlake.streaming.gold import GOLD_COUNTS, run_gold
from fleetlake.streaming.layout import Environment
from fleetlake.streaming.silver import SILVER_COUNTS, run_silver
from fleetlake.streaming.tables import BATCH, exists, last_batch, one_row, read_batches, schema_of

SUCCEEDED, FAILED, SKIPPED = "succeeded", "failed", "skipped"
RUN_LOG = schema_of(
    "run int, stage string, status string, rows_read long, rows_written long, rows_rejected long, "
    "started_at timestamp, ended_at timestamp, last_batch long, error string"
)


def read_run_log(spark: SparkSession, env: Environment) -> DataFrame:
    """One row per run and stage: outcome, rows read, written and rejected, start and end, error."""
    return spark.read.schema(RUN_LOG).parquet(env.run_log) if exists(spark, env.run_log) else spark.createDataFrame([], RUN_LOG)


# Rows read, written and rejected in the batches after a given one.

def _bronze_rows(spark: SparkSession, env: Environment, after: int) -> tuple[int, int, int]:
    new = [f"{env.bronze}/{BATCH}={b}" for b in range(after + 1, last_batch(spark, env.bronze) + 1)]
    rows = spark.read.parquet(*[p for p in new if exists(spark, p)]).count() if new else 0
    return rows, rows, 0


def _silver_rows(spark: SparkSession, env: Environment, after: int) -> tuple[int, int, int]:
    counts = read_batches(spark, env.silver_batches, _counts(SILVER_COUNTS)).where(F.col(BATCH) > after)
    return counts.agg(
        F.sum("raw_rows"), F.sum("inserted_rows"), F.sum(F.col("raw_rows") - F.col("valid_rows"))
    ).na.fill(0).first()


def _gold_rows(spark: SparkSession, env: Environment, after: int) -> tuple[int, int, int]:
    counts = read_batches(spark, env.gold_batches, _counts(GOLD_COUNTS)).where(F.col(BATCH) > after)
    changes = read_batches(spark, env.gold_changes, schema_of("truck_id string")).where(F.col(BATCH) > after)
    return counts.agg(F.sum("silver_rows")).first()[0] or 0, changes.select("truck_id").distinct().count(), 0


def _counts(columns: str) -> T.StructType:
    return T.StructType([f for f in schema_of(columns) if f.name != BATCH])


def run_pipeline(spark: SparkSession, env: Environment, dimension: Callable[[], DataFrame] | None = None,
                 stages: Mapping[str, Callable[[], object]] | None = None) -> dict[str, str]:
    """Run all three stages on what is new and return how each went.

    A stage that fails is logged as failed with its error, and those after it are
    skipped; the next run resumes what both left.  The counts of a success cover
    everything since the stage's last success, so over all runs they add up to
    its table.  ``dimension`` gives the trucks, by default the environment's own
    table.  ``stages`` replaces the work of the stages that it names, for instance
    to give them other options.
    """
    work = {
        "bronze": lambda: run_bronze(spark, env),
        "silver": lambda: run_silver(spark, env),
        "gold": lambda: run_gold(spark, env, dimension or (lambda: read_dimension(spark, env))),
        **(stages or {}),
    }
    count = {"bronze": (_bronze_rows, env.bronze), "silver": (_silver_rows, env.silver_batches), "gold": (_gold_rows, env.gold_batches)}
    log = read_run_log(spark, env)
    run = (log.agg(F.max("run")).first()[0] or 0) + 1
    done = {r[0]: r[1] for r in log.where(F.col("status") == SUCCEEDED).groupBy("stage").agg(F.max("last_batch")).collect()}
    outcome: dict[str, str] = {}
    for stage in ("bronze", "silver", "gold"):
        rows, started, ended, error, last = (0, 0, 0), None, None, None, None
        if all(s == SUCCEEDED for s in outcome.values()):
            started = dt.datetime.now(dt.timezone.utc)
            try:
                work[stage]()
                if env.database:
                    refresh_tables(spark, env)
                rows_of, table = count[stage]
                rows, last = tuple(rows_of(spark, env, done.get(stage, -1))), last_batch(spark, table)
                outcome[stage] = SUCCEEDED
            except Exception as e:  # whatever went wrong belongs in the log
                outcome[stage], error, rows = FAILED, f"{type(e).__name__}: {e}"[:2000], (0, 0, 0)
            ended = dt.datetime.now(dt.timezone.utc)
        else:
            outcome[stage] = SKIPPED
        row = (run, stage, outcome[stage], *rows, started, ended, last, error)
        one_row(spark, row, RUN_LOG).write.mode("append").parquet(env.run_log)
    return outcome
