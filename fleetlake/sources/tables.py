"""Reading the fleet tables.

Each table is a Parquet dataset named ``<name>.parquet`` inside one folder.  Only
the columns a query uses are selected so that Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_PING_COLUMNS = ("truck_id", "latitude", "longitude", "event_ts", "ingestion_ts", "source_file")
TRUCK_ATTRIBUTES = ("make", "model", "capacity_lbs", "home_depot", "region", "driver")
TRUCK_COLUMNS = ("truck_id", *TRUCK_ATTRIBUTES)
ROSTER_COLUMNS = ("load_id", "loaded_at", *TRUCK_COLUMNS)
LANDING_COLUMNS = ("file_path", "line_no", "file_modified_at", "line")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame) -> DataFrame:
    """Rebalance a scan that yields fewer splits than the cluster has cores.

    A large table stored as many files or row groups already splits into many
    tasks and is returned as is; a table held in one unsplittable row group
    would otherwise run all per-row parsing in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def raw_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings as landed (Bronze shape): text event time, arrival time, source file."""
    return spread(read_table(spark, tables_dir, "raw_pings", RAW_PING_COLUMNS))


def trucks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truck dimension as of the start of the period; one row per truck_id."""
    return read_table(spark, tables_dir, "trucks", TRUCK_COLUMNS)


def roster_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily dimension reloads: full attribute sets, numbered in time order."""
    return read_table(spark, tables_dir, "roster_loads", ROSTER_COLUMNS)


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of landed JSON-lines files with their file, position and landing time."""
    return spread(read_table(spark, tables_dir, "landing_lines", LANDING_COLUMNS))
