"""Silver refinement: validate raw pings, then keep the first arrival per key.

Validation always precedes deduplication so that an invalid row never hides a
valid one with the same key.  The key is the truck id and the *parsed* instant,
so two spellings of one instant are duplicates.  Among duplicates the first
arrival wins: smallest ``ingestion_ts``, then ``source_file``, then latitude and
longitude, which makes the survivor deterministic and independent of batching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.time import parse_event_time
from fleetlake.functions.validity import is_valid_ping, reject_reason

PING_KEY = ("truck_id", "event_ts")
ARRIVAL_ORDER = ("ingestion_ts", "source_file", "latitude", "longitude")
SILVER_COLUMNS = ("truck_id", "latitude", "longitude", "event_ts", "ingestion_ts", "source_file")


def with_parsed_time(raw: DataFrame, name: str = "parsed_ts") -> DataFrame:
    """Add the parsed UTC instant of the text ``event_ts`` as column ``name``."""
    return raw.withColumn(name, parse_event_time(F.col("event_ts")))


def validity(raw_with_parsed: DataFrame) -> Column:
    return is_valid_ping(F.col("truck_id"), F.col("parsed_ts"), F.col("latitude"), F.col("longitude"))


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """Raw rows with ``parsed_ts`` and ``reason`` (NULL for valid rows)."""
    parsed = with_parsed_time(raw)
    return parsed.withColumn(
        "reason", reject_reason(F.col("truck_id"), F.col("parsed_ts"), F.col("latitude"), F.col("longitude"))
    )


def valid_pings(raw: DataFrame) -> DataFrame:
    """Valid raw rows, repeats kept, with ``event_ts`` replaced by the parsed instant.

    The original text stays available as ``event_ts_text``.
    """
    parsed = with_parsed_time(raw)
    return (
        parsed.filter(validity(parsed))
        .withColumnRenamed("event_ts", "event_ts_text")
        .withColumnRenamed("parsed_ts", "event_ts")
    )


def first_arrival(valid: DataFrame, keys=PING_KEY, order=ARRIVAL_ORDER) -> DataFrame:
    """One row per key: the earliest by ``order`` (ascending, NULLs first).

    The window is partitioned by the full key (truck and instant), so even a
    truck sending a third of all pings spreads over many partitions.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return valid.withColumn("_arrival_rank", F.row_number().over(w)).filter("_arrival_rank = 1").drop("_arrival_rank")


def refine(raw: DataFrame) -> DataFrame:
    """The Silver table of a raw (Bronze) DataFrame: valid, unique, first arrival."""
    return first_arrival(valid_pings(raw)).select(*SILVER_COLUMNS)


def refine_for_scans(raw: DataFrame) -> DataFrame:
    """Silver rows plus their hour bucket (``_scan_bucket``), hash-partitioned by
    (truck_id, bucket).

    Deduplicating within (truck, bucket, instant) is the same as within (truck,
    instant), and that partitioning also serves the per-truck ordered scans, so
    a query that deduplicates and then scans shuffles the raw data only once.
    """
    from fleetlake.operators.sequence import SCAN_BUCKET, bucket_of

    v = valid_pings(raw)
    v = v.withColumn(SCAN_BUCKET, bucket_of(F.col("event_ts"))).repartition("truck_id", SCAN_BUCKET)
    return first_arrival(v, keys=("truck_id", SCAN_BUCKET, "event_ts")).select(*SILVER_COLUMNS, SCAN_BUCKET)
