"""Where trucks are: current, past and stale positions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.time import seconds_between
from fleetlake.operators.keyed import enrich, latest_per_key
from fleetlake.operators.refine import ARRIVAL_ORDER, valid_pings
from fleetlake.plans.common import silver, with_silver
from fleetlake.sources.tables import TRUCK_ATTRIBUTES, raw_pings, trucks

POSITION_COLUMNS = ("truck_id", "latitude", "longitude", "event_ts", *TRUCK_ATTRIBUTES)


def current_positions(silver_rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Newest Silver ping per truck with its dimension attributes (NULL if unknown).

    The latest ping is taken before the join, so the join sees one row per truck.
    """
    latest = latest_per_key(silver_rows.select("truck_id", "latitude", "longitude", "event_ts"), ["truck_id"], "event_ts")
    return enrich(latest, dim, "truck_id", TRUCK_ATTRIBUTES).select(*POSITION_COLUMNS)


def newest_valid(valid: DataFrame) -> DataFrame:
    """Each truck's newest Silver row, straight from valid (not deduplicated) rows.

    Silver keeps the first arrival of every instant, so a truck's newest Silver
    row is the first-arrival copy of its newest valid instant: one top-1 per
    truck ordered by instant, then arrival.  The top-1 runs partially before the
    shuffle, so only a few rows per truck and task are exchanged.
    """
    return latest_per_key(
        valid.select("truck_id", "latitude", "longitude", "event_ts", "ingestion_ts", "source_file"),
        ["truck_id"],
        "event_ts",
        tie_break=ARRIVAL_ORDER,
    ).select("truck_id", "latitude", "longitude", "event_ts")


def where_is_each_truck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each truck is now and who drives it, from all raw pings in one batch."""
    latest = newest_valid(valid_pings(raw_pings(spark, tables_dir)))
    return enrich(latest, trucks(spark, tables_dir), "truck_id", TRUCK_ATTRIBUTES).select(*POSITION_COLUMNS)


DEFAULT_AS_OF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def gold_as_of_arrival(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Gold as it stood at ``as_of``: newest ping among those arrived by then.

    The arrival cut is applied to Silver (the first arrival of each key), so a
    key first seen after ``as_of`` is absent even if re-sent later.
    """
    # A key's Silver survivor is its first arrival, so cutting arrivals at
    # as_of before picking the newest gives the same rows (and prunes the scan).
    arrived = raw_pings(spark, tables_dir).filter(F.col("ingestion_ts") <= F.lit(as_of))
    latest = newest_valid(valid_pings(arrived))
    return enrich(latest, trucks(spark, tables_dir), "truck_id", TRUCK_ATTRIBUTES).select(*POSITION_COLUMNS)


def newest_arrival(spark: SparkSession, tables_dir: str):
    """Scalar subquery: the greatest ingestion_ts of the raw table."""
    return raw_pings(spark, tables_dir).select(F.max("ingestion_ts")).scalar()


def stale_trucks(spark: SparkSession, tables_dir: str, silence_hours: float = 6.0) -> DataFrame:
    """Trucks whose current position is older than the newest arrival minus ``silence_hours``."""
    pos = where_is_each_truck(spark, tables_dir)
    silence_us = int(silence_hours * 3_600_000_000)
    return (
        pos.withColumn("as_of", newest_arrival(spark, tables_dir))
        .filter(F.unix_micros("event_ts") < F.unix_micros("as_of") - F.lit(silence_us))
        .select(
            "truck_id",
            "event_ts",
            (seconds_between(F.col("as_of"), F.col("event_ts")) / 3600.0).alias("silent_hours"),
            "region",
            "driver",
        )
    )


def region_current_fleet(spark: SparkSession, tables_dir: str, silence_hours: float = 6.0) -> DataFrame:
    """Current fleet per region and home depot, with stale counts and newest event time."""
    pos = where_is_each_truck(spark, tables_dir)
    silence_us = int(silence_hours * 3_600_000_000)
    stale = F.unix_micros("event_ts") < F.unix_micros("as_of") - F.lit(silence_us)
    return (
        pos.withColumn("as_of", newest_arrival(spark, tables_dir))
        .groupBy("region", "home_depot")
        .agg(
            F.count(F.lit(1)).alias("trucks"),
            F.count(F.when(stale, 1)).alias("stale_trucks"),
            F.max("event_ts").alias("newest_event_ts"),
        )
    )


# DuckDB statements of the same results, over views raw_pings and trucks.
_CURRENT_SQL = """
latest AS (SELECT * FROM silver QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY event_ts DESC) = 1),
current AS (
  SELECT l.truck_id, l.latitude, l.longitude, l.event_ts, t.make, t.model, t.capacity_lbs,
    t.home_depot, t.region, t.driver
  FROM latest l LEFT JOIN trucks t ON l.truck_id = t.truck_id)
"""

WHERE_IS_EACH_TRUCK_SQL = with_silver(_CURRENT_SQL) + "SELECT * FROM current"

GOLD_AS_OF_ARRIVAL_SQL = with_silver(
    _CURRENT_SQL.replace("FROM silver QUALIFY", "FROM silver WHERE ingestion_ts <= TIMESTAMPTZ '2026-03-16 00:00:00+00' QUALIFY")
) + "SELECT * FROM current"

STALE_TRUCKS_SQL = with_silver(_CURRENT_SQL) + """
SELECT truck_id, event_ts, (epoch_us((SELECT max(ingestion_ts) FROM raw_pings)) - epoch_us(event_ts)) / 3.6e9 AS silent_hours,
  region, driver
FROM current WHERE event_ts < (SELECT max(ingestion_ts) FROM raw_pings) - INTERVAL 6 HOUR
"""

REGION_CURRENT_FLEET_SQL = with_silver(_CURRENT_SQL) + """
SELECT region, home_depot, count(*) AS trucks,
  count(*) FILTER (WHERE event_ts < (SELECT max(ingestion_ts) FROM raw_pings) - INTERVAL 6 HOUR) AS stale_trucks,
  max(event_ts) AS newest_event_ts
FROM current GROUP BY region, home_depot
"""


def position_changes(silver_rows: DataFrame) -> DataFrame:
    """Gold's change feed when each micro-batch (rows sharing an ingestion_ts) is
    merged newer-wins in arrival order: one row per batch and truck whose newest
    ping in the batch beats the position held before it.

    The running maximum runs over one row per (truck, batch), never over a
    truck's whole history.
    """
    per_batch = latest_per_key(
        silver_rows.select("truck_id", "latitude", "longitude", "event_ts", "ingestion_ts"),
        ["truck_id", "ingestion_ts"],
        "event_ts",
    )
    w = Window.partitionBy("truck_id").orderBy("ingestion_ts").rowsBetween(Window.unboundedPreceding, -1)
    held = per_batch.withColumn("prev_event_ts", F.max("event_ts").over(w))
    return held.filter(F.col("prev_event_ts").isNull() | (F.col("event_ts") > F.col("prev_event_ts"))).select(
        "ingestion_ts",
        "truck_id",
        F.when(F.col("prev_event_ts").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        "event_ts",
        "latitude",
        "longitude",
        "prev_event_ts",
    )


def gold_position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every insert and update of a truck's Gold position, per micro-batch."""
    return position_changes(silver(spark, tables_dir))


GOLD_POSITION_CHANGES_SQL = with_silver() + """
, b AS (SELECT * FROM silver QUALIFY row_number() OVER (PARTITION BY truck_id, ingestion_ts ORDER BY event_ts DESC) = 1),
h AS (SELECT *, max(event_ts) OVER (PARTITION BY truck_id ORDER BY ingestion_ts
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_event_ts FROM b)
SELECT ingestion_ts, truck_id, CASE WHEN prev_event_ts IS NULL THEN 'insert' ELSE 'update' END AS change,
  event_ts, latitude, longitude, prev_event_ts
FROM h WHERE prev_event_ts IS NULL OR event_ts > prev_event_ts
"""


ASOF_FIRST_HOUR = dt.datetime(2026, 3, 2, 1, tzinfo=dt.timezone.utc)
ASOF_LAST_HOUR = dt.datetime(2026, 3, 30, 0, tzinfo=dt.timezone.utc)


def hourly_positions(silver_rows: DataFrame, first_hour: dt.datetime, last_hour: dt.datetime,
                     max_age_hours: int = 6) -> DataFrame:
    """Each truck's position at every whole hour in [first_hour, last_hour]: its
    newest ping at or before the hour, when at most ``max_age_hours`` old.

    A ping is the answer for exactly the hours from its own time up to (not
    including) its successor's time, capped at its maximum age; so each ping
    emits those few hours directly, with no join of trucks against hours.
    """
    from fleetlake.operators.sequence import with_previous

    hour_us = 3_600_000_000
    max_age_us = max_age_hours * hour_us
    lo_us = int(first_hour.timestamp()) * 1_000_000
    hi_us = int(last_hour.timestamp()) * 1_000_000
    # Successor via a reversed scan: order by negated time.
    s = silver_rows.select("truck_id", "event_ts", "latitude", "longitude").withColumn(
        "_neg_ts", F.timestamp_micros(-F.unix_micros("event_ts"))
    )
    nxt = with_previous(s, "truck_id", "_neg_ts", ["event_ts"], prefix="next")
    t = F.unix_micros("event_ts")
    first_us = F.greatest(t + F.pmod(-t, F.lit(hour_us)), F.lit(lo_us))
    until = F.least(
        F.coalesce(F.unix_micros("nextevent_ts") - F.lit(1), t + F.lit(max_age_us)),
        t + F.lit(max_age_us),
        F.lit(hi_us),
    )
    last_us = until - F.pmod(until, F.lit(hour_us))
    hours = F.when(
        first_us <= last_us,
        F.sequence(first_us, last_us, F.lit(hour_us)),
    )
    return nxt.select(
        "truck_id", "event_ts", "latitude", "longitude", F.explode(hours).alias("_h")
    ).select(
        "truck_id",
        F.timestamp_micros("_h").alias("at_hour"),
        "event_ts",
        "latitude",
        "longitude",
        ((F.col("_h") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)).alias("age_s"),
    )


def truck_position_asof_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every truck was at each hour boundary of the period (at most 6 h old)."""
    return hourly_positions(silver(spark, tables_dir), ASOF_FIRST_HOUR, ASOF_LAST_HOUR)


TRUCK_POSITION_ASOF_HOURLY_SQL = with_silver() + """
, hours AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 01:00:00+00', TIMESTAMPTZ '2026-03-30 00:00:00+00',
                                          INTERVAL 1 HOUR)) AS at_hour),
n AS (SELECT *, lead(event_ts) OVER (PARTITION BY truck_id ORDER BY event_ts) AS next_ts FROM silver)
SELECT n.truck_id, h.at_hour, n.event_ts, n.latitude, n.longitude,
  (epoch_us(h.at_hour) - epoch_us(n.event_ts)) / 1e6 AS age_s
FROM n JOIN hours h ON h.at_hour >= n.event_ts AND (n.next_ts IS NULL OR h.at_hour < n.next_ts)
  AND h.at_hour <= n.event_ts + INTERVAL 6 HOUR
"""
