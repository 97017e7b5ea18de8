"""Queries over the truck dimension and its daily roster loads, and the Gold
variants that depend on how the dimension changed over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.time import utc_date
from fleetlake.operators.dimension import (
    accepted_load_rows,
    as_of_version,
    dimension_after,
    load_conflicts,
    same_attributes,
    version_history,
)
from fleetlake.operators.keyed import enrich, latest_per_key
from fleetlake.operators.refine import ARRIVAL_ORDER, valid_pings
from fleetlake.plans.positions import newest_valid
from fleetlake.plans.common import silver, with_silver
from fleetlake.sources.tables import TRUCK_ATTRIBUTES, TRUCK_COLUMNS, raw_pings, roster_loads, trucks

GOLD_COLUMNS = ("truck_id", "latitude", "longitude", "event_ts", *TRUCK_ATTRIBUTES, "position_updated_at")
PERIOD_FIRST_DAY = dt.date(2026, 3, 2)


def truck_dimension_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The truck dimension after applying every roster load in order."""
    return dimension_after(trucks(spark, tables_dir), roster_loads(spark, tables_dir)).select(*TRUCK_COLUMNS)


def roster_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trucks carrying conflicting rows inside one roster load (rejected from it)."""
    return load_conflicts(roster_loads(spark, tables_dir)).select("load_id", "truck_id", "versions", "copies")


def roster_scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every truck with its validity interval."""
    h = version_history(trucks(spark, tables_dir), roster_loads(spark, tables_dir))
    return h.select("truck_id", "valid_from", "valid_to", *TRUCK_ATTRIBUTES, "is_current")


def pings_enriched_asof_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Silver ping with the truck attributes valid at its event time."""
    s = silver(spark, tables_dir).select("truck_id", "event_ts", "latitude", "longitude")
    h = version_history(trucks(spark, tables_dir), roster_loads(spark, tables_dir))
    return as_of_version(s, h, "event_ts")


def gold_rebuild_from_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold recomputed from all of Silver with the current (fully loaded) dimension."""
    dim = dimension_after(trucks(spark, tables_dir), roster_loads(spark, tables_dir))
    latest = newest_valid(valid_pings(raw_pings(spark, tables_dir)))
    return enrich(latest, dim, "truck_id", TRUCK_ATTRIBUTES).withColumn(
        "position_updated_at", F.current_timestamp()
    ).select(*GOLD_COLUMNS)


def gold_with_daily_dimension(silver_rows: DataFrame, trucks_df: DataFrame, loads: DataFrame,
                              first_day: dt.date = PERIOD_FIRST_DAY) -> DataFrame:
    """Final Gold of daily runs where run d takes the Silver rows that arrived on
    day d and uses the dimension after loads 1..d.  ``silver_rows`` may also be
    valid rows not yet deduplicated: ties on an instant go to the first arrival.

    Newer-wins merging makes a truck's final row the one set by the run holding
    its newest ping, with that run's dimension; so this is computed directly:
    newest ping per truck, its arrival day d, the truck's state after load d.
    """
    latest = latest_per_key(
        silver_rows.select("truck_id", "latitude", "longitude", "event_ts", "ingestion_ts", "source_file"),
        ["truck_id"],
        "event_ts",
        tie_break=ARRIVAL_ORDER,
    ).withColumn("run_day", F.datediff(utc_date(F.col("ingestion_ts")), F.lit(first_day)) + 1)
    acc = accepted_load_rows(loads).select(F.col("load_id").cast("long").alias("load_id"), *TRUCK_COLUMNS)
    initial = trucks_df.select(F.lit(0).cast("long").alias("load_id"), *TRUCK_COLUMNS)
    states = initial.unionByName(acc).withColumnRenamed("truck_id", "_state_truck")
    # Each truck has at most one state per load, so this join is bounded per truck.
    cand = latest.join(
        states, (F.col("truck_id") == F.col("_state_truck")) & (F.col("load_id") <= F.col("run_day")), "left"
    )
    w = Window.partitionBy("truck_id").orderBy(F.col("load_id").desc_nulls_last())
    picked = cand.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    return picked.withColumn("position_updated_at", F.current_timestamp()).select(*GOLD_COLUMNS)


def gold_with_roster_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold after daily runs, each with the dimension as reloaded by that day."""
    return gold_with_daily_dimension(
        valid_pings(raw_pings(spark, tables_dir)), trucks(spark, tables_dir), roster_loads(spark, tables_dir)
    )


def backfill_attributes(gold: DataFrame, dim: DataFrame, stamp=None) -> DataFrame:
    """Gold with attributes refreshed from ``dim``; positions untouched and
    ``position_updated_at`` moved to ``stamp`` (default: now) only where an
    attribute changed."""
    stamp = F.current_timestamp() if stamp is None else stamp
    g = gold.alias("g")
    d = dim.select("truck_id", *TRUCK_ATTRIBUTES).alias("d")
    j = g.join(d, F.col("g.truck_id") == F.col("d.truck_id"), "left")
    cur = F.struct(*[F.col(f"d.{c}").alias(c) for c in TRUCK_ATTRIBUTES])
    old = F.struct(*[F.col(f"g.{c}").alias(c) for c in TRUCK_ATTRIBUTES])
    j = j.withColumn("_cur", cur).withColumn("_old", old)
    changed = ~same_attributes("_old", "_cur")
    return j.select(
        F.col("g.truck_id").alias("truck_id"),
        F.col("g.latitude").alias("latitude"),
        F.col("g.longitude").alias("longitude"),
        F.col("g.event_ts").alias("event_ts"),
        *[F.col(f"_cur.{c}").alias(c) for c in TRUCK_ATTRIBUTES],
        F.when(changed, stamp).otherwise(F.col("g.position_updated_at")).alias("position_updated_at"),
    )


def gold_dimension_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold after refreshing attributes from the current dimension."""
    gold = gold_with_roster_changes(spark, tables_dir)
    dim = dimension_after(trucks(spark, tables_dir), roster_loads(spark, tables_dir))
    return backfill_attributes(gold, dim)


def gold_vs_recompute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold trucks whose kept attributes differ from the current dimension, with
    the differing column names."""
    gold = gold_with_roster_changes(spark, tables_dir).alias("g")
    dim = dimension_after(trucks(spark, tables_dir), roster_loads(spark, tables_dir)).alias("d")
    j = gold.join(dim, F.col("g.truck_id") == F.col("d.truck_id"), "left")
    names = [F.when(~F.col(f"g.{c}").eqNullSafe(F.col(f"d.{c}")), F.lit(c)) for c in TRUCK_ATTRIBUTES]
    changed = F.concat_ws(",", *names)
    return (
        j.select(
            F.col("g.truck_id").alias("truck_id"),
            changed.alias("changed"),
            F.col("g.driver").alias("gold_driver"),
            F.col("d.driver").alias("current_driver"),
        )
        .filter(F.col("changed") != "")
    )


# DuckDB statements of the same results, over views raw_pings, trucks and roster_loads.
_ACCEPTED_SQL = """
acc AS (SELECT * FROM (SELECT DISTINCT * FROM roster_loads)
        QUALIFY count(*) OVER (PARTITION BY load_id, truck_id) = 1),
dim_now AS (
  SELECT truck_id, make, model, capacity_lbs, home_depot, region, driver
  FROM acc QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY load_id DESC) = 1
  UNION ALL
  SELECT * FROM trucks t WHERE NOT EXISTS (SELECT 1 FROM acc a WHERE a.truck_id = t.truck_id)),
states AS (
  SELECT truck_id, 0 AS seq, CAST(NULL AS TIMESTAMPTZ) AS valid_from, make, model, capacity_lbs, home_depot, region, driver
  FROM trucks
  UNION ALL
  SELECT truck_id, load_id, loaded_at, make, model, capacity_lbs, home_depot, region, driver FROM acc),
changes AS (
  SELECT * FROM (
    SELECT *, lag(struct_pack(make, model, capacity_lbs, home_depot, region, driver))
                OVER (PARTITION BY truck_id ORDER BY seq) AS prev
    FROM states)
  WHERE prev IS NULL OR prev.make IS DISTINCT FROM make OR prev.model IS DISTINCT FROM model
     OR prev.capacity_lbs IS DISTINCT FROM capacity_lbs OR prev.home_depot IS DISTINCT FROM home_depot
     OR prev.region IS DISTINCT FROM region OR prev.driver IS DISTINCT FROM driver),
history AS (
  SELECT truck_id, valid_from, lead(valid_from) OVER (PARTITION BY truck_id ORDER BY seq) AS valid_to,
    make, model, capacity_lbs, home_depot, region, driver
  FROM changes)
"""

TRUCK_DIMENSION_UPSERT_SQL = "WITH " + _ACCEPTED_SQL.strip() + "\nSELECT * FROM dim_now"

ROSTER_DUPLICATE_KEYS_SQL = """
WITH v AS (SELECT load_id, truck_id, count(*) AS versions FROM (SELECT DISTINCT * FROM roster_loads) GROUP BY ALL),
c AS (SELECT load_id, truck_id, count(*) AS copies FROM roster_loads GROUP BY ALL)
SELECT v.load_id, v.truck_id, versions, copies FROM v JOIN c USING (load_id, truck_id) WHERE versions >= 2
"""

ROSTER_SCD2_HISTORY_SQL = "WITH " + _ACCEPTED_SQL.strip() + """
SELECT truck_id, valid_from, valid_to, make, model, capacity_lbs, home_depot, region, driver,
  valid_to IS NULL AS is_current
FROM history
"""

PINGS_ENRICHED_ASOF_ROSTER_SQL = with_silver(_ACCEPTED_SQL) + """
SELECT s.truck_id, s.event_ts, s.latitude, s.longitude, h.make, h.model, h.capacity_lbs, h.home_depot, h.region, h.driver
FROM silver s LEFT JOIN history h ON h.truck_id = s.truck_id
  AND (h.valid_from IS NULL OR h.valid_from <= s.event_ts) AND (h.valid_to IS NULL OR s.event_ts < h.valid_to)
"""

_LATEST_SQL = """
latest AS (SELECT * FROM silver QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY event_ts DESC) = 1)
"""

# Gold of the daily runs: the newest ping's run day d picks the version valid at
# load d's time (positions and attributes; processing times are not stated).
GOLD_WITH_ROSTER_CHANGES_SQL = with_silver(_ACCEPTED_SQL, _LATEST_SQL) + """
, run AS (SELECT l.*, (SELECT max(loaded_at) FROM roster_loads r
                       WHERE r.load_id = date_diff('day', DATE '2026-03-02', CAST(timezone('UTC', l.ingestion_ts) AS DATE)) + 1)
                      AS run_time FROM latest l)
SELECT r.truck_id, r.latitude, r.longitude, r.event_ts, h.make, h.model, h.capacity_lbs, h.home_depot, h.region, h.driver
FROM run r LEFT JOIN history h ON h.truck_id = r.truck_id
  AND (h.valid_from IS NULL OR h.valid_from <= r.run_time) AND (h.valid_to IS NULL OR r.run_time < h.valid_to)
"""

GOLD_REBUILD_FROM_SILVER_SQL = with_silver(_ACCEPTED_SQL, _LATEST_SQL) + """
SELECT l.truck_id, l.latitude, l.longitude, l.event_ts, d.make, d.model, d.capacity_lbs, d.home_depot, d.region, d.driver
FROM latest l LEFT JOIN dim_now d USING (truck_id)
"""

GOLD_VS_RECOMPUTE_DRIFT_SQL = GOLD_WITH_ROSTER_CHANGES_SQL.replace(
    "SELECT r.truck_id, r.latitude", ", gold AS (SELECT r.truck_id, r.latitude", 1
) + """)
SELECT g.truck_id, concat_ws(',',
    CASE WHEN g.make IS DISTINCT FROM d.make THEN 'make' END,
    CASE WHEN g.model IS DISTINCT FROM d.model THEN 'model' END,
    CASE WHEN g.capacity_lbs IS DISTINCT FROM d.capacity_lbs THEN 'capacity_lbs' END,
    CASE WHEN g.home_depot IS DISTINCT FROM d.home_depot THEN 'home_depot' END,
    CASE WHEN g.region IS DISTINCT FROM d.region THEN 'region' END,
    CASE WHEN g.driver IS DISTINCT FROM d.driver THEN 'driver' END) AS changed,
  g.driver AS gold_driver, d.driver AS current_driver
FROM gold g LEFT JOIN dim_now d USING (truck_id)
WHERE g.make IS DISTINCT FROM d.make OR g.model IS DISTINCT FROM d.model OR g.capacity_lbs IS DISTINCT FROM d.capacity_lbs
   OR g.home_depot IS DISTINCT FROM d.home_depot OR g.region IS DISTINCT FROM d.region OR g.driver IS DISTINCT FROM d.driver
"""
