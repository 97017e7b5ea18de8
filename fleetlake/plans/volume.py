"""Fleet volume and coverage: how many pings and trucks, where and when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.geo import grid_cell
from fleetlake.functions.time import utc_date, utc_hour
from fleetlake.plans.common import silver, with_silver
from fleetlake.sources.tables import raw_pings, trucks

# The reporting period: 28 UTC days.
PERIOD_FIRST_DAY = dt.date(2026, 3, 2)
PERIOD_LAST_DAY = dt.date(2026, 3, 29)


def _silver_with(spark: SparkSession, tables_dir: str, *attributes: str) -> DataFrame:
    """Silver rows with dimension attributes of the exactly equal truck_id."""
    dim = trucks(spark, tables_dir).select("truck_id", *attributes)
    return silver(spark, tables_dir).join(dim, "truck_id", "left")


def hourly_ping_volume_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pings and reporting trucks per region and UTC hour of event time."""
    s = _silver_with(spark, tables_dir, "region").withColumn("hour", utc_hour(F.col("event_ts")))
    return s.groupBy("region", "hour").agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("truck_id").alias("trucks")
    )


def position_grid_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings and distinct trucks per 0.1-degree cell and UTC day."""
    s = silver(spark, tables_dir).select(
        utc_date(F.col("event_ts")).alias("day"),
        grid_cell(F.col("latitude")).alias("lat_cell"),
        grid_cell(F.col("longitude")).alias("lon_cell"),
        "truck_id",
    )
    return s.groupBy("day", "lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("truck_id").alias("trucks")
    )


def region_depot_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pings and trucks by region, home depot and make, with subtotals.

    ``level`` counts the grouped columns, so a NULL group value (unknown truck)
    is told apart from a rolled-up column.
    """
    s = _silver_with(spark, tables_dir, "region", "home_depot", "make")
    agg = s.rollup("region", "home_depot", "make").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_distinct("truck_id").alias("trucks"),
        (F.lit(3) - F.grouping("region") - F.grouping("home_depot") - F.grouping("make")).cast("int").alias("level"),
    )
    return agg.select("level", "region", "home_depot", "make", "pings", "trucks")


def approx_distinct_trucks_by_region_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact pings and HyperLogLog++ distinct trucks per region and UTC day.

    ``rsd`` 0.01 keeps the distinct estimate well inside 5% relative error; the
    sketches merge map-side, so only one sketch per group and partition shuffles.
    """
    s = _silver_with(spark, tables_dir, "region").withColumn("day", utc_date(F.col("event_ts")))
    return s.groupBy("region", "day").agg(
        F.count(F.lit(1)).alias("pings"),
        F.approx_count_distinct("truck_id", rsd).alias("trucks_approx"),
    )


def approx_heavy_hitter_trucks(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Truck ids sending more than ``share`` of all raw rows, with their counts.

    Counts are exact: the per-id count combines map-side, so each partition ships
    at most one row per id it saw, and the total is a scalar subquery.
    """
    raw = raw_pings(spark, tables_dir)
    total = raw.select(F.count(F.lit(1))).scalar()
    counts = raw.filter(F.col("truck_id").isNotNull()).groupBy("truck_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.filter(F.col("est_rows") > total * F.lit(share))


def regional_coverage_gaps(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = PERIOD_FIRST_DAY,
    last_day: dt.date = PERIOD_LAST_DAY,
) -> DataFrame:
    """UTC hours of the period in which a region got no valid ping from its trucks."""
    dim = trucks(spark, tables_dir).filter(F.col("region").isNotNull()).select("truck_id", "region")
    start = dt.datetime.combine(first_day, dt.time(0), dt.timezone.utc)
    end = dt.datetime.combine(last_day, dt.time(23), dt.timezone.utc)
    # One row per region and hour, generated per region rather than by a join.
    grid = (
        dim.select("region")
        .distinct()
        .select(
            "region",
            F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 HOUR"))).alias("hour"),
        )
    )
    covered = (
        silver(spark, tables_dir)
        .join(dim, "truck_id")
        .select("region", utc_hour(F.col("event_ts")).alias("hour"))
        .distinct()
    )
    return grid.join(covered, ["region", "hour"], "left_anti")


def ping_rate_anomalies(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = PERIOD_FIRST_DAY,
    last_day: dt.date = PERIOD_LAST_DAY,
    sigmas: float = 3.0,
) -> DataFrame:
    """Truck-days whose ping count is more than ``sigmas`` population standard
    deviations from the truck's own daily mean over the period (missing days
    count 0)."""
    daily = (
        silver(spark, tables_dir)
        .withColumn("day", utc_date(F.col("event_ts")))
        .filter(F.col("day").between(F.lit(first_day), F.lit(last_day)))
        .groupBy("truck_id", "day")
        .agg(F.count(F.lit(1)).alias("pings"))
    )
    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    full = daily.select("truck_id").distinct().select("truck_id", days).join(daily, ["truck_id", "day"], "left")
    full = full.withColumn("pings", F.coalesce(F.col("pings"), F.lit(0)).cast("long"))
    stats = full.groupBy("truck_id").agg(
        F.avg("pings").alias("mean_pings"), F.stddev_pop("pings").alias("sd_pings")
    )
    return (
        full.join(stats, "truck_id")
        .filter((F.col("sd_pings") > 0) & (F.abs(F.col("pings") - F.col("mean_pings")) > F.lit(sigmas) * F.col("sd_pings")))
        .select("truck_id", "day", "pings", "mean_pings", "sd_pings")
    )


def truck_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per truck: pings, first and last event time and active UTC days."""
    return (
        silver(spark, tables_dir)
        .groupBy("truck_id")
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
            F.count_distinct(utc_date(F.col("event_ts"))).alias("active_days"),
        )
    )


# DuckDB statements of the same results, over views raw_pings and trucks.
_SILVER_REGION = """
s AS (SELECT s.*, t.region, t.home_depot, t.make FROM silver s LEFT JOIN trucks t ON s.truck_id = t.truck_id)
"""

HOURLY_PING_VOLUME_BY_REGION_SQL = with_silver(_SILVER_REGION) + """
SELECT region, date_trunc('hour', timezone('UTC', event_ts)) AS hour, count(*) AS pings,
  count(DISTINCT truck_id) AS trucks
FROM s GROUP BY ALL
"""

POSITION_GRID_HEATMAP_SQL = with_silver() + """
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day,
  CAST(floor(round(latitude * 1e6) / 1e5) AS INT) AS lat_cell,
  CAST(floor(round(longitude * 1e6) / 1e5) AS INT) AS lon_cell,
  count(*) AS pings, count(DISTINCT truck_id) AS trucks
FROM silver GROUP BY ALL
"""

REGION_DEPOT_ROLLUP_SQL = with_silver(_SILVER_REGION) + """
SELECT CAST(3 - grouping(region) - grouping(home_depot) - grouping(make) AS INT) AS level,
  region, home_depot, make, count(*) AS pings, count(DISTINCT truck_id) AS trucks
FROM s GROUP BY ROLLUP (region, home_depot, make)
"""

APPROX_HEAVY_HITTER_TRUCKS_SQL = """
SELECT truck_id, count(*) AS est_rows FROM raw_pings WHERE truck_id IS NOT NULL
GROUP BY truck_id HAVING count(*) > 0.01 * (SELECT count(*) FROM raw_pings)
"""

REGIONAL_COVERAGE_GAPS_SQL = with_silver() + """
, regions AS (SELECT DISTINCT region FROM trucks WHERE region IS NOT NULL),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2026-03-02 00:00:00', TIMESTAMP '2026-03-29 23:00:00',
                                        INTERVAL 1 HOUR)) AS hour),
covered AS (SELECT DISTINCT t.region, date_trunc('hour', timezone('UTC', s.event_ts)) AS hour
            FROM silver s JOIN trucks t ON s.truck_id = t.truck_id WHERE t.region IS NOT NULL)
SELECT r.region, h.hour FROM regions r, hours h
WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.region = r.region AND c.hour = h.hour)
"""

PING_RATE_ANOMALIES_SQL = with_silver() + """
, dated AS (SELECT truck_id, CAST(timezone('UTC', event_ts) AS DATE) AS day FROM silver),
daily AS (SELECT truck_id, day, count(*) AS pings FROM dated
          WHERE day BETWEEN DATE '2026-03-02' AND DATE '2026-03-29' GROUP BY truck_id, day),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-03-02', DATE '2026-03-29', INTERVAL 1 DAY)) AS DATE) AS day),
full_grid AS (SELECT t.truck_id, d.day, coalesce(x.pings, 0) AS pings
  FROM (SELECT DISTINCT truck_id FROM daily) t CROSS JOIN days d
  LEFT JOIN daily x ON x.truck_id = t.truck_id AND x.day = d.day),
stats AS (SELECT truck_id, avg(pings) AS mean_pings, stddev_pop(pings) AS sd_pings FROM full_grid GROUP BY truck_id)
SELECT f.truck_id, f.day, f.pings, s.mean_pings, s.sd_pings FROM full_grid f JOIN stats s USING (truck_id)
WHERE s.sd_pings > 0 AND abs(f.pings - s.mean_pings) > 3 * s.sd_pings
"""

TRUCK_FIRST_LAST_SEEN_SQL = with_silver() + """
SELECT truck_id, count(*) AS pings, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
  count(DISTINCT CAST(timezone('UTC', event_ts) AS DATE)) AS active_days
FROM silver GROUP BY truck_id
"""
