"""Where trucks stop and which trucks travel together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.time import truncate_micros
from fleetlake.operators.graph import connected_components
from fleetlake.operators.locations import with_location
from fleetlake.operators.spatial import dwell_stops as detect_stops
from fleetlake.operators.spatial import near_pairs
from fleetlake.plans.common import silver, silver_for_scans

MICROS_PER_MINUTE = 60_000_000
#: Stops at most this far apart belong to one location.
LINK_KM = 0.25


def dwell_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops: runs of a truck's pings within 200 m of the run's first ping for 15 minutes or more."""
    return detect_stops(silver_for_scans(spark, tables_dir))


def minute_positions(silver_rows: DataFrame) -> DataFrame:
    """Each truck's first ping in every UTC minute it reported."""
    m = silver_rows.withColumn("minute", truncate_micros(F.col("event_ts"), MICROS_PER_MINUTE))
    first = m.groupBy("truck_id", "minute").agg(F.min_by(F.struct("latitude", "longitude"), F.col("event_ts")).alias("p"))
    return first.select("truck_id", "minute", F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude"))


def convoy_pairs_of(silver_rows: DataFrame, within_km: float = 0.5, min_minutes: int = 3) -> DataFrame:
    meets = near_pairs(minute_positions(silver_rows), "truck_id", within_km, ("minute",))
    return (
        meets.groupBy(F.col("a").alias("truck_a"), F.col("b").alias("truck_b"))
        .agg(
            F.count(F.lit(1)).alias("minutes"),
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
        )
        .filter(F.col("minutes") >= F.lit(min_minutes))
    )


def convoy_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truck pairs within 500 m of each other in the same minute on three or more minutes."""
    return convoy_pairs_of(silver(spark, tables_dir))


def convoy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convoys: connected components of the convoy pair graph, labelled by smallest truck id."""
    comps = connected_components(convoy_pairs(spark, tables_dir), "truck_a", "truck_b")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("truck_id"), F.col("component").alias("group_id"), "group_size"
    )


def stop_location_clusters(spark: SparkSession, tables_dir: str, link_km: float = LINK_KM) -> DataFrame:
    """Recurring stop locations: dwell stops single-linked when within ``link_km``
    of each other, one row per location with its centre, stops, trucks, total
    dwell time and first and last visit.  Stops with no neighbour form their own
    location."""
    labelled = with_location(dwell_stops(spark, tables_dir), link_km).withColumn(
        "stop_id", F.concat_ws("|", F.col("truck_id"), F.date_format("stop_start", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    )
    dwell_min = (F.unix_micros("stop_end") - F.unix_micros("stop_start")) / F.lit(float(MICROS_PER_MINUTE))
    return labelled.groupBy("location").agg(
        F.min("stop_id").alias("location_id"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.count(F.lit(1)).alias("stops"),
        F.count_distinct("truck_id").alias("trucks"),
        F.sum(dwell_min).alias("dwell_minutes"),
        F.min("stop_start").alias("first_visit"),
        F.max("stop_end").alias("last_visit"),
    ).drop("location")


# DuckDB statement of convoy_pairs over the view raw_pings: every same-minute
# pair compared directly.
def _convoy_pairs_sql() -> str:
    from fleetlake.plans.common import haversine_sql, with_silver

    return with_silver() + f"""
, mp AS (SELECT truck_id, time_bucket(INTERVAL 1 MINUTE, event_ts) AS minute,
           arg_min(latitude, event_ts) AS latitude, arg_min(longitude, event_ts) AS longitude
         FROM silver GROUP BY ALL),
meets AS (SELECT a.truck_id AS truck_a, b.truck_id AS truck_b, a.minute
          FROM mp a JOIN mp b ON a.minute = b.minute AND a.truck_id < b.truck_id
          WHERE {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 0.5)
SELECT truck_a, truck_b, count(*) AS minutes, min(minute) AS first_minute, max(minute) AS last_minute
FROM meets GROUP BY ALL HAVING count(*) >= 3
"""


CONVOY_PAIRS_SQL = _convoy_pairs_sql()


def daily_dwell_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per truck and UTC day a stop began: number of stops, total and longest dwell
    in minutes, for spotting idle trucks and long waits at customers."""
    from fleetlake.functions.time import utc_date

    stops = dwell_stops(spark, tables_dir)
    minutes = (F.unix_micros("stop_end") - F.unix_micros("stop_start")) / F.lit(float(MICROS_PER_MINUTE))
    return (
        stops.withColumn("day", utc_date(F.col("stop_start")))
        .withColumn("_m", minutes)
        .groupBy("truck_id", "day")
        .agg(
            F.count(F.lit(1)).alias("stops"),
            F.sum("_m").alias("dwell_minutes"),
            F.max("_m").alias("longest_stop_minutes"),
        )
    )
