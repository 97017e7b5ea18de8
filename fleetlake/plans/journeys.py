"""Who drove how long, who travelled together when, and how the fleet moves between places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import haversine_km
from fleetlake.functions.time import seconds_between
from fleetlake.operators.dimension import as_of_version, version_history
from fleetlake.operators.duty import duty_periods
from fleetlake.operators.locations import with_location
from fleetlake.operators.sequence import with_running_max
from fleetlake.operators.spatial import dwell_stops, near_pairs
from fleetlake.plans.common import silver, silver_for_scans
from fleetlake.plans.movement import SPEED_LIMIT_KMH, TRIP_GAP_SECONDS, legs, with_speed
from fleetlake.plans.spatial import LINK_KM, minute_positions
from fleetlake.sources.tables import roster_loads, trucks
from fleetlake.session import cut_lineage

#: Below this speed a truck stands still, whatever its receiver says.
DRIVING_KMH = 5.0


def driven_legs(leg_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Legs on which a truck drove, with the driver it had at their start."""
    moving = (F.col("gap_s") <= TRIP_GAP_SECONDS) & F.col("speed_kmh").between(DRIVING_KMH, SPEED_LIMIT_KMH)
    drove = with_speed(leg_rows).where(moving).select("truck_id", F.col("prev_event_ts").alias("start"), F.col("event_ts").alias("end"))
    return as_of_version(drove, history, "start").select("driver", "truck_id", "start", "end")


def driver_duty_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's duty periods between rests of ten hours, with the hours driven in all trucks."""
    history = version_history(trucks(spark, tables_dir), roster_loads(spark, tables_dir))
    return duty_periods(driven_legs(legs(silver_for_scans(spark, tables_dir)), history))


def convoy_sessions_of(silver_rows: DataFrame, within_km: float = 0.5, min_minutes: int = 3, silence_minutes: int = 30) -> DataFrame:
    """The stretches that pairs of trucks travelled together, ended by silences.

    A pair has a row for each minute it met, so its window is bounded by time.
    """
    pair = Window.partitionBy("a", "b")
    by_time = pair.orderBy("minute")
    meets = near_pairs(minute_positions(silver_rows), "truck_id", within_km, ("minute",))
    meets = meets.withColumn("met", F.count("*").over(pair)).where(F.col("met") >= min_minutes)
    before = F.lag(F.struct("minute", "a_latitude", "a_longitude")).over(by_time)
    silent = F.col("before").isNull() | (seconds_between(F.col("minute"), F.col("before.minute")) > silence_minutes * 60)
    km = haversine_km(F.col("before.a_latitude"), F.col("before.a_longitude"), F.col("a_latitude"), F.col("a_longitude"))
    steps = meets.withColumn("before", before).withColumn("opens", F.when(silent, F.col("minute"))).withColumn("km", F.when(silent, 0.0).otherwise(km))
    return (
        steps.withColumn("session_start", F.max("opens").over(by_time))
        .groupBy(F.col("a").alias("truck_a"), F.col("b").alias("truck_b"), "session_start")
        .agg(F.max("minute").alias("session_end"), F.count("*").alias("minutes"), F.sum("km").alias("km"))
    )


def convoy_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each convoy pair travelled together, for how many minutes and how far."""
    return convoy_sessions_of(silver(spark, tables_dir))


def journeys(leg_rows: DataFrame, stops: DataFrame) -> DataFrame:
    """Trips between consecutive stops of a truck in different locations, with the way driven.

    ``stops`` have a ``location``.  A leg belongs to the stop that ended last
    before it and counts if it ends by the start of the next one.
    """
    following = Window.partitionBy("truck_id").orderBy("stop_start")
    trips = stops.select(
        "truck_id", F.col("stop_end").alias("left_at"), F.col("location").alias("origin"),
        F.lead("stop_start").over(following).alias("reached_at"), F.lead("location").over(following).alias("destination"),
    ).where("origin != destination")
    ends = stops.select(F.col("truck_id").alias("_t"), F.col("stop_end").alias("_end"))
    marked = leg_rows.join(ends, (F.col("truck_id") == F.col("_t")) & (F.col("prev_event_ts") == F.col("_end")), "left")
    since = with_running_max(marked, "truck_id", "event_ts", "_end", "left_at").select("truck_id", "left_at", "event_ts", F.col("km").alias("leg_km"))
    return (
        trips.join(since, ["truck_id", "left_at"])
        .where(F.col("event_ts") <= F.col("reached_at"))
        .groupBy("truck_id", "origin", "destination", "left_at", "reached_at")
        .agg(F.sum("leg_km").alias("km"))
    )


def location_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each origin and destination where trucks stop: journeys, trucks, travel time and distance."""
    pings = silver_for_scans(spark, tables_dir)
    stops = with_location(dwell_stops(pings), LINK_KM)
    first = stops.groupBy("location").agg(F.min(F.struct("stop_start", "truck_id")).alias("name"))
    stops = cut_lineage(stops.join(first, "location").select("truck_id", "stop_start", "stop_end", F.col("name").alias("location")))
    hours = seconds_between(F.col("reached_at"), F.col("left_at")) / 3600.0
    found = journeys(legs(pings), stops).withColumn("hours", hours).groupBy("origin", "destination").agg(
        F.count("*").alias("journeys"), F.count_distinct("truck_id").alias("trucks"), F.min("hours").alias("min_hours"),
        F.avg("hours").alias("avg_hours"), F.avg("km").alias("avg_km"),
    )
    return found.select(
        F.col("origin.stop_start").alias("from_first_stop_start"), F.col("origin.truck_id").alias("from_first_truck_id"),
        F.col("destination.stop_start").alias("to_first_stop_start"), F.col("destination.truck_id").alias("to_first_truck_id"),
        "journeys", "trucks", "min_hours", "avg_hours", "avg_km",
    )
