"""Shared inputs of the fleet queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators.refine import refine, refine_for_scans
from fleetlake.sources.tables import raw_pings


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows computed in one batch from the raw ping table."""
    return refine(raw_pings(spark, tables_dir))


def silver_for_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows partitioned for per-truck ordered scans (see refine_for_scans)."""
    return refine_for_scans(raw_pings(spark, tables_dir))


# DuckDB statement of Silver over a view named raw_pings: the parsed instant,
# validation, then the first arrival per (truck_id, instant).  Query statements
# below build on it with further CTEs; HAVERSINE_SQL is the leg length in km.
SILVER_SQL = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(event_ts,
      '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$')
    THEN TRY_CAST(CASE WHEN regexp_matches(event_ts, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                       THEN replace(event_ts, ' ', 'T') ELSE replace(event_ts, ' ', 'T') || 'Z' END
                  AS TIMESTAMPTZ) END AS parsed_ts
  FROM raw_pings),
checked AS (
  SELECT *, (truck_id IS NOT NULL AND parsed_ts IS NOT NULL
     AND latitude IS NOT NULL AND NOT isnan(latitude) AND latitude BETWEEN -90 AND 90
     AND longitude IS NOT NULL AND NOT isnan(longitude) AND longitude BETWEEN -180 AND 180) AS is_valid
  FROM parsed),
valid AS (SELECT * FROM checked WHERE is_valid),
silver AS (
  SELECT truck_id, latitude, longitude, parsed_ts AS event_ts, ingestion_ts, source_file FROM valid
  QUALIFY row_number() OVER (PARTITION BY truck_id, parsed_ts
                             ORDER BY ingestion_ts, source_file, latitude, longitude) = 1)
"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"2 * 6371.0088 * asin(sqrt(least(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2), 1)))"
    )


LEGS_SQL = f"""
legs AS (
  SELECT *, {haversine_sql('prev_latitude', 'prev_longitude', 'latitude', 'longitude')} AS km,
    (epoch_us(event_ts) - epoch_us(prev_event_ts)) / 1e6 AS gap_s,
    CAST(timezone('UTC', event_ts) AS DATE) AS day
  FROM (SELECT truck_id, event_ts, latitude, longitude,
          lag(event_ts) OVER w AS prev_event_ts, lag(latitude) OVER w AS prev_latitude,
          lag(longitude) OVER w AS prev_longitude
        FROM silver WINDOW w AS (PARTITION BY truck_id ORDER BY event_ts)))
"""


def with_silver(*ctes: str) -> str:
    """``WITH`` clause holding Silver and the given further CTEs."""
    return "WITH " + ",\n".join([SILVER_SQL.strip(), *[c.strip() for c in ctes]])
