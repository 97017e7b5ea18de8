"""Data quality and arrival audits: what Silver rejects or drops, how late pings
arrive, and how every landing file and micro-batch contributed.

A micro-batch is the set of raw rows sharing one ``ingestion_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.ids import near_match_key, truck_id_fault
from fleetlake.functions.time import seconds_between, utc_date
from fleetlake.operators.refine import first_arrival, valid_pings, with_parsed_time, with_reject_reason
from fleetlake.plans.common import silver, with_silver
from fleetlake.sources.tables import RAW_PING_COLUMNS, raw_pings, trucks


def parse_ping_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw event-time text and the UTC instant it denotes (or NULL)."""
    texts = raw_pings(spark, tables_dir).select("event_ts").filter(F.col("event_ts").isNotNull()).distinct()
    return with_parsed_time(texts, "parsed")


def ping_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row Silver rejects, unchanged, with the first rule it fails."""
    r = with_reject_reason(raw_pings(spark, tables_dir))
    return r.filter(F.col("reason").isNotNull()).select(*RAW_PING_COLUMNS, "reason")


def _silver_and_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid = valid_pings(raw)
    return first_arrival(valid), valid


def batch_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch: raw, valid, deduplicated-in-batch and newly inserted rows,
    and the trucks whose Gold row the batch may move."""
    raw = raw_pings(spark, tables_dir)
    checked = with_reject_reason(raw)
    per_batch = checked.groupBy("ingestion_ts").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_rows")
    )
    valid = checked.filter(F.col("reason").isNull())
    deduped = (
        valid.select("ingestion_ts", "truck_id", "parsed_ts").distinct().groupBy("ingestion_ts").agg(
            F.count(F.lit(1)).alias("deduped_rows")
        )
    )
    inserted = (
        first_arrival(valid.withColumnRenamed("event_ts", "event_ts_text").withColumnRenamed("parsed_ts", "event_ts"))
        .groupBy("ingestion_ts")
        .agg(F.count(F.lit(1)).alias("inserted_rows"), F.count_distinct("truck_id").alias("gold_trucks"))
    )
    out = per_batch.join(deduped, "ingestion_ts", "left").join(inserted, "ingestion_ts", "left")
    return out.select(
        "ingestion_ts",
        "raw_rows",
        "valid_rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("deduped_rows", "inserted_rows", "gold_trucks")],
    )


def truck_id_format_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose truck id breaks the canonical form, counted by kind of fault."""
    raw = raw_pings(spark, tables_dir).select("truck_id").withColumn("kind", truck_id_fault(F.col("truck_id")))
    return (
        raw.filter(F.col("kind").isNotNull())
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("truck_id").alias("distinct_ids"))
    )


def lateness_seconds(s: DataFrame) -> DataFrame:
    return s.withColumn("lateness_s", seconds_between(F.col("ingestion_ts"), F.col("event_ts")))


# Lateness buckets: exclusive upper bounds in seconds, in order.
LATENESS_BUCKETS = (
    ("under_5m", 5 * 60),
    ("under_1h", 3600),
    ("under_6h", 6 * 3600),
    ("under_24h", 24 * 3600),
    ("under_72h", 72 * 3600),
)


def lateness_bucket(lateness_s):
    expr = F.when(lateness_s < 0, F.lit("future"))
    for name, bound in LATENESS_BUCKETS:
        expr = expr.when(lateness_s < F.lit(float(bound)), F.lit(name))
    return expr.otherwise(F.lit("older"))


def lateness_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver pings per arrival day and lateness bucket, with trucks and worst lateness."""
    s = lateness_seconds(silver(spark, tables_dir))
    s = s.withColumn("day", utc_date(F.col("ingestion_ts"))).withColumn("bucket", lateness_bucket(F.col("lateness_s")))
    return s.groupBy("day", "bucket").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_distinct("truck_id").alias("trucks"),
        F.max("lateness_s").alias("max_lateness_s"),
    )


def _valid_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_pings(raw_pings(spark, tables_dir)).withColumn(
        "lag_s", seconds_between(F.col("ingestion_ts"), F.col("event_ts"))
    )


def ingestion_lag_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch: least, mean and greatest arrival lag of valid rows, and how many lag over an hour."""
    v = _valid_lag(spark, tables_dir)
    return v.groupBy("ingestion_ts").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.min("lag_s").alias("min_lag_s"),
        F.avg("lag_s").alias("avg_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
        F.count(F.when(F.col("lag_s") > F.lit(3600.0), 1)).alias("over_1h"),
    )


def ingestion_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily 50th, 95th and 99th percentiles of arrival lag (mergeable sketches)."""
    v = _valid_lag(spark, tables_dir).withColumn("day", utc_date(F.col("ingestion_ts")))
    q = F.percentile_approx("lag_s", [0.5, 0.95, 0.99], accuracy)
    agg = v.groupBy("day").agg(F.count(F.lit(1)).alias("valid_rows"), q.alias("_q"))
    return agg.select(
        "day",
        "valid_rows",
        F.col("_q")[0].alias("p50_lag_s"),
        F.col("_q")[1].alias("p95_lag_s"),
        F.col("_q")[2].alias("p99_lag_s"),
    )


def far_future_pings(spark: SparkSession, tables_dir: str, skew_hours: float = 1.0) -> DataFrame:
    """Valid pings dated more than ``skew_hours`` after their arrival, and whether
    each is its truck's newest (so it pins the truck's current position)."""
    s = silver(spark, tables_dir)
    newest = s.groupBy("truck_id").agg(F.max("event_ts").alias("_newest"))
    skew_us = int(skew_hours * 3_600_000_000)
    ahead = s.filter(F.unix_micros("event_ts") > F.unix_micros("ingestion_ts") + F.lit(skew_us))
    return ahead.join(newest, "truck_id").select(
        "truck_id",
        "event_ts",
        "ingestion_ts",
        seconds_between(F.col("event_ts"), F.col("ingestion_ts")).alias("ahead_seconds"),
        (F.col("event_ts") == F.col("_newest")).alias("freezes_gold"),
    )


def unknown_truck_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trucks with valid pings but no dimension row, and the dimension id they
    most likely mean (same after trimming and upper-casing)."""
    dim = trucks(spark, tables_dir).select("truck_id")
    per_truck = (
        silver(spark, tables_dir)
        .groupBy("truck_id")
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
        .join(dim, "truck_id", "left_anti")
    )
    candidates = dim.select(F.col("truck_id").alias("near_match"), near_match_key(F.col("truck_id")).alias("_k"))
    matched = per_truck.withColumn("_k", near_match_key(F.col("truck_id"))).join(candidates, "_k", "left")
    return matched.groupBy("truck_id", "pings", "first_event_ts", "last_event_ts").agg(
        F.min("near_match").alias("near_match")
    )


def newest_before_arrival(s: DataFrame) -> DataFrame:
    """Silver rows with ``newest_before``: the greatest event_ts of the same truck
    among Silver rows that arrived in earlier micro-batches.

    The running maximum runs over a per (truck, batch) summary, one row per batch
    a truck appears in, so a chatty truck never lands in one task whole.
    """
    per_batch = s.groupBy("truck_id", "ingestion_ts").agg(F.max("event_ts").alias("_batch_max"))
    w = Window.partitionBy("truck_id").orderBy("ingestion_ts").rowsBetween(Window.unboundedPreceding, -1)
    before = per_batch.select("truck_id", "ingestion_ts", F.max("_batch_max").over(w).alias("newest_before"))
    return s.join(before, ["truck_id", "ingestion_ts"])


def late_pings(s: DataFrame) -> DataFrame:
    n = newest_before_arrival(s)
    return n.filter(F.col("newest_before") > F.col("event_ts")).select(
        "truck_id",
        "event_ts",
        "ingestion_ts",
        "newest_before",
        seconds_between(F.col("newest_before"), F.col("event_ts")).alias("behind_seconds"),
    )


def late_ping_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver pings that arrived after a newer ping of the same truck had arrived."""
    return late_pings(silver(spark, tables_dir))


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truck-instants sent more than once with differing coordinates, and the
    coordinates Silver kept (the first arrival's)."""
    v = valid_pings(raw_pings(spark, tables_dir))
    kept = F.min_by(
        F.struct("latitude", "longitude"), F.struct("ingestion_ts", "source_file", "latitude", "longitude")
    )
    g = v.groupBy("truck_id", "event_ts").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("latitude", "longitude").alias("versions"),
        F.count_distinct("event_ts_text").alias("spellings"),
        kept.alias("_kept"),
    )
    return g.filter(F.col("versions") >= 2).select(
        "truck_id",
        "event_ts",
        "copies",
        "versions",
        "spellings",
        F.col("_kept.latitude").alias("kept_latitude"),
        F.col("_kept.longitude").alias("kept_longitude"),
    )


def _file_counts(raw: DataFrame) -> DataFrame:
    checked = with_reject_reason(raw)
    return checked.groupBy("source_file").agg(
        F.min("ingestion_ts").alias("first_ingestion_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("invalid_rows"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_rows"),
    )


def source_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: raw, invalid, duplicate and kept rows (rows = invalid + duplicate + kept)."""
    raw = raw_pings(spark, tables_dir)
    kept = silver(spark, tables_dir).groupBy("source_file").agg(F.count(F.lit(1)).alias("kept_rows"))
    f = _file_counts(raw).join(kept, "source_file", "left").withColumn(
        "kept_rows", F.coalesce(F.col("kept_rows"), F.lit(0)).cast("long")
    )
    return f.select(
        "source_file",
        "first_ingestion_ts",
        "rows",
        "invalid_rows",
        (F.col("valid_rows") - F.col("kept_rows")).alias("duplicate_rows"),
        "kept_rows",
    )


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files with valid pings that added nothing to Silver, and how many earlier
    files their pings came from."""
    raw = raw_pings(spark, tables_dir)
    s, valid = _silver_and_valid(raw)
    files = _file_counts(raw).filter(F.col("valid_rows") > 0).join(
        s.select("source_file").distinct(), "source_file", "left_anti"
    )
    keys = valid.join(files.select("source_file"), "source_file", "left_semi").select(
        "source_file", "truck_id", "event_ts"
    )
    origins = (
        keys.join(s.select("truck_id", "event_ts", F.col("source_file").alias("origin_file")), ["truck_id", "event_ts"])
        .groupBy("source_file")
        .agg(F.count_distinct("origin_file").alias("origin_files"))
    )
    return files.join(origins, "source_file", "left").select(
        "source_file",
        "first_ingestion_ts",
        "valid_rows",
        F.coalesce(F.col("origin_files"), F.lit(0)).cast("long").alias("origin_files"),
    )


def daily_fleet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per arrival day: raw, rejected, duplicate, new and late pings, and trucks."""
    raw = raw_pings(spark, tables_dir)
    s = silver(spark, tables_dir)
    checked = with_reject_reason(raw).withColumn("day", utc_date(F.col("ingestion_ts")))
    per_day = checked.groupBy("day").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("_valid"),
    )
    flagged = newest_before_arrival(s).withColumn("day", utc_date(F.col("ingestion_ts")))
    new = flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("new_pings"),
        F.count(F.when(F.col("newest_before") > F.col("event_ts"), 1)).alias("late_pings"),
        F.count_distinct("truck_id").alias("trucks"),
    )
    out = per_day.join(new, "day", "left")
    new_pings = F.coalesce(F.col("new_pings"), F.lit(0)).cast("long")
    return out.select(
        "day",
        "raw_rows",
        "rejected",
        (F.col("_valid") - new_pings).alias("duplicates"),
        new_pings.alias("new_pings"),
        F.coalesce(F.col("late_pings"), F.lit(0)).cast("long").alias("late_pings"),
        F.coalesce(F.col("trucks"), F.lit(0)).cast("long").alias("trucks"),
    )


def stratified_ping_sample(spark: SparkSession, tables_dir: str, per_truck: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of up to ``per_truck`` Silver pings per truck.

    Rows are ranked by a seeded hash of their key, i.e. a fixed random
    permutation; keeping the first ``per_truck`` is a uniform sample without
    replacement, and the top-k runs partially before the shuffle.
    """
    s = silver(spark, tables_dir).select("truck_id", "event_ts", "latitude", "longitude")
    order = F.xxhash64(F.lit(seed), F.col("truck_id"), F.col("event_ts"))
    w = Window.partitionBy("truck_id").orderBy(order, F.col("event_ts"))
    return s.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= per_truck).drop("_r")


# DuckDB statements of the same results, over views raw_pings and trucks.
PARSE_PING_TIME_SQL = with_silver() + """
SELECT DISTINCT event_ts, parsed_ts AS parsed FROM parsed WHERE event_ts IS NOT NULL
"""

_REASON_SQL = """
reasons AS (
  SELECT *, CASE
    WHEN truck_id IS NULL THEN 'missing_truck_id'
    WHEN parsed_ts IS NULL THEN 'bad_event_ts'
    WHEN latitude IS NULL OR isnan(latitude) OR latitude NOT BETWEEN -90 AND 90 THEN 'bad_latitude'
    WHEN longitude IS NULL OR isnan(longitude) OR longitude NOT BETWEEN -180 AND 180 THEN 'bad_longitude'
  END AS reason
  FROM parsed)
"""

PING_QUARANTINE_SQL = with_silver(_REASON_SQL) + """
SELECT truck_id, latitude, longitude, event_ts, ingestion_ts, source_file, reason FROM reasons WHERE reason IS NOT NULL
"""

BATCH_ROW_COUNTS_SQL = with_silver() + """
, b AS (SELECT ingestion_ts, count(*) AS raw_rows, count(*) FILTER (WHERE is_valid) AS valid_rows
        FROM checked GROUP BY ingestion_ts),
d AS (SELECT ingestion_ts, count(DISTINCT (truck_id, parsed_ts)) AS deduped_rows FROM valid GROUP BY ingestion_ts),
i AS (SELECT ingestion_ts, count(*) AS inserted_rows, count(DISTINCT truck_id) AS gold_trucks FROM silver GROUP BY ingestion_ts)
SELECT b.ingestion_ts, raw_rows, valid_rows, coalesce(deduped_rows, 0) AS deduped_rows,
  coalesce(inserted_rows, 0) AS inserted_rows, coalesce(gold_trucks, 0) AS gold_trucks
FROM b LEFT JOIN d USING (ingestion_ts) LEFT JOIN i USING (ingestion_ts)
"""

TRUCK_ID_FORMAT_ANOMALIES_SQL = r"""
WITH k AS (
  SELECT truck_id, CASE
    WHEN truck_id IS NULL THEN 'null'
    WHEN truck_id = '' THEN 'empty'
    WHEN truck_id <> regexp_replace(truck_id, '^\s+|\s+$', '', 'g') THEN 'padded'
    WHEN regexp_matches(truck_id, '^TRK-[0-9]{8}$') THEN NULL
    WHEN regexp_matches(upper(truck_id), '^TRK-[0-9]{8}$') THEN 'lower_case'
    ELSE 'other' END AS kind
  FROM raw_pings)
SELECT kind, count(*) AS rows, count(DISTINCT truck_id) AS distinct_ids FROM k WHERE kind IS NOT NULL GROUP BY kind
"""

LATENESS_HISTOGRAM_SQL = with_silver() + """
, l AS (SELECT *, (epoch_us(ingestion_ts) - epoch_us(event_ts)) / 1e6 AS lateness_s FROM silver)
SELECT CAST(timezone('UTC', ingestion_ts) AS DATE) AS day,
  CASE WHEN lateness_s < 0 THEN 'future' WHEN lateness_s < 300 THEN 'under_5m' WHEN lateness_s < 3600 THEN 'under_1h'
       WHEN lateness_s < 21600 THEN 'under_6h' WHEN lateness_s < 86400 THEN 'under_24h'
       WHEN lateness_s < 259200 THEN 'under_72h' ELSE 'older' END AS bucket,
  count(*) AS pings, count(DISTINCT truck_id) AS trucks, max(lateness_s) AS max_lateness_s
FROM l GROUP BY ALL
"""

INGESTION_LAG_BY_BATCH_SQL = with_silver() + """
, l AS (SELECT *, (epoch_us(ingestion_ts) - epoch_us(parsed_ts)) / 1e6 AS lag_s FROM valid)
SELECT ingestion_ts, count(*) AS valid_rows, min(lag_s) AS min_lag_s, avg(lag_s) AS avg_lag_s,
  max(lag_s) AS max_lag_s, count(*) FILTER (WHERE lag_s > 3600) AS over_1h
FROM l GROUP BY ingestion_ts
"""

FAR_FUTURE_PINGS_SQL = with_silver() + """
, m AS (SELECT truck_id, max(event_ts) AS newest FROM silver GROUP BY truck_id)
SELECT s.truck_id, s.event_ts, s.ingestion_ts, (epoch_us(s.event_ts) - epoch_us(s.ingestion_ts)) / 1e6 AS ahead_seconds,
  s.event_ts = m.newest AS freezes_gold
FROM silver s JOIN m USING (truck_id) WHERE s.event_ts > s.ingestion_ts + INTERVAL 1 HOUR
"""

UNKNOWN_TRUCK_REPORT_SQL = with_silver() + """
SELECT s.truck_id, count(*) AS pings, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
  (SELECT min(t.truck_id) FROM trucks t WHERE upper(trim(t.truck_id)) = upper(trim(s.truck_id))) AS near_match
FROM silver s WHERE NOT EXISTS (SELECT 1 FROM trucks t WHERE t.truck_id = s.truck_id)
GROUP BY s.truck_id
"""

_LATE_SQL = """
late AS (
  SELECT s.*, (SELECT max(o.event_ts) FROM silver o WHERE o.truck_id = s.truck_id AND o.ingestion_ts < s.ingestion_ts)
    AS newest_before
  FROM silver s)
"""

LATE_PING_REPORT_SQL = with_silver(_LATE_SQL) + """
SELECT truck_id, event_ts, ingestion_ts, newest_before,
  (epoch_us(newest_before) - epoch_us(event_ts)) / 1e6 AS behind_seconds
FROM late WHERE newest_before > event_ts
"""

DUPLICATE_CONFLICTS_SQL = with_silver() + """
, g AS (SELECT truck_id, parsed_ts AS event_ts, count(*) AS copies, count(DISTINCT (latitude, longitude)) AS versions,
          count(DISTINCT event_ts) AS spellings FROM valid GROUP BY truck_id, parsed_ts)
SELECT g.*, s.latitude AS kept_latitude, s.longitude AS kept_longitude
FROM g JOIN silver s USING (truck_id, event_ts) WHERE versions >= 2
"""

SOURCE_FILE_AUDIT_SQL = with_silver() + """
, f AS (SELECT source_file, min(ingestion_ts) AS first_ingestion_ts, count(*) AS rows,
          count(*) FILTER (WHERE NOT is_valid) AS invalid_rows, count(*) FILTER (WHERE is_valid) AS valid_rows
        FROM checked GROUP BY source_file),
k AS (SELECT source_file, count(*) AS kept_rows FROM silver GROUP BY source_file)
SELECT f.source_file, first_ingestion_ts, rows, invalid_rows, valid_rows - coalesce(kept_rows, 0) AS duplicate_rows,
  coalesce(kept_rows, 0) AS kept_rows
FROM f LEFT JOIN k USING (source_file)
"""

REDELIVERED_FILES_SQL = with_silver() + """
, f AS (SELECT source_file, min(ingestion_ts) AS first_ingestion_ts, count(*) FILTER (WHERE is_valid) AS valid_rows
        FROM checked GROUP BY source_file)
SELECT f.source_file, f.first_ingestion_ts, f.valid_rows,
  (SELECT count(DISTINCT s.source_file) FROM valid v JOIN silver s ON s.truck_id = v.truck_id AND s.event_ts = v.parsed_ts
   WHERE v.source_file = f.source_file) AS origin_files
FROM f WHERE f.valid_rows > 0 AND NOT EXISTS (SELECT 1 FROM silver s WHERE s.source_file = f.source_file)
"""

DAILY_FLEET_SUMMARY_SQL = with_silver(_LATE_SQL) + """
, r AS (SELECT CAST(timezone('UTC', ingestion_ts) AS DATE) AS day, count(*) AS raw_rows,
          count(*) FILTER (WHERE NOT is_valid) AS rejected, count(*) FILTER (WHERE is_valid) AS valid_rows
        FROM checked GROUP BY ALL),
n AS (SELECT CAST(timezone('UTC', ingestion_ts) AS DATE) AS day, count(*) AS new_pings,
          count(*) FILTER (WHERE newest_before > event_ts) AS late_pings, count(DISTINCT truck_id) AS trucks
      FROM late GROUP BY ALL)
SELECT r.day, raw_rows, rejected, valid_rows - coalesce(new_pings, 0) AS duplicates, coalesce(new_pings, 0) AS new_pings,
  coalesce(late_pings, 0) AS late_pings, coalesce(trucks, 0) AS trucks
FROM r LEFT JOIN n USING (day)
"""


def silver_rebuild_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rebuilt from the whole raw table in one batch run.

    It equals what the Silver stream builds: the first-arrival order is total
    (ingestion_ts, source_file, latitude, longitude), so batching does not
    change which copy survives.
    """
    return silver(spark, tables_dir)


SILVER_REBUILD_BATCH_SQL = with_silver() + "SELECT * FROM silver"
