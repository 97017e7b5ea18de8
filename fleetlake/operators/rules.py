"""How many rows of the tables break which rule, each table read once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.time import parse_event_time


def _outside(degrees: str, limit: float) -> Column:
    """NULL, NaN or beyond the limit on either side."""
    return F.col(degrees).isNull() | F.isnan(degrees) | ~F.col(degrees).between(-limit, limit)


def count_broken(rows: DataFrame, table: str, instant: Column, key: list[str], more: dict[str, Column] | None = None) -> DataFrame:
    """``table_name``, ``rule``, ``rows`` and ``violations`` for each rule on a table of positions.

    ``instant`` is the event time as a timestamp, and ``key`` says which of
    ``truck_id`` and ``instant`` no two rows may share; a key with a NULL part
    is no repeat.  ``more`` adds rules of the table's own.  Violations are first
    counted within each truck and instant, so the rows are shuffled once, already
    summed up.
    """
    rules = {
        "missing_truck_id": F.col("truck_id").isNull(),
        "bad_event_ts": F.col("instant").isNull(),
        "bad_latitude": _outside("latitude", 90.0),
        "bad_longitude": _outside("longitude", 180.0),
        **(more or {}),
    }
    per_key = rows.withColumn("instant", instant).groupBy(*key).agg(
        F.count("*").alias("rows"), *[F.count_if(broken).alias(rule) for rule, broken in rules.items()]
    )
    whole = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    totals = per_key.agg(
        F.sum("rows").alias("rows"), F.sum(F.when(whole, F.col("rows") - 1)).alias("repeated_key"), *[F.sum(r).alias(r) for r in rules]
    )
    found = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(r, F.lit(0)).alias("violations")) for r in [*rules, "repeated_key"]]))
    return totals.select(F.coalesce("rows", F.lit(0)).alias("rows"), found.alias("f")).select(
        F.lit(table).alias("table_name"), "f.rule", "rows", "f.violations"
    )


def broken_rules(bronze: DataFrame, silver: DataFrame, gold: DataFrame, trucks: DataFrame) -> DataFrame:
    """The rules of all three tables.

    Bronze shows what devices send; anything in Silver, or a Gold row that is
    ``outdated`` by a newer Silver ping, shows a stage that failed.
    """
    newest = silver.groupBy("truck_id").agg(F.max("event_ts").alias("newest"))
    known = trucks.select("truck_id", F.lit(True).alias("known")).distinct()
    held = gold.join(newest, "truck_id", "left").join(known, "truck_id", "left")
    own = {"unknown_truck": F.col("known").isNull(), "outdated": F.coalesce(F.col("newest") > F.col("event_ts"), F.lit(False))}
    reports = [
        count_broken(bronze, "bronze_pings", parse_event_time(F.col("event_ts")), ["truck_id", "instant"]),
        count_broken(silver, "silver_pings", F.col("event_ts"), ["truck_id", "instant"]),
        count_broken(held, "gold_truck_positions", F.col("event_ts"), ["truck_id"], own),
    ]
    return reduce(DataFrame.unionByName, reports)
