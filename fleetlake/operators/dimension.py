"""Truck dimension maintenance: roster loads, upserts and version history.

A roster load is a full attribute set for some trucks.  Within a load, exact
repeats count once and a truck carrying two different rows is rejected from that
load (it keeps its prior state).  Accepted rows overwrite all attributes of the
truck, NULLs included, or insert it; nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.sources.tables import TRUCK_ATTRIBUTES, TRUCK_COLUMNS


def same_attributes(left: str, right: str, attributes: Sequence[str] = TRUCK_ATTRIBUTES) -> Column:
    """NULL-safe equality of every attribute between two aliased row structs."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in attributes])


def load_conflicts(loads: DataFrame, key: str = "truck_id") -> DataFrame:
    """Per (load_id, key) with two or more distinct rows: ``versions`` (distinct
    rows, NULLs equal) and ``copies`` (all rows)."""
    distinct_rows = loads.distinct().groupBy("load_id", key).agg(F.count(F.lit(1)).alias("versions"))
    copies = loads.groupBy("load_id", key).agg(F.count(F.lit(1)).alias("copies"))
    return distinct_rows.filter(F.col("versions") >= 2).join(copies, ["load_id", key])


def rejected_load_rows(loads: DataFrame, key: str = "truck_id") -> DataFrame:
    """The distinct rows of keys that carry two or more of them in one load, each with its ``copies``."""
    rows = loads.groupBy(*loads.columns).agg(F.count(F.lit(1)).alias("copies"))
    versions = F.count(F.lit(1)).over(Window.partitionBy("load_id", key))
    return rows.withColumn("_versions", versions).filter("_versions >= 2").drop("_versions")


def accepted_load_rows(loads: DataFrame, key: str = "truck_id") -> DataFrame:
    """The rows each load applies: exact repeats once, conflicting keys dropped."""
    d = loads.distinct()
    w = Window.partitionBy("load_id", key)
    return d.withColumn("_n", F.count(F.lit(1)).over(w)).filter(F.col("_n") == 1).drop("_n")


def upsert(target: DataFrame, source: DataFrame, key: str = "truck_id") -> DataFrame:
    """Rows of ``source`` replace the target rows of the same key; the rest of the
    target is kept.  ``source`` must hold one row per key."""
    cols = target.columns
    return target.join(source.select(key), key, "left_anti").unionByName(source.select(*cols))


def apply_load(dim: DataFrame, load: DataFrame, key: str = "truck_id") -> DataFrame:
    """The dimension after one roster load.  Applying the same load again gives
    the same dimension, since accepted rows simply overwrite."""
    return upsert(dim, accepted_load_rows(load, key).select(*TRUCK_COLUMNS), key)


def dimension_after(trucks: DataFrame, loads: DataFrame, up_to_load=None, key: str = "truck_id") -> DataFrame:
    """The dimension after applying loads 1..``up_to_load`` (all when None) in order.

    Folding upserts in load order leaves, per truck, its accepted row of the
    latest load, or its initial row; computing that directly takes one shuffle
    instead of one per load.
    """
    acc = accepted_load_rows(loads, key)
    if up_to_load is not None:
        acc = acc.filter(F.col("load_id") <= F.lit(up_to_load))
    w = Window.partitionBy(key).orderBy(F.col("load_id").desc())
    latest = acc.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(*TRUCK_COLUMNS)
    return upsert(trucks.select(*TRUCK_COLUMNS), latest, key)


def version_history(trucks: DataFrame, loads: DataFrame, key: str = "truck_id") -> DataFrame:
    """Type-2 history: one row per truck version with ``valid_from`` (NULL for
    the initial dimension), ``valid_to`` (NULL for the current one) and
    ``is_current``.  A load starts a version only when it changes an attribute.

    Each truck has at most one state per load, so the per-truck window holds at
    most (loads + 1) rows whatever the data size.
    """
    initial = trucks.select(
        key, F.lit(0).cast("long").alias("_seq"), F.lit(None).cast("timestamp").alias("valid_from"), *TRUCK_ATTRIBUTES
    )
    changes = accepted_load_rows(loads, key).select(
        key, F.col("load_id").cast("long").alias("_seq"), F.col("loaded_at").alias("valid_from"), *TRUCK_ATTRIBUTES
    )
    states = initial.unionByName(changes)
    w = Window.partitionBy(key).orderBy("_seq")
    prev = F.lag(F.struct(*TRUCK_ATTRIBUTES)).over(w)
    flagged = states.withColumn("_prev", prev).withColumn("_cur", F.struct(*TRUCK_ATTRIBUTES))
    versions = flagged.filter(F.col("_prev").isNull() | ~same_attributes("_prev", "_cur")).drop("_prev", "_cur")
    return versions.select(
        key,
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        *TRUCK_ATTRIBUTES,
    ).withColumn("is_current", F.col("valid_to").isNull())


def as_of_version(facts: DataFrame, history: DataFrame, ts: str, key: str = "truck_id") -> DataFrame:
    """Attach the attributes of the history version of the same key valid at
    ``ts`` (valid_from <= ts < valid_to, NULL bounds open); NULL when none.

    An equi-join on the key with the interval as a join condition: each key has
    few versions, and AQE splits a skewed key's partitions.
    """
    h = history.select(key, "valid_from", "valid_to", *[F.col(c).alias(f"_v_{c}") for c in TRUCK_ATTRIBUTES])
    cond = (
        (facts[key] == h[key])
        & (h["valid_from"].isNull() | (h["valid_from"] <= facts[ts]))
        & (h["valid_to"].isNull() | (facts[ts] < h["valid_to"]))
    )
    joined = facts.join(h, cond, "left")
    return joined.select(
        *[facts[c] for c in facts.columns], *[F.col(f"_v_{c}").alias(c) for c in TRUCK_ATTRIBUTES]
    )
