"""Ordered scans over each key's time series that stay parallel under skew.

A plain ``Window.partitionBy(truck)`` puts a whole truck in one task, and one
chatty device may send a large share of all pings.  These scans partition by
(key, time bucket) instead, then stitch bucket boundaries from a small summary
(one row per key and occupied bucket), so no task ever holds one key's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.time import MICROS_PER_HOUR

DEFAULT_BUCKET_MICROS = MICROS_PER_HOUR
# Column holding the time bucket of ``event_ts``.  A DataFrame that already has it
# (and is hash-partitioned by key and bucket) is scanned without a new shuffle.
SCAN_BUCKET = "_scan_bucket"
_BUCKET = SCAN_BUCKET


def bucket_of(ts, bucket_micros: int = DEFAULT_BUCKET_MICROS):
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, F.lit(bucket_micros))) / F.lit(bucket_micros)).cast("long")


def _with_bucket(df: DataFrame, order_by: str, bucket_micros: int) -> DataFrame:
    if order_by == "event_ts" and SCAN_BUCKET in df.columns:
        return df
    us = F.unix_micros(F.col(order_by))
    return df.withColumn(_BUCKET, (us - F.pmod(us, F.lit(bucket_micros))) / F.lit(bucket_micros)).withColumn(
        _BUCKET, F.col(_BUCKET).cast("long")
    )


def with_previous(
    df: DataFrame,
    key: str,
    order_by: str,
    columns: Sequence[str],
    prefix: str = "prev_",
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Add ``prefix + c`` for ``order_by`` and each of ``columns``: the values of
    the previous row of the same key in ``order_by`` order (NULL for the first).

    ``order_by`` must be non-NULL and unique within a key.
    """
    cols = [order_by, *[c for c in columns if c != order_by]]
    d = _with_bucket(df, order_by, bucket_micros)
    w = Window.partitionBy(key, _BUCKET).orderBy(order_by)
    lagged = d.select("*", *[F.lag(c).over(w).alias(f"_in_{c}") for c in cols])

    # The summary reads the windowed rows, already partitioned by (key, bucket).
    last = lagged.groupBy(key, _BUCKET).agg(F.max_by(F.struct(*cols), F.col(order_by)).alias("_last"))
    carry = last.select(
        key, _BUCKET, F.lag("_last").over(Window.partitionBy(key).orderBy(_BUCKET)).alias("_carry")
    )
    joined = lagged.join(carry, [key, _BUCKET], "left")
    first_in_bucket = F.col(f"_in_{order_by}").isNull()
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(first_in_bucket, F.col(f"_carry.{c}")).otherwise(F.col(f"_in_{c}")).alias(prefix + c)
            for c in cols
        ],
    )
    return out


def with_running_max(
    df: DataFrame,
    key: str,
    order_by: str,
    value: str,
    output: str,
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Add ``output``: the greatest non-NULL ``value`` over the key's rows up to
    and including the current one in ``order_by`` order."""
    d = _with_bucket(df, order_by, bucket_micros)
    w = Window.partitionBy(key, _BUCKET).orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = d.withColumn("_local_max", F.max(value).over(w))
    per_bucket = local.groupBy(key, _BUCKET).agg(F.max(value).alias("_bucket_max"))
    before = per_bucket.select(
        key,
        _BUCKET,
        F.max("_bucket_max")
        .over(Window.partitionBy(key).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    joined = local.join(before, [key, _BUCKET], "left")
    return joined.select(*[F.col(c) for c in df.columns], F.greatest("_local_max", "_before").alias(output))


def within_spans(df: DataFrame, spans: DataFrame, keys: Sequence[str], inside: Column) -> DataFrame:
    """Rows of ``df`` joined to the ``spans`` of their key (``lo`` to ``hi``) for which ``inside`` holds.

    A span meets only the rows of the hours it reaches into, so a key with many
    rows and many spans does not compare each with each.  The result keeps the hour
    of ``event_ts`` as its scan bucket.
    """
    hours = F.explode(F.sequence(bucket_of(F.col("lo")), bucket_of(F.col("hi"))))
    by_hour = spans.withColumn(SCAN_BUCKET, hours)
    return _with_bucket(df, "event_ts", DEFAULT_BUCKET_MICROS).join(by_hour, [*keys, SCAN_BUCKET]).where(inside)
