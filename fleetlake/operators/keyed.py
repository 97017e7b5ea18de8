"""Per-key reductions and dimension enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """Keep the row with the greatest ``order_by`` per key.

    ``row_number() = 1`` lets Catalyst insert a WindowGroupLimit on both sides of
    the shuffle, so a key with many rows ships only its local winners.
    """
    order = [F.col(order_by).desc()] + [F.col(c).asc_nulls_first() for c in tie_break]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_latest_rank", F.row_number().over(w)).filter("_latest_rank = 1").drop("_latest_rank")


def enrich(df: DataFrame, dim: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Left-join dimension attributes on an exactly equal key.

    No broadcast hint: the planner broadcasts the dimension only when its size
    estimate is under ``spark.sql.autoBroadcastJoinThreshold`` and AQE can switch
    to a broadcast at run time from measured sizes; otherwise it shuffles.
    """
    return df.join(dim.select(key, *attributes), on=key, how="left")
