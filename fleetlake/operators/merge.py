"""Table merges expressed as relational operations (no MERGE statement needed).

Each returns the rows to write; the caller appends or replaces.  All three are
idempotent: merging the same source twice gives the same table as merging it once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def new_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is absent from the target (insert-only merge)."""
    return source.join(target.select(*keys), list(keys), "left_anti")


def newer_wins(target: DataFrame, source: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """The merged table when a source row replaces the target row of its key only
    if its ``order_by`` is strictly greater; unseen keys are inserted.

    ``source`` must hold one row per key.  On equal order the target row stays.
    """
    cols = target.columns
    both = target.select(*cols, F.lit(0).alias("_from_source")).unionByName(
        source.select(*cols, F.lit(1).alias("_from_source"))
    )
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc_nulls_last(), F.col("_from_source").asc())
    ranked = both.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1")
    return ranked.drop("_rank")
