"""Numbering the rows of groups that no task has to hold whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import cut_lineage


def numbered(rows: DataFrame, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` (from 0, by ``order``) in their group and the ``group_rows`` in it.

    The rows are dealt out by ranges of group and order, so that a group of any
    size spreads over many tasks.  Each counts its own part; what stands before a
    part is a running sum over one row for each group and part.  Nulls come
    first, in a group of their own.  Rows that are equal in ``order`` are
    numbered in any way.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = cut_lineage(rows)  # Spark looks at them twice, first to choose the ranges
    dealt = cut_lineage(rows.repartitionByRange(parts, *groups, *order).withColumn("_part", F.spark_partition_id()))
    whole = Window.partitionBy(*groups)
    before = dealt.groupBy(*groups, "_part").count().select(
        *[F.col(g).alias(f"_{g}") for g in groups],
        F.col("_part").alias("_in"),
        (F.sum("count").over(whole.orderBy("_part")) - F.col("count")).alias("_before"),
        F.sum("count").over(whole).alias("group_rows"),
    )
    inner = Window.partitionBy(*groups, "_part").orderBy(*order)
    same = F.col("_part") == F.col("_in")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    return (
        dealt.withColumn("_inner", F.row_number().over(inner) - 1)
        .join(before, same)
        .withColumn("place", F.col("_before") + F.col("_inner"))
        .select(*rows.columns, "place", "group_rows")
    )
