"""Duty periods: what drivers drove between long rests, whatever the truck."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
#: Length of the slices of time that a driver's legs are summed up in.
SLICE = MICROS_PER_HOUR // 6


def duty_periods(drives: DataFrame, rest_hours: float = 10.0) -> DataFrame:
    """One row per driver and duty period from legs driven (``driver``, ``truck_id``, ``start``, ``end``).

    A period ends where no leg of the driver covers the next ``rest_hours``.
    ``driving_hours`` counts time covered by several legs once.  Legs are cut at
    the borders of ten-minute slices and merged within each, so a name that very
    many drivers share is spread over many tasks; periods are then found on one
    row for each driver and slice.  Names compare exactly; a null name is left out.
    """
    start, end = F.unix_micros("start"), F.unix_micros("end")
    cut = drives.where(F.col("driver").isNotNull()).select("driver", "truck_id", start.alias("s"), end.alias("e"))
    # An end on a border belongs to the slice before it.
    slices = F.sequence(F.floor(F.col("s") / SLICE), F.greatest(F.floor((F.col("e") - 1) / SLICE), F.floor(F.col("s") / SLICE)))
    cut = cut.withColumn("slice", F.explode(slices)).select(
        "driver", "truck_id", "slice", F.greatest("s", F.col("slice") * SLICE).alias("s"), F.least("e", (F.col("slice") + 1) * SLICE).alias("e")
    )
    before = Window.partitionBy("driver", "slice").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.col("e") - F.greatest("s", F.least("e", F.coalesce(F.max("e").over(before), F.col("s"))))
    per_slice = cut.withColumn("covered", covered).groupBy("driver", "slice").agg(
        F.min("s").alias("s"), F.max("e").alias("e"), F.sum("covered").alias("covered"), F.collect_set("truck_id").alias("trucks")
    )
    by_time = Window.partitionBy("driver").orderBy("slice")
    last_end = F.max("e").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    rested = last_end.isNull() | (F.col("s") - last_end >= F.lit(int(rest_hours * MICROS_PER_HOUR)))
    periods = per_slice.withColumn("opens", F.when(rested, F.col("s"))).withColumn("period", F.max("opens").over(by_time))
    times = periods.groupBy("driver", "period").agg(F.max("e").alias("e"), (F.sum("covered") / F.lit(float(MICROS_PER_HOUR))).alias("driving_hours"))
    trucks = periods.select("driver", "period", F.explode("trucks").alias("truck")).distinct().groupBy("driver", "period").agg(F.count("*").alias("trucks"))
    return times.join(trucks, ["driver", "period"]).select(
        "driver", F.timestamp_micros("period").alias("duty_start"), F.timestamp_micros("e").alias("duty_end"), "driving_hours", "trucks"
    )
