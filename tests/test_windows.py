"""Windows under a watermark, on pings made up for the test."""

import datetime as dt

from fleetlake.streaming.bronze import BRONZE_SCHEMA
from fleetlake.streaming.layout import Environment
from fleetlake.streaming.windows import read_watermarked_counts, run_watermarked_counts


def test_closed_windows_late_pings_and_pings_dated_ahead(spark, scratch_dir):
    env, table = Environment(scratch_dir), scratch_dir + "/tables/closed"

    def arrive(hour: int, *times: str) -> None:
        at = dt.datetime(2026, 3, 2, hour, tzinfo=dt.timezone.utc)
        rows = [("A", 1.0, 2.0, f"2026-03-02T{t}:00Z" if len(t) == 5 else t, at, "f") for t in times]
        spark.createDataFrame(rows, BRONZE_SCHEMA).write.mode("append").parquet(env.bronze)
        run_watermarked_counts(spark, env, table, max_files_per_trigger=100)

    arrive(10, "09:51", "09:52", "09:52", "2031-01-01T00:00:00Z", "11:05")
    arrive(13, "12:55", "2031-01-01T00:00:00Z", "2031-01-01T00:03:00+00:00")
    arrive(14, "09:53", "14:05")  # 09:53 is later than the watermark allows
    found = {(r["window_start"].strftime("%Y %H:%M"), r["pings"], r["dated_ahead"]) for r in read_watermarked_counts(spark, table).collect()}
    assert found == {("2026 09:50", 2, False), ("2026 11:00", 1, True), ("2031 00:00", 2, True), ("2026 12:50", 1, False)}
