"""Physical-plan properties the queries rely on at scale."""

from fleetlake.plans import positions, quality, volume


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_positions_limit_before_shuffle(spark, sf001):
    p = plan_text(positions.where_is_each_truck(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p


def test_arrival_cut_reaches_the_scan(spark, sf001):
    p = plan_text(positions.gold_as_of_arrival(spark, sf001))
    assert "PushedFilters: [IsNotNull(ingestion_ts), LessThanOrEqual(ingestion_ts" in p


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan_text(quality.truck_id_format_anomalies(spark, sf001))
    assert "ReadSchema: struct<truck_id:string>" in p


def test_aggregates_combine_before_shuffle(spark, sf001):
    p = plan_text(volume.hourly_ping_volume_by_region(spark, sf001))
    assert "partial_count" in p
