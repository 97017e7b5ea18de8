import pytest

from fleetlake.plans import quality, volume
from tests.oracle import assert_matches_sql

CASES = [
    (volume.hourly_ping_volume_by_region, volume.HOURLY_PING_VOLUME_BY_REGION_SQL),
    (volume.position_grid_heatmap, volume.POSITION_GRID_HEATMAP_SQL),
    (volume.region_depot_rollup, volume.REGION_DEPOT_ROLLUP_SQL),
    (volume.approx_heavy_hitter_trucks, volume.APPROX_HEAVY_HITTER_TRUCKS_SQL),
    (volume.regional_coverage_gaps, volume.REGIONAL_COVERAGE_GAPS_SQL),
    (volume.ping_rate_anomalies, volume.PING_RATE_ANOMALIES_SQL),
    (volume.truck_first_last_seen, volume.TRUCK_FIRST_LAST_SEEN_SQL),
    (quality.parse_ping_time, quality.PARSE_PING_TIME_SQL),
    (quality.ping_quarantine, quality.PING_QUARANTINE_SQL),
    (quality.batch_row_counts, quality.BATCH_ROW_COUNTS_SQL),
    (quality.truck_id_format_anomalies, quality.TRUCK_ID_FORMAT_ANOMALIES_SQL),
    (quality.lateness_histogram, quality.LATENESS_HISTOGRAM_SQL),
    (quality.ingestion_lag_by_batch, quality.INGESTION_LAG_BY_BATCH_SQL),
    (quality.far_future_pings, quality.FAR_FUTURE_PINGS_SQL),
    (quality.unknown_truck_report, quality.UNKNOWN_TRUCK_REPORT_SQL),
    (quality.late_ping_report, quality.LATE_PING_REPORT_SQL),
    (quality.duplicate_conflicts, quality.DUPLICATE_CONFLICTS_SQL),
    (quality.source_file_audit, quality.SOURCE_FILE_AUDIT_SQL),
    (quality.redelivered_files, quality.REDELIVERED_FILES_SQL),
    (quality.daily_fleet_summary, quality.DAILY_FLEET_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(query(spark, tables_dir), tables_dir, sql)
