"""Trip jobs against independent DuckDB statements of what they return."""

import pytest
from helpers import assert_same_rows, duck_rows

from rivulet.plans import trip_oracles as sql
from rivulet.plans import specs, trips

CASES = [
    (trips.trip_message_parse, sql.MESSAGE_PARSE_SQL),
    (trips.trip_timestamp_cast, sql.TIMESTAMP_CAST_SQL),
    (trips.trip_duration_enrich, sql.DURATION_SQL),
    (trips.trip_positive_filter, sql.POSITIVE_FILTER_SQL),
    (trips.trip_window_metrics_batch, sql.WINDOW_METRICS_SQL),
    (trips.trip_window_stats, sql.WINDOW_STATS_SQL),
    (trips.trip_hour_of_day_profile, sql.HOUR_OF_DAY_SQL),
    (trips.trip_rate_payment_summary, sql.RATE_PAYMENT_SQL),
    (trips.trip_negative_duration_audit, sql.NEGATIVE_DURATION_SQL),
    (trips.trip_tip_coverage, sql.TIP_COVERAGE_SQL),
    (trips.trip_source_offsets, sql.SOURCE_OFFSETS_SQL),
    (trips.trip_parse_quality_report, sql.PARSE_QUALITY_SQL),
    (trips.trip_late_arrivals, sql.LATE_ARRIVALS_SQL),
    (specs.trip_awkward_rules_product, sql.AWKWARD_RULES_SQL),
    (specs.trip_hourly_distance_product, sql.HOURLY_DISTANCE_SQL),
]


# The odd tables list another spec of the trip product first, whose window and
# filters these jobs over the spec table follow.
FOLLOWS_SPEC_TABLE = {"trip_product_refresh"}
ODD_CASES = [c for c in CASES if c[0].__name__ not in FOLLOWS_SPEC_TABLE]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_trip_job_matches_oracle(spark, data_root, job, statement):
    data_dir = f"{data_root}/sf0.01"
    assert_same_rows(job(spark, data_dir).collect(), duck_rows(data_dir, statement))


@pytest.mark.parametrize("job,statement", ODD_CASES,
                         ids=[c[0].__name__ for c in ODD_CASES])
def test_trip_job_matches_oracle_on_odd_rows(spark, data_root, job, statement):
    data_dir = f"{data_root}/odd"
    assert_same_rows(job(spark, data_dir).collect(), duck_rows(data_dir, statement))
