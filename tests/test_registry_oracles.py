"""REST-half jobs against independent DuckDB statements of what they return."""

import pytest
from helpers import assert_same_rows, duck_rows

from rivulet.plans import registry
from rivulet.plans import registry_oracles as sql

CASES = [
    (registry.api_response_records, sql.RESPONSE_RECORDS_SQL),
    (registry.api_fetch_failures, sql.FETCH_FAILURES_SQL),
    (registry.vehicle_registry_upsert, sql.VEHICLE_REGISTRY_SQL),
    (registry.vehicle_registry_gold, sql.VEHICLE_REGISTRY_GOLD_SQL),
    (registry.zone_registry_snapshot, sql.ZONE_REGISTRY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_registry_job_matches_oracle(spark, data_root, scale, job, statement):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(job(spark, data_dir).collect(), duck_rows(data_dir, statement))
