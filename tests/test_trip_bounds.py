"""Trip jobs whose results are bounded rather than exact, and round-trip laws."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows
from plain_rules import double, fields_of, integer, json_object, text, timestamp

from rivulet.functions.payload import parse_payload
from rivulet.plans import trips
from rivulet.plans.product import ddl_schema

TRIP = [("vendor_id", text), ("pickup_datetime", text), ("dropoff_datetime", text),
        ("passenger_count", integer), ("trip_distance", double), ("rate_code_id", integer),
        ("payment_type", integer), ("fare_amount", double), ("tip_amount", double),
        ("vehicle_id", text), ("pickup_zone", integer)]


@pytest.fixture(scope="module")
def silver(data_root):
    """Silver rows of sf0.01 in plain Python, with vehicle and zone kept."""
    out = []
    for r in pq.read_table(f"{data_root}/sf0.01/trip_messages.parquet").to_pylist():
        row = dict(zip([f for f, _ in TRIP], fields_of(json_object(r["value"]), TRIP)))
        row["pickup"] = timestamp(row["pickup_datetime"])
        out.append(row)
    return out


def positive(r):
    return r["fare_amount"] is not None and r["trip_distance"] is not None \
        and r["fare_amount"] > 0 and r["trip_distance"] > 0


def within_error(got, exact):
    errors = [abs(got[k] - exact[k]) / max(exact[k], 1) for k in exact]
    return max(errors) <= 0.2 and sum(e <= 0.1 for e in errors) >= 0.95 * len(errors)


def test_vehicle_distinct_approx(spark, data_root, silver):
    groups = defaultdict(lambda: [0, set()])
    for r in filter(positive, silver):
        g = groups[(r["vendor_id"], r["pickup"].date() if r["pickup"] else None)]
        g[0] += 1
        if r["vehicle_id"] is not None:
            g[1].add(r["vehicle_id"])
    got = {(r.vendor_id, r.pickup_day): r for r in
           trips.trip_vehicle_distinct_approx(spark, f"{data_root}/sf0.01").collect()}
    assert set(got) == set(groups)
    assert all(got[k].trips == g[0] for k, g in groups.items())
    assert within_error({k: r.vehicles for k, r in got.items()}, {k: len(g[1]) for k, g in groups.items()})


def test_fare_quantiles_within_rank_error(spark, data_root, silver):
    fares = defaultdict(list)
    for r in filter(positive, silver):
        fares[(r["vendor_id"], r["pickup"].date() if r["pickup"] else None)].append(r["fare_amount"])
    got = {(r.vendor_id, r.pickup_day): r for r in
           trips.trip_fare_quantiles_approx(spark, f"{data_root}/sf0.01").collect()}
    assert set(got) == set(fares)
    for key, values in fares.items():
        values.sort()
        n = len(values)
        assert got[key].trips == n
        for q, col in ((0.5, "fare_p50"), (0.9, "fare_p90"), (0.99, "fare_p99")):
            exact = math.ceil(q * n)
            v = getattr(got[key], col)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - exact) for p in positions) <= max(1, n / 1000)


def zone_groups(silver):
    groups = defaultdict(lambda: [0, set(), []])
    for r in silver:
        if r["pickup_zone"] is None or r["pickup"] is None:
            continue
        start = r["pickup"].replace(minute=0, second=0, microsecond=0)
        g = groups[(start, r["pickup_zone"])]
        g[0] += 1
        if r["vehicle_id"] is not None:
            g[1].add(r["vehicle_id"])
        if r["fare_amount"] is not None:
            g[2].append(r["fare_amount"])
    return groups


@pytest.fixture(scope="module")
def zone_demand(spark, data_root):
    return trips.trip_zone_demand_product(spark, f"{data_root}/sf0.01").collect()


def test_zone_demand(zone_demand, silver):
    import datetime as dt
    groups = zone_groups(silver)
    got = zone_demand
    assert_same_rows([(r.window_start, r.window_end, r.pickup_zone, r.trips, r.total_fare) for r in got],
                     [(s, s + dt.timedelta(hours=1), z, g[0], sum(g[2]) if g[2] else None)
                      for (s, z), g in groups.items()])
    exact = {k: len(g[1]) for k, g in groups.items()}
    estimate = {(r.window_start, r.pickup_zone): r.vehicles for r in got}
    close = sum(abs(estimate[k] - n) <= 0.1 * max(n, 1) for k, n in exact.items())
    assert close >= 0.95 * len(exact)


def test_zone_demand_every_group_within_twenty_percent(zone_demand, silver):
    exact = {k: len(g[1]) for k, g in zone_groups(silver).items()}
    estimate = {(r.window_start, r.pickup_zone): r.vehicles for r in zone_demand}
    assert within_error(estimate, exact)


def test_republished_messages_decode_to_bronze(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    spec = trips.TRIP_METRICS
    published = trips.trip_json_republish(spark, data_dir)
    decoded = published.select(parse_payload(published.value, ddl_schema(spark, spec.bronze_ddl)).alias("r")) \
        .select("r.*")
    bronze = trips.parsed_messages(spark, data_dir, spec, keep=())
    assert_same_rows(decoded.collect(), bronze.collect())
    assert published.where("CAST(value AS STRING) = '{}'").count() == \
        bronze.where(" AND ".join(f"{c} IS NULL" for c in bronze.columns)).count()
