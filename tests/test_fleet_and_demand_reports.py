"""Occupancy, vehicle list changes, field drift and the forecast against row-by-row Python."""

import datetime as dt
from collections import defaultdict

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows
from plain_rules import double, fields_of, integer, json_object, text, timestamp, utc

from rivulet.plans import demand, drift, fleet

TRIP = [("vendor_id", text), ("pickup_datetime", text), ("dropoff_datetime", text), ("fare_amount", double),
        ("trip_distance", double), ("vehicle_id", text), ("pickup_zone", integer)]
HOUR = dt.timedelta(hours=1)
FORECAST_FROM = dt.datetime(2026, 3, 25)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def silver(data_dir):
    for row in pq.read_table(f"{data_dir}/trip_messages.parquet").to_pylist():
        vendor, pickup, dropoff, fare, distance, vehicle, zone = fields_of(json_object(row["value"]), TRIP)
        if (fare or 0) > 0 and (distance or 0) > 0:
            yield utc(row["msg_ts"]), vendor, timestamp(pickup), timestamp(dropoff), vehicle, zone


def test_occupancy(spark, data_dir):
    trips = defaultdict(list)
    for _, vendor, since, until, vehicle, _ in silver(data_dir):
        if vehicle is not None and since and until and since < until <= since + 24 * HOUR:
            trips[vendor, vehicle].append((since, until))
    groups = defaultdict(lambda: [0, 0.0])
    for (vendor, _), spans in trips.items():
        hours, reached = defaultdict(float), dt.datetime.min
        for since, until in sorted(spans):
            hour = since.replace(minute=0, second=0, microsecond=0)
            while hour < until:
                start, end = max(since, hour, reached), min(until, hour + HOUR)
                hours[hour] += max((end - start).total_seconds(), 0) / 60
                hour += HOUR
            reached = max(reached, until)
        for hour, minutes in hours.items():
            groups[vendor, hour][0] += 1
            groups[vendor, hour][1] += minutes
    assert_same_rows(fleet.fleet_occupancy_hourly(spark, data_dir).collect(), [(*k, *v) for k, v in groups.items()])


def json_type(value):
    for kind, name in ((type(None), "null"), (bool, "boolean"), (str, "string"), (list, "array"), (dict, "object")):
        if isinstance(value, kind):
            return name
    return "number"


def test_field_drift(spark, data_dir):
    found, declared = defaultdict(lambda: [0, set(), []]), defaultdict(set)
    for topic, table in (("trips", "trip"), ("dispatch", "dispatch")):
        for row in pq.read_table(f"{data_dir}/{table}_messages.parquet").to_pylist():
            for field, value in (json_object(row["value"]) or {}).items():
                entry = found[topic, field]
                entry[0] += 1
                entry[1].add(json_type(value))
                entry[2].append(utc(row["msg_ts"]))
    specs = {}
    for spec in pq.read_table(f"{data_dir}/product_specs.parquet").to_pylist():
        specs.setdefault(spec["product_name"], spec)
    for name, spec in specs.items():
        if spec["bronze_ddl"] and spec["topic"] in ("trips", "dispatch"):
            for field in spark.createDataFrame([], spec["bronze_ddl"]).columns:
                declared[spec["topic"], field].add(name)
    expected = [(*key, found[key][0], sorted(found[key][1]), min(found[key][2], default=None),
                 max(found[key][2], default=None), len(declared[key])) for key in {*found, *declared}]
    assert_same_rows(drift.topic_field_drift(spark, data_dir).collect(), expected)


def test_fields_of_unusual_payloads(spark):
    payloads = ['{"a":1,"a":"x","b c":null,"":[]}', "{}", "[1]", "5", "null", '{"a":1} junk', '{"a":1},{}] junk', "", None,
                '{"A":1e400,"a":{"b":NaN}}', '{"a":true,"A":-0.5,"n":123456789012345678901234567890123456789012345}']
    df = spark.createDataFrame([(i, None if p is None else p.encode()) for i, p in enumerate(payloads)], "id INT, value BINARY")
    got = {r.id: None if r.f is None else {x.field: x.json_type for x in r.f}
           for r in df.select("id", drift.payload_fields(df.value).alias("f")).collect()}
    assert got[0].keys() == {"a", "b c", ""} and got[0]["b c"] == "null" and got[0][""] == "array"
    assert got[1] == {} and got[10] == {"a": "boolean", "A": "number", "n": "number"}
    assert all(got[i] is None for i in range(2, 10))


def test_forecast_beats_its_bound_and_knows_no_later_message(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    forecast = {(r.pickup_zone, r.hour_start): r.expected_trips for r in demand.trip_demand_forecast(spark, data_dir).collect()}
    plain, true, zones = defaultdict(float), defaultdict(int), set()
    for sent, _, pickup, _, _, zone in silver(data_dir):
        if pickup is None or zone is None:
            continue
        true[zone, pickup.replace(minute=0, second=0, microsecond=0)] += 1
        if sent < FORECAST_FROM and dt.datetime(2026, 3, 1) <= pickup < FORECAST_FROM:
            plain[zone, pickup.hour] += 1 / 24
            zones.add(zone)
    assert forecast.keys() == {(z, FORECAST_FROM + i * HOUR) for z in zones for i in range(168)}
    error = sum((f - true[k]) ** 2 for k, f in forecast.items())
    plain_error = sum((plain[z, h.hour] - true[z, h]) ** 2 for z, h in forecast)
    assert min(forecast.values()) >= 0 and error <= 1.05**2 * plain_error

    table = pq.read_table(f"{data_dir}/trip_messages.parquet")
    early = pc.less(table["msg_ts"].cast("timestamp[us]"), FORECAST_FROM)
    pq.write_table(table.filter(early), f"{tmp_path}/trip_messages.parquet")
    known = {(r.pickup_zone, r.hour_start): r.expected_trips for r in demand.trip_demand_forecast(spark, str(tmp_path)).collect()}
    assert known == pytest.approx(forecast)
