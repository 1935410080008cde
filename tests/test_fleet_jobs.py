"""Trips joined with registries, and paired dispatch events, against row-by-row Python."""

import datetime as dt
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows
from plain_rules import double, fields_of, integer, json_object, struct, text, timestamp, utc
from pyspark.sql import functions as F

from rivulet.operators.periods import with_period
from rivulet.plans import fleet, registry

TRIP = [("vendor_id", text), ("pickup_datetime", text), ("fare_amount", double), ("trip_distance", double),
        ("vehicle_id", text), ("trip_id", text), ("pickup_zone", integer)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def messages(data_dir, topic):
    """Messages in order of arrival, with their payload as a dict."""
    rows = pq.read_table(f"{data_dir}/{topic}_messages.parquet").to_pylist()
    rows.sort(key=lambda r: (r["msg_ts"], r["msg_partition"], r["msg_offset"]))
    return [(r, json_object(r["value"])) for r in rows]


def silver(data_dir):
    for _, payload in messages(data_dir, "trip"):
        vendor, pickup, fare, distance, *rest = fields_of(payload, TRIP)
        if (fare or 0) > 0 and (distance or 0) > 0:
            yield vendor, timestamp(pickup), fare, *rest


def test_fleet_check(spark, data_dir):
    periods = defaultdict(list)
    for r in registry.vehicle_registry_history(spark, data_dir).collect():
        periods[r.vehicle_id].append((utc(r.valid_from), utc(r.valid_to), r.status))
    groups = defaultdict(lambda: [0, set(), 0.0])
    for vendor, pickup, fare, vehicle, _, _ in silver(data_dir):
        if pickup is None:
            continue
        held = [s for a, b, s in periods.get(vehicle, []) if a <= pickup and (b is None or pickup < b)]
        group = groups[vendor, bool(held), held[0] if held else None]
        group[0] += 1
        group[1] |= {vehicle} - {None}
        group[2] += fare
    expected = [(*key, n, len(vehicles), fare) for key, (n, vehicles, fare) in groups.items()]
    assert_same_rows(fleet.trip_fleet_check(spark, data_dir).collect(), expected)


def test_borough_revenue(spark, data_dir):
    boroughs = {r.zone_id: r.borough for r in registry.zone_registry_snapshot(spark, data_dir).collect()}
    seen, groups = set(), defaultdict(lambda: [0, 0.0])
    for _, pickup, fare, _, trip, zone in silver(data_dir):
        if trip is not None and trip in seen:
            continue
        seen.add(trip)
        group = groups[pickup.date() if pickup else None, boroughs.get(zone)]
        group[0] += 1
        group[1] += fare
    assert_same_rows(fleet.trip_borough_revenue(spark, data_dir).collect(), [(*k, *v) for k, v in groups.items()])


@pytest.mark.parametrize("span", [60, 3600, 10**8])
def test_periods_of_any_length_cover_their_events(spark, span):
    draw = random.Random(span)
    start = dt.datetime(2026, 3, 1)
    at = lambda s: start + dt.timedelta(seconds=s)
    periods = [("a", at(0), None, "open"), ("b", at(50), at(50), "empty"), (None, at(0), None, "no key")]
    periods += [(draw.choice("abc"), at(s), at(s + draw.choice([1, 60, 5000])), str(s)) for s in draw.sample(range(9000), 40)]
    events = [(draw.choice(["a", "b", "c", "d", None]), at(draw.randint(-100, 20_000))) for _ in range(200)]
    events += [("a", p[1]) for p in periods[3:9]] + [("a", p[2]) for p in periods[3:9]]
    found = with_period(spark.createDataFrame(events, "key string, at timestamp"),
                        spark.createDataFrame(periods, "key string, since timestamp, until timestamp, status string"),
                        ["key"], "at", "since", "until", span)
    expected = []
    for key, when in events:
        held = [p[3] for p in periods if key is not None and p[0] == key and p[1] <= when and (p[2] is None or when < p[2])]
        expected += [(key, when, s) for s in held or [None]]
    assert_same_rows(found.select("key", "at", F.col("period.status")).collect(), expected)


def test_events_without_any_period(spark):
    events = spark.createDataFrame([("a", dt.datetime(2026, 3, 1))], "key string, at timestamp")
    none = spark.createDataFrame([], "key string, valid_from timestamp, valid_to timestamp")
    assert with_period(events, none, ["key"], "at").first().period is None
