"""The three streaming layers on small hand-written trip messages.

All messages below are made up for these tests: an ordinary trip, window
edges, a negative duration, a zero fare, missing fields, a malformed payload,
and, in a second run, a late message with a numeric vendor, a mistyped and an
undeclared field.
"""

import dataclasses
import datetime as dt

import pytest
from helpers import assert_same_rows

from rivulet.plans.product import ProductLocations, ProductPipeline
from rivulet.sources.topics import FileTopic
from rivulet.spec import ProductSpec, TimeWindow
from rivulet.streaming.tables import CheckpointMismatch, SchemaChangeRefused

TRIP_DDL = ("vendor_id STRING, pickup_datetime STRING, dropoff_datetime STRING, passenger_count INT, "
            "trip_distance DOUBLE, rate_code_id INT, payment_type INT, fare_amount DOUBLE, tip_amount DOUBLE")
SPEC = ProductSpec(
    product_name="trips", topic="trips", bronze_ddl=TRIP_DDL,
    transformations=("CAST(pickup_datetime AS TIMESTAMP) as pickup_datetime",
                     "CAST(dropoff_datetime AS TIMESTAMP) as dropoff_datetime"),
    enrichments=("ROUND((unix_timestamp(dropoff_datetime) - unix_timestamp(pickup_datetime)) / 60, 2) "
                 "AS trip_duration_minutes",),
    filters=("fare_amount > 0 AND trip_distance > 0",), group_by=("vendor_id",),
    time_window=TimeWindow("pickup_datetime", "10 minutes"),
    expressions=("sum(fare_amount) as total_fare", "avg(tip_amount) as avg_tip",
                 "sum(trip_distance) as total_distance"),
    bronze_table="bronze.trips", silver_table="silver.trips", gold_table="gold.trips")

RUN_1 = [
    '{"vendor_id":"1","pickup_datetime":"2024-03-01T10:00:00","dropoff_datetime":"2024-03-01T10:12:30",'
    '"trip_distance":3,"fare_amount":10}',
    '{"vendor_id":"1","pickup_datetime":"2024-03-01T10:09:59.999999","dropoff_datetime":"2024-03-01T10:10:00.000001",'
    '"trip_distance":1,"fare_amount":5}',
    '{"vendor_id":"1","pickup_datetime":"2024-03-01T10:10:00","dropoff_datetime":"2024-03-01T10:05:00",'
    '"trip_distance":2,"fare_amount":7}',
    '{"vendor_id":"2","pickup_datetime":"2024-03-01T10:01:00","dropoff_datetime":"2024-03-01T10:02:00",'
    '"trip_distance":4,"fare_amount":0}',
    '{"vendor_id":"2","dropoff_datetime":"2024-03-01T10:02:00","trip_distance":4,"fare_amount":9}',
    '{"pickup_datetime":"2024-03-01T10:03:00","dropoff_datetime":"2024-03-01T10:04:40","trip_distance":1,'
    '"fare_amount":4}',
    'not json',
]
RUN_2 = [
    '{"vendor_id":"1","pickup_datetime":"2024-03-01T10:05:00","dropoff_datetime":"2024-03-01T10:25:00",'
    '"trip_distance":6,"fare_amount":20,"tip_amount":4}',
    '{"pickup_datetime":"2024-03-01T10:04:00","dropoff_datetime":"2024-03-01T10:05:00","trip_distance":2,'
    '"fare_amount":6,"tip_amount":1}',
    '{"vendor_id":2,"pickup_datetime":"2024-01-01T00:00:00","dropoff_datetime":"2024-01-01T00:01:00",'
    '"passenger_count":"two","trip_distance":5,"fare_amount":8,"tip_amount":0,"surcharge":1}',
]


def publish(spark, topic: FileTopic, payloads, first_offset: int) -> None:
    base = dt.datetime(2024, 3, 2)
    rows = [("trips", 0, first_offset + i, base + dt.timedelta(seconds=first_offset + i), None,
             bytearray(p.encode("utf-8"))) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, "topic STRING, msg_partition INT, msg_offset BIGINT, msg_ts TIMESTAMP, "
                                "msg_key BINARY, value BINARY").write.mode("append").parquet(topic.folder)


@pytest.fixture()
def product(spark, tmp_path):
    topic = FileTopic(str(tmp_path / "topic"))
    return ProductPipeline(spark, SPEC, topic, ProductLocations.under(str(tmp_path / "lake")))


def W(minute):
    start = dt.datetime(2024, 3, 1, 10, minute)
    return start, start + dt.timedelta(minutes=10)


def gold_rows(p):
    return p.read_gold().collect()


def test_two_runs_then_idle_run(spark, product):
    publish(spark, product.source, RUN_1, 0)
    product.refresh()
    assert product.read_bronze().count() == 7
    durations = [r.trip_duration_minutes for r in product.read_silver().collect()]
    assert sorted(durations, key=lambda v: (v is None, v)) == [-5.0, 0.02, 1.67, 12.5, None]
    assert_same_rows(gold_rows(product), [
        (*W(0), "1", 15.0, None, 4.0), (*W(0), None, 4.0, None, 1.0), (*W(10), "1", 7.0, None, 2.0)])

    publish(spark, product.source, RUN_2, 7)
    product.refresh()
    expected = [
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 10), "2", 8.0, 0.0, 5.0),
        (*W(0), "1", 35.0, 4.0, 10.0), (*W(0), None, 10.0, 1.0, 3.0), (*W(10), "1", 7.0, None, 2.0)]
    assert_same_rows(gold_rows(product), expected)
    assert product.read_bronze().count() == 10
    late = [r for r in product.read_bronze().collect() if r.pickup_datetime == "2024-01-01T00:00:00"][0]
    assert late.vendor_id == "2" and late.passenger_count is None and late.trip_distance == 5.0

    product.refresh()
    assert product.read_bronze().count() == 10
    assert product.read_silver().count() == 8
    assert_same_rows(gold_rows(product), expected)


def test_stream_equals_backfill(spark, product):
    publish(spark, product.source, RUN_1 + RUN_2, 0)
    product.refresh()
    assert_same_rows(gold_rows(product), product.backfill().collect())


def test_gold_compacts_its_log_and_keeps_upserting(spark, tmp_path):
    topic = FileTopic(str(tmp_path / "topic"))
    product = ProductPipeline(spark, SPEC, topic, ProductLocations.under(str(tmp_path / "lake")),
                              max_files_per_batch=1)
    for i, message in enumerate(RUN_1 + RUN_2):
        publish(spark, topic, [message], i)
        if i % 3 == 2:
            product.refresh()
            product.gold_table().compact()
    product.refresh()
    assert product.gold_table().marker().get("compacted_through") is not None
    assert product.gold_table().last_batch() >= 3
    assert_same_rows(gold_rows(product), product.backfill().collect())


def test_gold_refuses_a_new_checkpoint_for_an_old_table(spark, product, tmp_path):
    publish(spark, product.source, RUN_1, 0)
    product.refresh()
    moved = ProductLocations(product.locations.tables, str(tmp_path / "other-checkpoints"))
    with pytest.raises(CheckpointMismatch):
        ProductPipeline(spark, SPEC, product.source, moved).refresh(["gold"])


def test_gold_refuses_a_checkpoint_without_its_table(spark, product, tmp_path):
    publish(spark, product.source, RUN_1, 0)
    product.refresh()
    moved = ProductLocations(str(tmp_path / "other-tables"), product.locations.checkpoints)
    with pytest.raises(CheckpointMismatch):
        ProductPipeline(spark, SPEC, product.source, moved).refresh(["bronze"])


def test_bronze_widens_and_refuses_type_changes(spark, product):
    narrow = dataclasses.replace(SPEC, bronze_ddl=TRIP_DDL.replace(", tip_amount DOUBLE", ""))
    publish(spark, product.source, RUN_1, 0)
    ProductPipeline(spark, narrow, product.source, product.locations).refresh(["bronze"])
    publish(spark, product.source, RUN_2, 7)
    product.refresh(["bronze"])
    bronze = product.read_bronze()
    assert bronze.columns[-1] == "tip_amount"
    assert sorted(r.tip_amount for r in bronze.where("tip_amount IS NOT NULL").collect()) == [0.0, 1.0, 4.0]
    retyped = dataclasses.replace(SPEC, bronze_ddl=TRIP_DDL.replace("passenger_count INT", "passenger_count STRING"))
    with pytest.raises(SchemaChangeRefused):
        ProductPipeline(spark, retyped, product.source, product.locations).refresh(["bronze"])


def test_unknown_step_is_refused(product):
    with pytest.raises(ValueError):
        product.refresh(["platinum"])


def test_watermark_drops_only_what_arrives_too_late(spark, tmp_path):
    late = RUN_2[2:]  # picked up two months before everything in run 1
    for delay, expected_windows in ((None, 4), ("1 day", 3)):
        topic = FileTopic(str(tmp_path / f"topic-{delay}"))
        product = ProductPipeline(spark, SPEC, topic, ProductLocations.under(str(tmp_path / f"lake-{delay}")),
                                  watermark_delay=delay)
        publish(spark, topic, RUN_1, 0)
        product.refresh()
        publish(spark, topic, late, 7)
        product.refresh()
        assert product.read_gold().count() == expected_windows


def test_grand_totals_of_an_empty_silver_is_one_row(spark, tmp_path):
    spec = SPEC.with_gold([], ["count(*) AS trips", "sum(fare_amount) AS total_fare"])
    topic = FileTopic(str(tmp_path / "topic"))
    product = ProductPipeline(spark, spec, topic, ProductLocations.under(str(tmp_path / "lake")))
    publish(spark, topic, ["not json", '{"fare_amount": 0, "trip_distance": 1}'], 0)
    product.refresh()
    assert product.read_silver().count() == 0
    assert [tuple(r) for r in product.read_gold().collect()] == [(0, None)]
    assert [tuple(r) for r in product.gold_frame(product.read_silver()).collect()] == [(0, None)]


def test_changing_gold_measures_needs_a_full_refresh(spark, product):
    publish(spark, product.source, RUN_1, 0)
    product.refresh()
    changed = SPEC.with_gold(SPEC.group_by, SPEC.expressions + ("count(*) AS trips",), SPEC.time_window)
    with pytest.raises(SchemaChangeRefused):
        ProductPipeline(spark, changed, product.source, product.locations).refresh(["gold"])
    fresh = product.rebuild_gold("gold.trips_v2", changed)
    assert "trips" in fresh.read_gold().columns
    assert_same_rows(fresh.read_gold().collect(), fresh.backfill().collect())


def test_refresh_logs_its_layers_and_batches(spark, product, caplog):
    import logging
    publish(spark, product.source, RUN_1, 0)
    with caplog.at_level(logging.INFO, logger="rivulet"):
        product.refresh()
    text = caplog.text
    assert "refreshing gold of trips" in text and "stored micro-batch 0" in text and "drained" in text
