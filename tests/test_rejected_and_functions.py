"""Dead letters and rules with functions of their own."""

import dataclasses
from collections import Counter

import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows
from plain_rules import double, fields_of, integer, json_object, text
from pyspark.sql import functions as F
from test_product_streams import RUN_1, RUN_2, SPEC, publish

from rivulet.plans import trips
from rivulet.plans.product import ProductLocations, ProductPipeline
from rivulet.sources.topics import FileTopic, header

FIELDS = [("vendor_id", text), ("pickup_datetime", text), ("dropoff_datetime", text), ("passenger_count", integer),
          ("trip_distance", double), ("rate_code_id", integer), ("payment_type", integer), ("fare_amount", double),
          ("tip_amount", double)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dead_letters(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    expected = []
    for m in pq.read_table(f"{data_dir}/trip_messages.parquet").to_pylist():
        row = fields_of(json_object(m["value"]), FIELDS)
        distance, fare = row[4], row[7]
        if not ((fare or 0) > 0 and (distance or 0) > 0):
            reason = "unreadable" if not any(v is not None for v in row) else \
                "missing_value" if fare is None or distance is None else "not_positive"
            expected.append((m["msg_partition"], m["msg_offset"], m["value"], reason))
    assert_same_rows(trips.trip_dead_letters(spark, data_dir).collect(), expected)
    assert len(Counter(r[3] for r in expected)) == 3


def test_each_rejected_message_is_published_once(spark, tmp_path):
    source, dead = FileTopic(str(tmp_path / "topic")), FileTopic(str(tmp_path / "dead"))
    reasons = lambda: Counter(r[0] for r in dead.read_with_headers(spark).select(header("reason")).collect())
    publish(spark, source, RUN_1, 0)
    trips.publish_rejected_trips(spark, source, dead, str(tmp_path / "progress"))
    assert reasons() == {"not_positive": 1, "unreadable": 1}
    publish(spark, source, [*RUN_2, '{"fare_amount":1}'], 100)
    for _ in range(2):
        trips.publish_rejected_trips(spark, source, dead, str(tmp_path / "progress"))
        files = dead.read_batch(spark).inputFiles()
    assert reasons() == {"not_positive": 1, "unreadable": 1, "missing_value": 1}
    trips.publish_rejected_trips(spark, source, dead, str(tmp_path / "progress"))
    assert dead.read_batch(spark).inputFiles() == files


@pytest.mark.parametrize("kind", ["sql", "python"])
def test_rules_call_functions_in_streams_and_batches(spark, tmp_path, kind):
    functions = ("vendor_name(code STRING) RETURNS STRING RETURN concat('vendor ', coalesce(code, '?'))",)
    if kind == "python":
        spark.udf.register("vendor_label", lambda code: f"vendor {code or '?'}")
        functions = ()
    call = "vendor_name" if kind == "sql" else "vendor_label"
    spec = dataclasses.replace(SPEC, functions=functions, enrichments=(*SPEC.enrichments, f"{call}(vendor_id) AS vendor_id"))
    p = ProductPipeline(spark, spec, FileTopic(str(tmp_path / "topic")), ProductLocations.under(str(tmp_path / "lake")))
    for run, first in ((RUN_1, 0), (RUN_2, 100)):
        publish(spark, p.source, run, first)
        p.refresh()
    assert {r.vendor_id for r in p.read_gold().collect()} == {"vendor 1", "vendor 2", "vendor ?"}
    assert_same_rows(p.read_gold().collect(), p.backfill().collect())


def test_month_first_pickups_reach_gold(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    gold = trips.trip_custom_function_product(spark, data_dir)
    plain = trips.trip_window_metrics_batch(spark, data_dir)
    keys = ["window_start", "vendor_id"]
    assert plain.join(gold, [plain[k].eqNullSafe(gold[k]) for k in keys], "left_anti").count() == 0
    month_first = spark.read.parquet(f"{data_dir}/trip_messages.parquet").select(F.col("value").cast("string").alias("v")).where(
        "v RLIKE '\"pickup_datetime\": ?\"[0-9]{2}/'").count()
    changed = gold.exceptAll(plain).count()
    assert 0 < changed <= month_first
