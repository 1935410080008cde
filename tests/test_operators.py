"""Rules, rollups and upserts on rows built in the tests."""

import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F

from rivulet.functions.payload import parse_payload
from rivulet.operators.rollup import rollup
from rivulet.operators.rules import apply_filters, apply_rules, rule_name
from rivulet.operators.upsert import keyed_upsert, latest_per_key
from rivulet.spec import ProductSpec, find_spec
from rivulet.streaming.tables import KeyedTable, SchemaChangeRefused, widened_schema


def test_rules_apply_in_order_and_name_themselves(spark):
    df = spark.createDataFrame([("7", 10.0), (None, 0.5)], "vendor_id STRING, fare_amount DOUBLE")
    rules = ["concat(vendor_id, ' as ', 'fleet') as `vendor label`", "fare_amount * 2 as fare_amount",
             "fare_amount + 1 AS fare_amount", "cast(fare_amount as int) as whole"]
    out = apply_rules(df, rules)
    assert out.columns == ["vendor_id", "fare_amount", "vendor label", "whole"]
    assert [tuple(r) for r in out.collect()] == [("7", 21.0, "7 as fleet", 21), (None, 2.0, None, 2)]
    assert rule_name(df, "hour(current_timestamp())") == "hour(current_timestamp())"


def test_filters_reject_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (None, 1.0), (0.0, 2.0), (9999.0, 3.0)], "f DOUBLE, d DOUBLE")
    assert apply_filters(df, ["f > 0 AND d > 0"]).count() == 2


def test_rollup_without_keys_and_with_expression_key(spark):
    df = spark.createDataFrame([(1, 2.0), (1, None), (None, 4.0)], "k INT, x DOUBLE")
    assert rollup(df, [], ["count(*) AS n", "avg(x) AS m"]).collect()[0].asDict() == {"n": 3, "m": 3.0}
    out = rollup(df, ["k + 1 AS k1"], ["count(x) AS n"])
    assert_same_rows(out.collect(), [(2, 1), (None, 1)])


def test_keyed_upsert_matches_null_keys(spark):
    target = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k STRING, v INT")
    changes = spark.createDataFrame([(None, 20), ("c", 40)], "k STRING, v INT")
    assert_same_rows(keyed_upsert(target, changes, ["k"]).collect(), [("a", 1), (None, 20), ("b", 3), ("c", 40)])
    assert_same_rows(keyed_upsert(target, changes, []).collect(), [(None, 20), ("c", 40)])


def test_latest_per_key_keeps_column_order(spark):
    df = spark.createDataFrame([(1, "x", "k"), (2, "y", "k"), (1, "z", None)], "o INT, v STRING, k STRING")
    assert_same_rows(latest_per_key(df, ["k"], ["o"]).collect(), [(2, "y", "k"), (1, "z", None)])
    assert latest_per_key(df, ["k"], ["o"]).columns == ["o", "v", "k"]


def test_keyed_table_replays_a_batch_idempotently(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    first = spark.createDataFrame([("a", 1), (None, 2)], "k STRING, v INT")
    table.mark(first.schema)
    table.write_batch(first, 0)
    change = spark.createDataFrame([("a", 5)], "k STRING, v INT")
    table.write_batch(change, 1)
    table.write_batch(change, 1)
    assert_same_rows(table.read().collect(), [("a", 5), (None, 2)])
    assert_same_rows(table.read(since_batch=1).collect(), [("a", 5)])
    table.compact()
    assert table.marker()["compacted_through"] == 1
    assert_same_rows(table.read().collect(), [("a", 5), (None, 2)])
    table.write_batch(spark.createDataFrame([(None, 7)], "k STRING, v INT"), 2)
    assert_same_rows(table.read().collect(), [("a", 5), (None, 7)])
    assert_same_rows(table.read(since_batch=1).collect(), [("a", 5), (None, 7)])
    assert table.batches_since_compaction() == 1


def test_widened_schema_refuses_type_change(spark):
    old = spark.createDataFrame([], "a INT, b STRING").schema
    assert widened_schema(old, spark.createDataFrame([], "b STRING, c INT, a INT").schema).fieldNames() == \
        ["a", "b", "c"]
    with pytest.raises(SchemaChangeRefused):
        widened_schema(old, spark.createDataFrame([], "a STRING").schema)


def test_first_spec_of_a_name_wins():
    specs = [ProductSpec("p", "t", "a INT", gold_table="first"), ProductSpec("p", "t", "a INT", gold_table="second")]
    assert find_spec(specs, "p").gold_table == "first"
    with pytest.raises(ValueError):
        find_spec(specs, "missing")


def test_specs_from_nested_yaml():
    from rivulet.spec import specs_from_yaml
    text = """
data_products:
  - product_name: rides
    source: {topic: rides}
    bronze: {table: b.rides, schema_string: "trip_id INT, pickup_time STRING, trip_distance DOUBLE"}
    silver:
      table: s.rides
      transformations: ["CAST(pickup_time AS TIMESTAMP) AS pickup_time"]
    gold:
      table: g.rides
      aggregation:
        group_by: ["hour(pickup_time) AS pickup_hour"]
        expressions: ["avg(trip_distance) AS avg_distance"]
"""
    (spec,) = specs_from_yaml(text)
    assert spec.topic == "rides" and spec.enrichments == () and spec.filters == ()
    assert spec.time_window is None and spec.group_by == ("hour(pickup_time) AS pickup_hour",)


def test_merge_statement_is_null_safe_and_ordered():
    from rivulet.streaming.merge import merge_statement
    sql = merge_statement("gold.trips", "changes", ["window_start", "vendor id"])
    assert "t.`window_start` <=> s.`window_start` AND t.`vendor id` <=> s.`vendor id`" in sql
    assert sql.endswith("WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *")
    ordered = merge_statement("state.requests", "changes", ["request_id"], ["msg_ts", "msg_offset"])
    assert "WHEN MATCHED AND struct(s.`msg_ts`, s.`msg_offset`) >= struct(t.`msg_ts`, t.`msg_offset`)" in ordered
    assert " ON TRUE " in merge_statement("gold.totals", "changes", [])


def test_month_windows_are_refused(spark):
    import datetime as dt

    from rivulet.spec import TimeWindow
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1), 1)], "t TIMESTAMP, x INT")
    with pytest.raises(Exception, match="(?i)month"):
        rollup(df, [], ["count(*) AS n"], TimeWindow("t", "1 month")).collect()


def test_unknown_topic_is_named_in_the_error(spark, data_root):
    from rivulet.plans.trips import pipeline
    spec = ProductSpec("p", "payments", "a INT")
    with pytest.raises(ValueError, match="payments"):
        pipeline(spark, f"{data_root}/sf0.001", spec, "p")


def test_locations_of_names_and_paths():
    from rivulet.plans.product import ProductLocations
    where = ProductLocations.under("s3://lake/p")
    assert where.table("gold.trips") == "s3://lake/p/tables/gold/trips"
    assert where.table("s3://other/gold_trips") == "s3://other/gold_trips"
    assert where.checkpoint("gold.trips") == "s3://lake/p/checkpoints/gold/trips"
    assert where.checkpoint("s3://other/gold_trips") == "s3://lake/p/checkpoints/other/gold_trips"


@pytest.mark.parametrize("payload, vendor, fare", [
    ('{"vendor_id":"2","fare":1.5}', "2", 1.5), ('{"vendor_id":"2","fare":"x"}', "2", None),
    ("{'vendor_id':'2'}", None, None), ('{"vendor_id":"2"} junk', None, None), ('{"vendor_id":"2"},{}', None, None),
    ('{"fare":NaN}', None, None), ('{"vendor_id":"2","fare":"Infinity"}', "2", None), ('[{"vendor_id":"2"}]', None, None),
    ("null", None, None), ("", None, None), ('{"vendor_id":"2"', None, None), (None, None, None)])
def test_payload_is_one_strict_json_object(spark, payload, vendor, fare):
    """Payloads made up for the test."""
    parsed = spark.createDataFrame([(payload,)], "text string").select(
        parse_payload(F.col("text").cast("binary"), "vendor_id STRING, fare DOUBLE").alias("p")).first().p
    assert (parsed and parsed.vendor_id, parsed and parsed.fare) == (vendor, fare)
