"""Physical plans of the product layers: where shuffles and Python may appear."""

import urllib.request

from rivulet.plans import trips
from rivulet.plans.product import ddl_schema, parse_messages, refine
from rivulet.session import PRODUCT_SQL_CONF, sql_conf


def plan_of(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").collect()[0][0]


def test_layers_shuffle_only_in_the_gold_aggregate(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    spec = trips.TRIP_METRICS
    with sql_conf(spark, PRODUCT_SQL_CONF):
        # As the bronze stream builds it: the payload parsed where it is read.
        bronze = parse_messages(trips.messages(spark, data_dir), ddl_schema(spark, spec.bronze_ddl))
        silver = refine(bronze, spec)
    gold = trips.trip_window_metrics_batch(spark, data_dir)
    for layer in (bronze, silver):
        assert "Exchange" not in plan_of(spark, layer)
    gold_plan = plan_of(spark, gold)
    assert gold_plan.count("hashpartitioning(") == 1
    assert gold_plan.count("Exchange (") == 1
    assert gold_plan.count("HashAggregate (") == 2
    assert "ReadSchema: struct<value:binary>" in gold_plan
    for plan in (plan_of(spark, bronze), plan_of(spark, silver), gold_plan):
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_payload_is_parsed_once(spark, data_root):
    gold_plan = plan_of(spark, trips.trip_window_metrics_batch(spark, f"{data_root}/sf0.01"))
    assert gold_plan.count("from_json(") == 1
