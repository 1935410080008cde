"""Compare what messages carry with what products declare."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from rivulet.functions.payload import payload_fields
from rivulet.plans.product import ddl_schema
from rivulet.sources.topics import topic_tables
from rivulet.spec import load_specs


def declared_fields(spark: SparkSession, specs_path: str) -> DataFrame:
    """``topic``, ``field`` and the number of ``products`` that declare it; the first spec of a name counts."""
    first = {}
    for spec in load_specs(spark, specs_path):
        first.setdefault(spec.product_name, spec)
    declared = [(spec.topic, field) for spec in first.values() if spec.bronze_ddl
                for field in set(ddl_schema(spark, spec.bronze_ddl).fieldNames())]
    return spark.createDataFrame(declared, "topic STRING, field STRING").groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("products"))


def topic_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each field that a topic's messages carry or its products declare: how often, of which kinds, since when.

    An undeclared field is dropped without notice and a renamed one reads NULL; this report
    shows both, as fields with messages but no products, and the reverse.
    """
    topics = topic_tables(data_dir)
    carried = reduce(DataFrame.unionByName, [
        topic.read_batch(spark).select(F.lit(name).alias("topic"), "msg_ts", F.inline(payload_fields(F.col("value"))))
        for name, topic in topics.items()])
    found = carried.groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("messages"), F.array_sort(F.collect_set("json_type")).alias("json_types"),
        F.min("msg_ts").alias("first_seen"), F.max("msg_ts").alias("last_seen"))
    declared = declared_fields(spark, f"{data_dir}/product_specs.parquet").where(F.col("topic").isin(*topics))
    return found.join(declared, ["topic", "field"], "full").select(
        "topic", "field", F.coalesce("messages", F.lit(0)).alias("messages"),
        F.coalesce("json_types", F.array().cast("array<string>")).alias("json_types"), "first_seen", "last_seen",
        F.coalesce("products", F.lit(0)).alias("products"))
