"""Jobs of the REST half: manifest, responses, landings and registries.

Responses are the raw HTTP results of the endpoints a manifest lists.  Their
records land as JSON lines, stream into bronze, and feed keyed registries of
vehicles and zones.
"""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rivulet.functions.datetimes import timestamp_sql
from rivulet.operators.upsert import latest_per_key
from rivulet.plans.product import ProductLocations, ProductPipeline
from rivulet.session import LISTING_CONF, PRODUCT_SQL_CONF, new_run_dir, sql_conf
from rivulet.sources.responses import (
    RECORD_FIELDS,
    RECORD_ORDER,
    RESPONSES_DDL,
    failure_reason,
    fetch_failures,
    latest_response,
    parse_records,
    response_items,
    response_records,
    successful,
)
from rivulet.sources.topics import table_pattern
from rivulet.spec import ProductSpec, TimeWindow
from rivulet.streaming.tables import KeyedTable, append_stream, read_append_table, upsert_stream

VEHICLE_COLUMNS = ("vehicle_id", "vendor_id", "plate", "status", "model_year", "seats", "fuel",
                   "wheelchair", "updated_at")
VEHICLE_STATE = VEHICLE_COLUMNS[1:-1]


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(RESPONSES_DDL).parquet(f"{data_dir}/api_responses.parquet")


def api_response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every successful response, parsed against the record schema."""
    return response_records(responses(spark, data_dir))


def api_fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report: HTTP errors and 2xx bodies that are not a JSON array or object."""
    return fetch_failures(responses(spark, data_dir))


def dated_records(snapshots: DataFrame) -> DataFrame:
    return parse_records(response_items(snapshots, ("source_name", "run_date", "response_id")))


#: Vehicles listed a day, by vendor and status, from landed files.
VEHICLE_LISTINGS = ProductSpec(
    product_name="vehicle_listings", topic="",
    bronze_ddl="vehicle_id STRING, vendor_id STRING, status STRING, updated_at STRING, model_year INT",
    transformations=(f"{timestamp_sql('updated_at')} AS updated_at", "lower(status) AS status"),
    filters=("vehicle_id IS NOT NULL",), group_by=("vendor_id", "status"), time_window=TimeWindow("updated_at", "1 day"),
    expressions=("count(*) AS listings", "avg(model_year) AS avg_model_year"),
    bronze_table="bronze.vehicle_listings", silver_table="silver.vehicle_listings", gold_table="gold.vehicle_listings")


def vehicle_registry_table(spark: SparkSession, stored: str, root: str) -> KeyedTable:
    """Upsert every response snapshot ``stored`` at a path or pattern into the vehicle registry, as a stream.

    Each micro-batch keeps its latest listing per vehicle; the table orders
    versions by fetch time, response id and record position, so the latest
    listing wins whatever order the snapshots arrive in.  Nothing is deleted.
    """
    table = KeyedTable(spark, f"{root}/tables/registry/vehicles", ["vehicle_id"], order_by=RECORD_ORDER)
    stream = spark.readStream.schema(RESPONSES_DDL).parquet(stored)
    records = response_records(stream).where(F.col("vehicle_id").isNotNull()) \
        .select(*RECORD_ORDER, *VEHICLE_COLUMNS)
    upsert_stream(records, table, f"{root}/checkpoints/registry/vehicles",
                  prepare=lambda batch: latest_per_key(batch, ["vehicle_id"], RECORD_ORDER),
                  output_mode="append", name="vehicle_registry")
    return table


def vehicle_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row of every vehicle ever listed, with the response that listed it last."""
    table = vehicle_registry_table(spark, table_pattern(f"{data_dir}/api_responses.parquet"),
                                   new_run_dir(spark, "vehicle_registry_upsert"))
    return table.read().select(*VEHICLE_COLUMNS, "response_id")


def vehicle_registry_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current vehicles and wheelchair vehicles per vendor and status."""
    table = vehicle_registry_table(spark, table_pattern(f"{data_dir}/api_responses.parquet"),
                                   new_run_dir(spark, "vehicle_registry_gold"))
    return registry_counts(table.read())


def vehicle_registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, the periods in which its vendor and status stayed the same.

    A period lasts until the first sighting that differs; failed fetches and snapshots
    that leave the vehicle out end none.
    """
    records = response_records(responses(spark, data_dir)).where(F.col("vehicle_id").isNotNull())
    sightings = latest_per_key(records.select("vehicle_id", *RECORD_ORDER, "vendor_id", "status"),
                               ["vehicle_id", "fetched_at"], ["response_id", "record_index"])
    in_time = Window.partitionBy("vehicle_id").orderBy("fetched_at")
    state = F.struct("vendor_id", "status")
    changed = sightings.withColumn("changed", ~state.eqNullSafe(F.lag(state).over(in_time)))
    periods = (changed.withColumn("period", F.count_if("changed").over(in_time))
               .groupBy("vehicle_id", "period", "vendor_id", "status")
               .agg(F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("sightings")))
    until = F.lead("valid_from").over(Window.partitionBy("vehicle_id").orderBy("valid_from"))
    return periods.select("vehicle_id", "vendor_id", "status", "valid_from", until.alias("valid_to"), "sightings")


def registry_counts(registry: DataFrame) -> DataFrame:
    return registry.groupBy("vendor_id", "status").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count_if(F.col("wheelchair")).alias("wheelchair_vehicles"))


def zone_registry_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known record of every zone across all fetches."""
    records = response_records(responses(spark, data_dir)).where(F.col("zone_id").isNotNull())
    latest = latest_per_key(records.select("zone_id", *RECORD_ORDER, "name", "borough", "centroid"),
                            ["zone_id"], RECORD_ORDER)
    return latest.select("zone_id", "name", "borough",
                         F.col("centroid.lat").alias("lat"), F.col("centroid.lon").alias("lon"))


__all__ = [ "api_fetch_failures",
           "api_response_records", "response_items", "vehicle_registry_gold", "vehicle_registry_history",
           "vehicle_registry_upsert", "zone_registry_snapshot"]


def api_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: attempts, failures, last attempt, last success, and failures since that success.

    Shows which endpoints have gone stale.
    """
    meta = responses(spark, data_dir).select("source_name", "fetched_at",
                                             failure_reason().isNotNull().alias("failed"))
    last_ok = meta.groupBy("source_name").agg(
        F.max(F.when(~F.col("failed"), F.col("fetched_at"))).alias("last_success_at"))
    return (meta.join(last_ok, meta.source_name.eqNullSafe(last_ok.source_name), "left")
            .drop(last_ok.source_name)
            .groupBy("source_name").agg(
                F.count(F.lit(1)).alias("attempts"),
                F.count_if("failed").alias("failures"),
                F.max("fetched_at").alias("last_attempt_at"),
                F.max("last_success_at").alias("last_success_at"),
                F.count_if(F.col("failed") & (F.col("last_success_at").isNull()
                                              | (F.col("fetched_at") > F.col("last_success_at"))))
                .alias("failures_since_success")))


# What api_source_freshness returns, as a DuckDB statement over api_responses.
SOURCE_FRESHNESS_SQL = """
WITH flagged AS (
  SELECT source_name, timezone('UTC', fetched_at) AS fetched_at,
         NOT coalesce(status_code BETWEEN 200 AND 299
                      AND CASE WHEN json_valid(body) THEN json_type(body) END IN ('ARRAY', 'OBJECT'), false)
           AS failed
  FROM api_responses),
last_ok AS (
  SELECT source_name, max(fetched_at) FILTER (WHERE NOT failed) AS last_success_at
  FROM flagged GROUP BY ALL)
SELECT source_name, count(*) AS attempts, count(*) FILTER (WHERE failed) AS failures,
       max(fetched_at) AS last_attempt_at, max(last_success_at) AS last_success_at,
       count(*) FILTER (WHERE failed AND (last_success_at IS NULL OR fetched_at > last_success_at))
         AS failures_since_success
FROM flagged LEFT JOIN last_ok USING (source_name) GROUP BY ALL"""
