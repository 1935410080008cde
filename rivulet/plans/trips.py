"""Jobs over the trip topic: the trip product's layers and its reports.

Every job takes the Spark session and the folder holding the topic stand-ins
and ``product_specs``, and returns a DataFrame.  Layer jobs run the real
streaming queries into fresh locations under the shared root and return a
batch read of the table they wrote; report jobs are batch plans over the same
pure layer functions, so they agree with the streams row for row.
"""

from __future__ import annotations

import dataclasses
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from rivulet.functions.datetimes import timestamp_sql
from rivulet.functions.payload import decode_payload, encode_json
from rivulet.operators.rules import apply_rules
from rivulet.plans.product import (
    ProductLocations,
    ProductPipeline,
    ddl_schema,
    parse_messages,
    refine,
)
from rivulet.session import PRODUCT_SQL_CONF, new_run_dir, sql_conf
from rivulet.sources.topics import FileTopic, header, headers, topic_tables
from rivulet.spec import ProductSpec, TimeWindow, find_spec, load_specs

MESSAGE_KEY = ("msg_partition", "msg_offset")

#: The trip product's own rules, which its layer jobs and reports follow.
TRIP_METRICS = ProductSpec(
    product_name="trip_metrics", topic="trips",
    bronze_ddl="vendor_id STRING, pickup_datetime STRING, dropoff_datetime STRING, passenger_count INT, "
               "trip_distance DOUBLE, rate_code_id INT, payment_type INT, fare_amount DOUBLE, tip_amount DOUBLE",
    transformations=tuple(f"{timestamp_sql(c)} AS {c}" for c in ("pickup_datetime", "dropoff_datetime")),
    enrichments=("ROUND((unix_timestamp(dropoff_datetime) - unix_timestamp(pickup_datetime)) / 60, 2) "
                 "AS trip_duration_minutes",),
    filters=("fare_amount > 0 AND trip_distance > 0",), group_by=("vendor_id",),
    time_window=TimeWindow("pickup_datetime", "10 minutes"),
    expressions=("sum(fare_amount) AS total_fare", "avg(tip_amount) AS avg_tip",
                 "sum(trip_distance) AS total_distance"),
    bronze_table="bronze.trip_metrics", silver_table="silver.trip_metrics", gold_table="gold.trip_metrics")


def product_spec(spark: SparkSession, data_dir: str, name: str) -> ProductSpec:
    """The first spec called ``name`` in the folder's ``product_specs`` table."""
    return find_spec(load_specs(spark, f"{data_dir}/product_specs.parquet"), name)


def pipeline(spark: SparkSession, data_dir: str, spec: ProductSpec, run_name: str,
             root: str | None = None, **options) -> ProductPipeline:
    """A pipeline for ``spec`` over the folder's topic, writing under a fresh root."""
    topics = topic_tables(data_dir)
    if spec.topic not in topics:
        raise ValueError(f"product {spec.product_name!r} reads topic {spec.topic!r}; "
                         f"{data_dir} holds {sorted(topics)}")
    root = root or new_run_dir(spark, run_name)
    return ProductPipeline(spark, spec, topics[spec.topic], ProductLocations.under(root), **options)


def messages(spark: SparkSession, data_dir: str, topic: str = "trips") -> DataFrame:
    return topic_tables(data_dir)[topic].read_batch(spark)


def parsed_messages(spark: SparkSession, data_dir: str, spec: ProductSpec,
                    keep=MESSAGE_KEY) -> DataFrame:
    """Each message with its position and its payload parsed by the bronze DDL."""
    return parse_messages(messages(spark, data_dir, spec.topic), ddl_schema(spark, spec.bronze_ddl), keep)


# -- column-level steps -----------------------------------------------------

def trip_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload bytes as UTF-8 text, keyed by topic position."""
    return messages(spark, data_dir).select(*MESSAGE_KEY, decode_payload(F.col("value")).alias("payload"))


def trip_message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message parsed permissively against the trip bronze DDL."""
    return parsed_messages(spark, data_dir, TRIP_METRICS)


def trip_timestamp_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spec's transformation rules on every parsed message, unfiltered."""
    spec = TRIP_METRICS
    with sql_conf(spark, PRODUCT_SQL_CONF):
        df = apply_rules(parsed_messages(spark, data_dir, spec), spec.transformations)
        return df.select(*MESSAGE_KEY, "pickup_datetime", "dropoff_datetime")


def trip_duration_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spec's enrichment rule (trip duration in minutes), unfiltered."""
    spec = TRIP_METRICS
    with sql_conf(spark, PRODUCT_SQL_CONF):
        df = apply_rules(parsed_messages(spark, data_dir, spec), spec.transformations)
        df = apply_rules(df, spec.enrichments)
        return df.select(*MESSAGE_KEY, "trip_duration_minutes")


def trip_positive_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that pass the spec's filters (positive fare and distance)."""
    spec = TRIP_METRICS
    with sql_conf(spark, PRODUCT_SQL_CONF):
        silver = refine(parsed_messages(spark, data_dir, spec), spec)
        return silver.select(*MESSAGE_KEY, "fare_amount", "trip_distance")


# -- streaming layers -------------------------------------------------------

def trip_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the trips topic into an append-only bronze table and read it."""
    p = pipeline(spark, data_dir, TRIP_METRICS, "trip_bronze_ingest")
    p.refresh(["bronze"])
    return p.read_bronze()


def trip_bronze_with_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze keeping topic position, broker time and raw bytes beside the fields."""
    p = pipeline(spark, data_dir, TRIP_METRICS, "trip_bronze_with_payload",
                 keep_payload=True)
    p.refresh(["bronze"])
    return p.read_bronze()


def trip_silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain bronze, then refine it into silver, and read silver."""
    p = pipeline(spark, data_dir, TRIP_METRICS, "trip_silver_refine")
    p.refresh(["bronze", "silver"])
    return p.read_silver()


def trip_gold_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three layers as streams; gold read back after the upserts."""
    p = pipeline(spark, data_dir, TRIP_METRICS, "trip_gold_rollup")
    p.refresh()
    return p.read_gold()


def trip_product_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the trip product from its spec (first spec of the name wins)."""
    p = pipeline(spark, data_dir, product_spec(spark, data_dir, "trip_metrics"), "trip_product_refresh")
    p.refresh()
    return p.read_gold()


def trip_gold_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from all of an existing silver into new table and checkpoint folders."""
    p = pipeline(spark, data_dir, TRIP_METRICS, "trip_gold_full_refresh")
    p.refresh()
    return p.rebuild_gold("gold.trip_metrics_rebuilt").read_gold()


def trip_gold_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold with a one-day watermark on pickup time: bounded state, late trips dropped."""
    p = pipeline(spark, data_dir, TRIP_METRICS, "trip_gold_watermarked",
                 watermark_delay="1 day")
    p.refresh()
    return p.read_gold()


def trip_json_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows re-encoded as keyless JSON messages, published to a file topic."""
    p = pipeline(spark, data_dir, TRIP_METRICS, "trip_json_republish")
    p.refresh(["bronze"])
    bronze = p.read_bronze()
    out = FileTopic(f"{p.locations.tables}/topics/trips_republished")
    out.publish(bronze.select(F.lit("trips").alias("topic"), F.lit(None).cast("binary").alias("msg_key"),
                              encode_json(*bronze.columns).alias("value")))
    return out.read_batch(spark).select("value")


# -- gold variants through the same rollup ----------------------------------

def _variant(spark: SparkSession, data_dir: str, name: str, group_by, expressions,
             window: TimeWindow | None = None) -> ProductPipeline:
    spec = TRIP_METRICS
    return pipeline(spark, data_dir, spec.with_gold(group_by, expressions, window,
                                                   gold_table=f"gold.{name}"), name)


def trip_vendor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time totals per vendor, upserted by vendor (NULL vendor is one row)."""
    p = _variant(spark, data_dir, "trip_vendor_totals", ["vendor_id"],
                 ["count(*) AS trips", "sum(fare_amount) AS total_fare",
                  "avg(tip_amount) AS avg_tip", "sum(trip_distance) AS total_distance"])
    p.refresh()
    return p.read_gold()


def trip_grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row gold of overall totals, replaced whole by each update."""
    p = _variant(spark, data_dir, "trip_grand_totals", [],
                 ["count(*) AS trips", "sum(fare_amount) AS total_fare",
                  "avg(tip_amount) AS avg_tip", "sum(trip_distance) AS total_distance"])
    p.refresh()
    gold = p.read_gold()
    if gold.limit(1).count():
        return gold
    # An empty silver emits no group; the aggregate of no rows is still one row.
    return p.gold_frame(p.read_silver())


def trip_window_metrics_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship gold as one batch plan over the whole topic."""
    return pipeline(spark, data_dir, TRIP_METRICS, "trip_window_metrics_batch").backfill()


def trip_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, fare range and distance spread per hourly window and payment type."""
    return _variant(spark, data_dir, "trip_window_stats", ["payment_type"],
                    ["count(*) AS trips", "min(fare_amount) AS min_fare", "max(fare_amount) AS max_fare",
                     "stddev_samp(trip_distance) AS stddev_distance"],
                    TimeWindow("pickup_datetime", "1 hour")).backfill()


def trip_hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean distance and mean fare per vendor and UTC hour of pickup."""
    return _variant(spark, data_dir, "trip_hour_of_day_profile",
                    ["vendor_id", "hour(pickup_datetime) AS pickup_hour"],
                    ["count(*) AS trips", "avg(trip_distance) AS avg_distance",
                     "avg(fare_amount) AS avg_fare"]).backfill()


def trip_rate_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, fare, mean tip and mean duration per rate code and payment type."""
    return _variant(spark, data_dir, "trip_rate_payment_summary", ["rate_code_id", "payment_type"],
                    ["count(*) AS trips", "sum(fare_amount) AS total_fare", "avg(tip_amount) AS avg_tip",
                     "avg(trip_duration_minutes) AS avg_duration_minutes"]).backfill()


def trip_negative_duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips whose dropoff precedes pickup, per vendor and UTC pickup day."""
    return _variant(spark, data_dir, "trip_negative_duration_audit",
                    ["vendor_id", "to_date(pickup_datetime) AS pickup_day"],
                    ["count(*) AS trips", "count_if(trip_duration_minutes < 0) AS negative_durations",
                     "count_if(trip_duration_minutes IS NULL) AS null_durations",
                     "count_if(trip_duration_minutes < 0) / count(*) AS negative_share"]).backfill()


def trip_fare_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare median, 90th and 99th percentiles per vendor and pickup day."""
    quantiles = "percentile_approx(fare_amount, array(0.5, 0.9, 0.99), 10000)"
    gold = _variant(spark, data_dir, "trip_fare_quantiles_approx",
                    ["vendor_id", "to_date(pickup_datetime) AS pickup_day"],
                    ["count(*) AS trips", f"{quantiles} AS fares"]).backfill()
    return gold.select("vendor_id", "pickup_day", "trips",
                       *[F.col("fares")[i].alias(n) for i, n in enumerate(("fare_p50", "fare_p90", "fare_p99"))])


def trip_vehicle_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vehicles per vendor and pickup day; bronze widened by vehicle_id."""
    spec = TRIP_METRICS
    wide = spec.with_gold(["vendor_id", "to_date(pickup_datetime) AS pickup_day"],
                          ["count(*) AS trips", "approx_count_distinct(vehicle_id, 0.01) AS vehicles"])
    wide = dataclasses.replace(wide, bronze_ddl=spec.bronze_ddl + ", vehicle_id STRING")
    return pipeline(spark, data_dir, wide, "trip_vehicle_distinct_approx").backfill()


# -- reports over messages ---------------------------------------------------

def trip_source_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range, message count and broker time range per topic partition."""
    return messages(spark, data_dir).groupBy("msg_partition").agg(
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_ts").alias("first_ts"), F.max("msg_ts").alias("last_ts"))


def trip_tip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of bronze rows carrying a tip, per vendor: producers on the old version."""
    bronze = parsed_messages(spark, data_dir, TRIP_METRICS, keep=())
    return bronze.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count("tip_amount").alias("with_tip"),
        (F.count("tip_amount") / F.count(F.lit(1))).alias("tip_share"))


def trip_parse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: unreadable, pickup-less, bad-pickup, vendor-less and rejected counts."""
    spec = TRIP_METRICS
    fields = ddl_schema(spark, spec.bronze_ddl).fieldNames()
    with sql_conf(spark, PRODUCT_SQL_CONF):
        parsed = parsed_messages(spark, data_dir, spec, keep=("msg_partition",))
        flagged = parsed.select(
            "*", reduce(lambda a, b: a & b, [F.col(c).isNull() for c in fields]).alias("_unreadable"),
            F.col("pickup_datetime").alias("_pickup_text"))
        refined = apply_rules(apply_rules(flagged, spec.transformations), spec.enrichments)
        kept = reduce(lambda a, b: a & b,
                      [F.coalesce(F.expr(p), F.lit(False)) for p in spec.filters], F.lit(True))
        return refined.groupBy("msg_partition").agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if("_unreadable").alias("unreadable"),
            F.count_if(F.col("_pickup_text").isNull()).alias("missing_pickup"),
            F.count_if(F.col("_pickup_text").isNotNull() & F.col("pickup_datetime").isNull())
             .alias("bad_pickup"),
            F.count_if(F.col("vendor_id").isNull()).alias("missing_vendor"),
            F.count_if(~kept).alias("rejected"))


def trip_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker time minus pickup time per arrival day: what a watermark would drop."""
    spec = TRIP_METRICS
    with sql_conf(spark, PRODUCT_SQL_CONF):
        parsed = parsed_messages(spark, data_dir, spec, keep=("msg_ts",))
        timed = apply_rules(parsed, spec.transformations).where(F.col("pickup_datetime").isNotNull())
        lateness = F.unix_micros("msg_ts") - F.unix_micros("pickup_datetime")
        return timed.groupBy(F.to_date("msg_ts").alias("arrival_day")).agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(lateness > 3600 * 10**6).alias("late_1h"),
            F.count_if(lateness > 86400 * 10**6).alias("late_1d"),
            (F.max(lateness) / F.lit(60 * 10**6)).alias("max_lateness_minutes"))


def trip_zone_demand_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``trip_zone_demand`` product from its widened spec: hourly demand per pickup zone."""
    spec = product_spec(spark, data_dir, "trip_zone_demand")
    # At its default precision the estimate can miss one of a zone's few vehicles.
    expressions = tuple(e.replace("approx_count_distinct(vehicle_id)", "approx_count_distinct(vehicle_id, 0.01)")
                        for e in spec.expressions)
    p = pipeline(spark, data_dir, dataclasses.replace(spec, expressions=expressions),
                 "trip_zone_demand_product")
    p.refresh()
    return p.read_gold()


# -- rejected messages -------------------------------------------------------

def rejected_trips(messages: DataFrame) -> DataFrame:
    """Messages that the trip product's filters reject: the payload, with origin and reason as headers.

    A payload without a single readable field is ``unreadable``; otherwise a value that the
    filters need is missing (``missing_value``), or it is there and fails them (``not_positive``).
    """
    spark = messages.sparkSession
    schema = ddl_schema(spark, TRIP_METRICS.bronze_ddl)
    with sql_conf(spark, PRODUCT_SQL_CONF):
        parsed = parse_messages(messages, schema, keep=(*MESSAGE_KEY, "value"))
        passed = reduce(lambda a, b: a & b, [F.expr(p) for p in TRIP_METRICS.filters])
        reason = (F.when(reduce(lambda a, b: a & b, [F.col(c).isNull() for c in schema.fieldNames()]), "unreadable")
                  .when(F.col("fare_amount").isNull() | F.col("trip_distance").isNull(), "missing_value")
                  .otherwise("not_positive"))
        return parsed.where(~F.coalesce(passed, F.lit(False))).select("value", headers(
            partition=F.col("msg_partition"), offset=F.col("msg_offset"), reason=reason))


def publish_rejected_trips(spark: SparkSession, source: FileTopic, dead_letters: FileTopic, checkpoint: str) -> None:
    """Send what has been rejected since the last run to the dead-letter topic."""
    dead_letters.publish_stream(rejected_trips(source.read_stream(spark)), checkpoint, "trip_dead_letters")


def trip_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip message that silver rejects, published with its reason to a dead-letter topic."""
    root = new_run_dir(spark, "trip_dead_letters")
    topic = FileTopic(f"{root}/topics/trips_rejected")
    publish_rejected_trips(spark, topic_tables(data_dir)["trips"], topic, f"{root}/checkpoints/trips_rejected")
    return topic.read_with_headers(spark).select(
        header("partition").cast("int").alias("msg_partition"), header("offset").cast("bigint").alias("msg_offset"),
        "value", header("reason").alias("reason"))


# -- rules with functions of their own ---------------------------------------

#: Reads every datetime that the trip product reads, and month-first ones too.
READ_TIME = f"""read_time(text STRING) RETURNS TIMESTAMP RETURN coalesce(
    {timestamp_sql("text")},
    CASE WHEN text RLIKE r'^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}\\z'
         THEN try_to_timestamp(text, 'MM/dd/yyyy HH:mm') END)"""


def trip_custom_function_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip product with a function of its owner in a rule, which also reads month-first pickups."""
    spec = dataclasses.replace(
        TRIP_METRICS, functions=(READ_TIME,),
        transformations=("read_time(pickup_datetime) AS pickup_datetime", *TRIP_METRICS.transformations[1:]))
    p = pipeline(spark, data_dir, spec, "trip_custom_function_product")
    p.refresh()
    return p.read_gold()
