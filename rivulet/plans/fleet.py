"""Trips joined with the vehicle and zone registries."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rivulet.operators.periods import with_period
from rivulet.operators.upsert import first_per_key
from rivulet.plans.dispatch import ARRIVAL_ORDER
from rivulet.plans.product import refine
from rivulet.plans.registry import vehicle_registry_history, zone_registry_snapshot
from rivulet.plans.trips import TRIP_METRICS, parsed_messages
from rivulet.session import PRODUCT_SQL_CONF, new_run_dir, sql_conf


def silver_trips(spark: SparkSession, data_dir: str, more_fields: str) -> DataFrame:
    """Silver rows with more fields of the message, and its place in the topic."""
    spec = dataclasses.replace(TRIP_METRICS, bronze_ddl=f"{TRIP_METRICS.bronze_ddl}, {more_fields}")
    return refine(parsed_messages(spark, data_dir, spec, keep=ARRIVAL_ORDER), spec)


def trip_fleet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, vehicles and fares by the status that the registry gave the vehicle at pickup.

    Shows suspended, retired and unregistered vehicles on the road.  Trips without a readable
    pickup time are left out.
    """
    history = f"{new_run_dir(spark, 'trip_fleet_check')}/tables/registry/vehicle_history"
    vehicle_registry_history(spark, data_dir).select("vehicle_id", "status", "valid_from", "valid_to").write.parquet(history)
    with sql_conf(spark, PRODUCT_SQL_CONF):
        trips = silver_trips(spark, data_dir, "vehicle_id STRING").where("pickup_datetime IS NOT NULL") \
            .select("vendor_id", "vehicle_id", "pickup_datetime", "fare_amount")
        checked = with_period(trips, spark.read.parquet(history), ["vehicle_id"], "pickup_datetime")
        return checked.groupBy("vendor_id", F.col("period").isNotNull().alias("registered"),
                               F.col("period.status").alias("status")).agg(
            F.count(F.lit(1)).alias("trips"), F.count_distinct("vehicle_id").alias("vehicles"),
            F.sum("fare_amount").alias("total_fare"))


def trip_borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and fares per UTC pickup day and borough, each trip once however often it was sent.

    The first message of a trip to arrive counts.  Trips are summed up by zone before the zones'
    boroughs are looked up, so the join is small; trips without a listed zone have no borough.
    """
    with sql_conf(spark, PRODUCT_SQL_CONF):
        trips = silver_trips(spark, data_dir, "trip_id STRING, pickup_zone INT").select(
            "trip_id", *ARRIVAL_ORDER, "pickup_datetime", "pickup_zone", "fare_amount")
        by_zone = first_per_key(trips, "trip_id", ARRIVAL_ORDER).groupBy(
            F.to_date("pickup_datetime").alias("pickup_day"), "pickup_zone").agg(
            F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("total_fare"))
        zones = zone_registry_snapshot(spark, data_dir).select(F.col("zone_id").alias("pickup_zone"), "borough")
        return by_zone.join(zones, "pickup_zone", "left").groupBy("pickup_day", "borough").agg(
            F.sum("trips").alias("trips"), F.sum("total_fare").alias("total_fare"))


HOUR = 3600 * 10**6
LONGEST_TRIP_HOURS = 24


def fleet_occupancy_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles with passengers and the minutes they were occupied, per vendor and UTC hour.

    Time that several trips of a vehicle cover counts once, so resent messages change nothing.
    Trips of over a day, or without a positive length, are taken for errors.  Each trip is cut
    at full hours first: overlaps are then found within one hour of one vehicle, however
    many trips the vehicle has.
    """
    with sql_conf(spark, PRODUCT_SQL_CONF):
        trips = silver_trips(spark, data_dir, "vehicle_id STRING").select(
            "vendor_id", "vehicle_id", F.unix_micros("pickup_datetime").alias("since"),
            F.unix_micros("dropoff_datetime").alias("until"))
        trips = trips.where(F.col("vehicle_id").isNotNull() & (F.col("until") > F.col("since"))
                            & (F.col("until") - F.col("since") <= LONGEST_TRIP_HOURS * HOUR))
        first = F.col("since") - F.pmod("since", F.lit(HOUR))
        parts = trips.select("*", F.explode(F.sequence(first, F.col("until") - 1, F.lit(HOUR))).alias("hour"))
        parts = parts.groupBy("vendor_id", "vehicle_id", "hour", F.greatest("since", "hour").alias("since")).agg(
            F.max(F.least("until", F.col("hour") + HOUR)).alias("until"))
        earlier = Window.partitionBy("vendor_id", "vehicle_id", "hour").orderBy("since").rowsBetween(
            Window.unboundedPreceding, -1)
        new_from = F.greatest("since", F.max("until").over(earlier))
        added = parts.withColumn("added", F.greatest(F.col("until") - new_from, F.lit(0)))
        vehicles = added.groupBy("vendor_id", "vehicle_id", "hour").agg(F.sum("added").alias("occupied"))
        return vehicles.groupBy("vendor_id", F.timestamp_micros("hour").alias("hour_start")).agg(
            F.count(F.lit(1)).alias("vehicles"), (F.sum("occupied") / F.lit(60 * 10**6)).alias("occupied_minutes"))
