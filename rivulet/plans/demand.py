"""Forecast demand from the trips seen so far."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rivulet.plans.fleet import silver_trips
from rivulet.session import PRODUCT_SQL_CONF, sql_conf

#: How many trips of all zones it takes before a zone's own hours outweigh theirs.
HOUR_PRIOR = 24
#: How many trips it takes before weekdays are told apart.
WEEKDAY_PRIOR = 1000


def forecast_demand(pickups: DataFrame, start: dt.date, history_days: int, horizon_days: int) -> DataFrame:
    """``expected_trips`` of each ``pickup_zone`` for every hour of ``horizon_days`` from ``start`` on.

    ``pickups`` has a ``pickup_zone`` and a ``pickup_datetime`` in the ``history_days`` before
    ``start``.  A zone's trips a day are spread over the hours as in that zone, drawn towards
    all zones while it has few trips, and raised or lowered by the weekday.  Only sums are joined.
    """
    counts = pickups.groupBy("pickup_zone", F.hour("pickup_datetime").alias("hour"),
                             F.weekday("pickup_datetime").alias("weekday")).agg(F.count(F.lit(1)).alias("n"))
    zones = counts.groupBy("pickup_zone").agg(F.sum("n").alias("in_zone"))
    own_hours = counts.groupBy("pickup_zone", "hour").agg(F.sum("n").alias("in_zone_hour"))
    # At most 24 and 7 rows, so their totals are no work for one task.
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    all_hours = counts.groupBy("hour").agg(F.sum("n").alias("n")).select("hour", (F.col("n") / total).alias("usual"))
    days = Counter((start - dt.timedelta(days=i + 1)).weekday() for i in range(history_days))
    share = F.create_map(*[F.lit(x) for day, n in days.items() for x in (day, n / history_days)])[F.col("weekday")]
    weekdays = counts.groupBy("weekday").agg(F.sum("n").alias("n")).select("weekday", (
        (F.col("n") + WEEKDAY_PRIOR * share) / ((total + WEEKDAY_PRIOR) * share)).alias("busier"))

    first = F.unix_micros(F.lit(dt.datetime.combine(start, dt.time(), dt.timezone.utc)))
    hours = F.transform(F.sequence(F.lit(0), F.lit(24 * horizon_days - 1)),
                        lambda i: F.timestamp_micros(first + i * F.lit(3600 * 10**6)))
    wanted = zones.select("*", F.explode(hours).alias("hour_start")).select(
        "*", F.hour("hour_start").alias("hour"), F.weekday("hour_start").alias("weekday"))
    known = (wanted.join(own_hours, ["pickup_zone", "hour"], "left").join(all_hours, "hour", "left")
             .join(weekdays, "weekday", "left"))
    in_hour = F.coalesce("in_zone_hour", F.lit(0)) + HOUR_PRIOR * F.coalesce("usual", F.lit(0.0))
    return known.select("pickup_zone", "hour_start", (
        F.col("in_zone") / history_days * in_hour / (F.col("in_zone") + HOUR_PRIOR)
        * F.coalesce("busier", F.lit(1.0))).alias("expected_trips"))


def trip_demand_forecast(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2026, 3, 25),
                         history_days: int = 24, horizon_days: int = 7) -> DataFrame:
    """Trips expected in each pickup zone and hour of the week from ``start`` on.

    Only messages that had arrived by then are used, each time they were sent.
    """
    with sql_conf(spark, PRODUCT_SQL_CONF):
        until = F.lit(dt.datetime.combine(start, dt.time(), dt.timezone.utc))
        since = F.lit(dt.datetime.combine(start - dt.timedelta(days=history_days), dt.time(), dt.timezone.utc))
        known = silver_trips(spark, data_dir, "pickup_zone INT").where(
            (F.col("msg_ts") < until) & F.col("pickup_zone").isNotNull()
            & (F.col("pickup_datetime") >= since) & (F.col("pickup_datetime") < until))
        return forecast_demand(known.select("pickup_zone", "pickup_datetime"), start, history_days, horizon_days)
