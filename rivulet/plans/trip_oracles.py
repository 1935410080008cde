"""DuckDB statements that state what the trip jobs return, used as tests.

They run over the raw tables registered as views under their names and
restate the parsing rules independently of Spark: a payload counts only if
it is valid UTF-8 holding one JSON object; a text field takes a JSON string,
number or boolean as text; an INT takes only a JSON integer in range; a
DOUBLE takes any JSON number; datetimes are ISO text with a 'T' or space, an
optional fraction of up to six digits and an optional Z or +hh:mm offset,
read as UTC.  Every statement is independent of the DuckDB session's zone.
"""

from __future__ import annotations


def text_value(path: str) -> str:
    return (f"CASE WHEN json_type(o, '$.{path}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
            f"THEN json_extract_string(o, '$.{path}') END")


def int_value(path: str) -> str:
    return (f"CASE WHEN json_type(o, '$.{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(o, '$.{path}') AS INTEGER) END")


def double_value(path: str) -> str:
    return (f"CASE WHEN json_type(o, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract_string(o, '$.{path}') AS DOUBLE) END")


def _text(field: str) -> str:
    return f"{text_value(field)} AS {field}"


def _int(field: str) -> str:
    return f"{int_value(field)} AS {field}"


def _double(field: str) -> str:
    return f"{double_value(field)} AS {field}"


def timestamp_value(text: str) -> str:
    iso = r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$'"
    local = (rf"TRY_CAST(regexp_extract({text}, '^(\d{{4}}-\d{{2}}-\d{{2}})', 1) || ' ' || "
             rf"regexp_extract({text}, '[T ](\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?)', 1) AS TIMESTAMP)")
    offset = (rf"CASE WHEN regexp_matches({text}, '[+-]\d{{2}}:\d{{2}}$') THEN "
              rf"(CASE WHEN regexp_extract({text}, '([+-])\d{{2}}:\d{{2}}$', 1) = '+' THEN 1 ELSE -1 END) * "
              rf"(CAST(regexp_extract({text}, '(\d{{2}}):\d{{2}}$', 1) AS INTEGER) * 60 + "
              rf"CAST(regexp_extract({text}, '(\d{{2}})$', 1) AS INTEGER)) ELSE 0 END")
    return (f"CASE WHEN regexp_full_match({text}, {iso}) "
            f"THEN {local} - to_minutes(CAST({offset} AS BIGINT)) END")


# Every trip message with its position, broker time (UTC) and parsed fields.
TRIP_ROWS_SQL = f"""
WITH decoded AS (
  SELECT msg_partition, msg_offset, timezone('UTC', msg_ts) AS msg_ts, value, try(decode(value)) AS t
  FROM trip_messages),
objects AS (
  SELECT *, CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS o FROM decoded),
bronze AS (
  SELECT msg_partition, msg_offset, msg_ts, value,
         {_text('vendor_id')}, {_text('pickup_datetime')}, {_text('dropoff_datetime')},
         {_int('passenger_count')}, {_double('trip_distance')}, {_int('rate_code_id')},
         {_int('payment_type')}, {_double('fare_amount')}, {_double('tip_amount')},
         {_text('vehicle_id')}, {_int('pickup_zone')}
  FROM objects),
timed AS (
  SELECT * REPLACE ({timestamp_value('pickup_datetime')} AS pickup_datetime,
                    {timestamp_value('dropoff_datetime')} AS dropoff_datetime),
         pickup_datetime AS pickup_text, dropoff_datetime AS dropoff_text
  FROM bronze),
enriched AS (
  SELECT *, round(date_diff('second', date_trunc('second', pickup_datetime),
                            date_trunc('second', dropoff_datetime)) / 60.0, 2) AS trip_duration_minutes
  FROM timed),
silver AS (
  SELECT * FROM enriched WHERE fare_amount > 0 AND trip_distance > 0)
"""

MESSAGE_PARSE_SQL = TRIP_ROWS_SQL + """
SELECT msg_partition, msg_offset, vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
       trip_distance, rate_code_id, payment_type, fare_amount, tip_amount
FROM bronze"""

TIMESTAMP_CAST_SQL = TRIP_ROWS_SQL + """
SELECT msg_partition, msg_offset, pickup_datetime, dropoff_datetime FROM timed"""

DURATION_SQL = TRIP_ROWS_SQL + """
SELECT msg_partition, msg_offset, trip_duration_minutes FROM enriched"""

POSITIVE_FILTER_SQL = TRIP_ROWS_SQL + """
SELECT msg_partition, msg_offset, fare_amount, trip_distance FROM silver"""

SILVER_SQL = TRIP_ROWS_SQL + """
SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id,
       payment_type, fare_amount, tip_amount, trip_duration_minutes
FROM silver"""

BRONZE_SQL = TRIP_ROWS_SQL + """
SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id,
       payment_type, fare_amount, tip_amount
FROM bronze"""

WINDOW_METRICS_SQL = TRIP_ROWS_SQL + """
SELECT time_bucket(INTERVAL 10 MINUTE, pickup_datetime, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 10 MINUTE, pickup_datetime, TIMESTAMP '1970-01-01') + INTERVAL 10 MINUTE AS window_end,
       vendor_id, sum(fare_amount) AS total_fare, avg(tip_amount) AS avg_tip,
       sum(trip_distance) AS total_distance
FROM silver WHERE pickup_datetime IS NOT NULL
GROUP BY ALL"""

VENDOR_TOTALS_SQL = TRIP_ROWS_SQL + """
SELECT vendor_id, count(*) AS trips, sum(fare_amount) AS total_fare, avg(tip_amount) AS avg_tip,
       sum(trip_distance) AS total_distance
FROM silver GROUP BY ALL"""

GRAND_TOTALS_SQL = TRIP_ROWS_SQL + """
SELECT count(*) AS trips, sum(fare_amount) AS total_fare, avg(tip_amount) AS avg_tip,
       sum(trip_distance) AS total_distance
FROM silver"""

WINDOW_STATS_SQL = TRIP_ROWS_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, pickup_datetime, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 1 HOUR, pickup_datetime, TIMESTAMP '1970-01-01') + INTERVAL 1 HOUR AS window_end,
       payment_type, count(*) AS trips, min(fare_amount) AS min_fare, max(fare_amount) AS max_fare,
       stddev_samp(trip_distance) AS stddev_distance
FROM silver WHERE pickup_datetime IS NOT NULL
GROUP BY ALL"""

HOUR_OF_DAY_SQL = TRIP_ROWS_SQL + """
SELECT vendor_id, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare
FROM silver GROUP BY ALL"""

RATE_PAYMENT_SQL = TRIP_ROWS_SQL + """
SELECT rate_code_id, payment_type, count(*) AS trips, sum(fare_amount) AS total_fare,
       avg(tip_amount) AS avg_tip, avg(trip_duration_minutes) AS avg_duration_minutes
FROM silver GROUP BY ALL"""

NEGATIVE_DURATION_SQL = TRIP_ROWS_SQL + """
SELECT vendor_id, CAST(pickup_datetime AS DATE) AS pickup_day, count(*) AS trips,
       count(*) FILTER (WHERE trip_duration_minutes < 0) AS negative_durations,
       count(*) FILTER (WHERE trip_duration_minutes IS NULL) AS null_durations,
       count(*) FILTER (WHERE trip_duration_minutes < 0) / count(*) AS negative_share
FROM silver GROUP BY ALL"""

TIP_COVERAGE_SQL = TRIP_ROWS_SQL + """
SELECT vendor_id, count(*) AS messages, count(tip_amount) AS with_tip,
       count(tip_amount) / count(*) AS tip_share
FROM bronze GROUP BY ALL"""

SOURCE_OFFSETS_SQL = """
SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS messages, timezone('UTC', min(msg_ts)) AS first_ts, timezone('UTC', max(msg_ts)) AS last_ts
FROM trip_messages GROUP BY ALL"""

PARSE_QUALITY_SQL = TRIP_ROWS_SQL + """
SELECT msg_partition, count(*) AS messages,
       count(*) FILTER (WHERE vendor_id IS NULL AND pickup_text IS NULL AND dropoff_text IS NULL
                        AND passenger_count IS NULL AND trip_distance IS NULL AND rate_code_id IS NULL
                        AND payment_type IS NULL AND fare_amount IS NULL AND tip_amount IS NULL)
         AS unreadable,
       count(*) FILTER (WHERE pickup_text IS NULL) AS missing_pickup,
       count(*) FILTER (WHERE pickup_text IS NOT NULL AND pickup_datetime IS NULL) AS bad_pickup,
       count(*) FILTER (WHERE vendor_id IS NULL) AS missing_vendor,
       count(*) FILTER (WHERE NOT coalesce(fare_amount > 0 AND trip_distance > 0, false)) AS rejected
FROM enriched GROUP BY ALL"""

LATE_ARRIVALS_SQL = TRIP_ROWS_SQL + """
SELECT CAST(msg_ts AS DATE) AS arrival_day, count(*) AS messages,
       count(*) FILTER (WHERE epoch_us(msg_ts) - epoch_us(pickup_datetime) > 3600000000) AS late_1h,
       count(*) FILTER (WHERE epoch_us(msg_ts) - epoch_us(pickup_datetime) > 86400000000) AS late_1d,
       max(epoch_us(msg_ts) - epoch_us(pickup_datetime)) / 60000000.0 AS max_lateness_minutes
FROM timed WHERE pickup_datetime IS NOT NULL GROUP BY ALL"""

AWKWARD_RULES_SQL = TRIP_ROWS_SQL + """
SELECT vendor_id || ' as fleet' AS "vendor label", sum(fare_amount * 2 + 1) AS fare_sum, count(*) AS n
FROM bronze WHERE fare_amount * 2 + 1 > 1 GROUP BY ALL"""

HOURLY_DISTANCE_SQL = TRIP_ROWS_SQL + """
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS "hour(pickup_datetime)", avg(trip_distance) AS avg_distance
FROM timed GROUP BY ALL"""

BRONZE_WITH_PAYLOAD_SQL = TRIP_ROWS_SQL + """
SELECT msg_partition, msg_offset, msg_ts, value, vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
       trip_distance, rate_code_id, payment_type, fare_amount, tip_amount
FROM bronze"""
