"""DuckDB statements that state what the dispatch jobs return, used as tests.

Parsing follows the same rules as the trip statements; in addition ``zone``
is a struct only when it is a JSON object, ``tags`` a list only when it is a
JSON array, and money a DECIMAL(18,2) only when it is a JSON number.
"""

from __future__ import annotations

from rivulet.plans.trip_oracles import int_value, text_value, timestamp_value


def _bigint(field: str) -> str:
    return (f"CASE WHEN json_type(o, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(o, '$.{field}') AS BIGINT) END AS {field}")


def _money(field: str) -> str:
    return (f"CASE WHEN json_type(o, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract_string(o, '$.{field}') AS DECIMAL(18, 2)) END AS {field}")


def _text(field: str) -> str:
    return f"{text_value(field)} AS {field}"


_ZONE = (f"CASE WHEN json_type(o, '$.zone') = 'OBJECT' THEN struct_pack("
         f"id := {int_value('zone.id')}, borough := {text_value('zone.borough')}) END AS zone")
_TAGS = ("CASE WHEN json_type(o, '$.tags') = 'ARRAY' THEN json_extract_string(o, '$.tags[*]') END AS tags")

# Every dispatch message with its position, broker time (UTC) and parsed fields.
DISPATCH_ROWS_SQL = f"""
WITH decoded AS (
  SELECT msg_partition, msg_offset, timezone('UTC', msg_ts) AS msg_ts, try(decode(value)) AS t
  FROM dispatch_messages),
objects AS (
  SELECT *, CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS o FROM decoded),
bronze AS (
  SELECT msg_partition, msg_offset, msg_ts,
         {_text('request_id')}, {_text('event')}, {_text('event_time')}, {_text('vendor_id')},
         {_bigint('rider_id')}, {_ZONE}, {_text('priority')}, {_money('quoted_fare')}, {_TAGS},
         {_money('final_fare')}
  FROM objects),
silver AS (
  SELECT * REPLACE ({timestamp_value('event_time')} AS event_time),
         zone.borough AS borough, list_contains(tags, 'airport') AS airport
  FROM bronze)
"""

BRONZE_SQL = DISPATCH_ROWS_SQL + """
SELECT request_id, event, event_time, vendor_id, rider_id, zone, priority, quoted_fare, tags, final_fare
FROM bronze"""

PRODUCT_SQL = DISPATCH_ROWS_SQL + """
SELECT priority, event, count(*) AS events, sum(quoted_fare) AS quoted_total, sum(final_fare) AS final_total
FROM silver WHERE event IS NOT NULL GROUP BY ALL"""

CURRENT_STATE_SQL = DISPATCH_ROWS_SQL + """
SELECT request_id, event, event_time, vendor_id, rider_id, priority, quoted_fare, final_fare
FROM silver WHERE request_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id
                           ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1"""

AIRPORT_SHARE_SQL = DISPATCH_ROWS_SQL + """
SELECT borough, CAST(event_time AS DATE) AS event_day, count(*) AS requests,
       count(*) FILTER (WHERE airport) AS airport_requests,
       count(*) FILTER (WHERE airport) / count(*) AS airport_share
FROM silver WHERE event = 'requested' AND event_time IS NOT NULL GROUP BY ALL"""

CANCELLATION_WINDOW_SQL = DISPATCH_ROWS_SQL + """
SELECT time_bucket(INTERVAL 10 MINUTE, event_time, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 10 MINUTE, event_time, TIMESTAMP '1970-01-01') + INTERVAL 10 MINUTE AS window_end,
       borough, count(*) AS cancellations, sum(quoted_fare) AS cancelled_quoted
FROM silver WHERE event = 'cancelled' AND event_time IS NOT NULL GROUP BY ALL"""

PARSE_QUALITY_SQL = DISPATCH_ROWS_SQL + f"""
SELECT msg_partition, count(*) AS messages,
       count(*) FILTER (WHERE request_id IS NULL AND event IS NULL AND event_time IS NULL AND vendor_id IS NULL
                        AND rider_id IS NULL AND zone IS NULL AND priority IS NULL AND quoted_fare IS NULL
                        AND tags IS NULL AND final_fare IS NULL) AS unreadable,
       count(*) FILTER (WHERE request_id IS NULL) AS missing_request_id,
       count(*) FILTER (WHERE event IS NULL) AS missing_event,
       count(*) FILTER (WHERE event_time IS NOT NULL AND timed IS NULL) AS bad_event_time,
       count(*) FILTER (WHERE zone IS NULL) AS missing_zone
FROM (SELECT *, {timestamp_value('event_time')} AS timed FROM bronze) GROUP BY ALL"""

EVENT_FUNNEL_SQL = DISPATCH_ROWS_SQL + """
SELECT borough, CAST(event_time AS DATE) AS event_day,
       count(*) FILTER (WHERE event = 'requested') AS requested,
       count(*) FILTER (WHERE event = 'assigned') AS assigned,
       count(*) FILTER (WHERE event = 'completed') AS completed,
       count(*) FILTER (WHERE event = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE event = 'completed') / nullif(count(*) FILTER (WHERE event = 'requested'), 0)
         AS completion_rate
FROM silver WHERE event IS NOT NULL GROUP BY ALL"""
