"""DuckDB statements that state what the REST-half jobs return, used as tests.

A 2xx body that is one valid JSON array gives its elements as records, an
object whose ``data`` is an array gives those, and any other object is itself
the one record.  Fields follow the same parsing rules as the trip
statements; ``wheelchair`` takes only JSON booleans and ``centroid`` only
objects.
"""

from __future__ import annotations

from rivulet.plans.trip_oracles import double_value, int_value, text_value, timestamp_value

_BOOL = ("CASE WHEN json_type(o, '$.wheelchair') = 'BOOLEAN' "
         "THEN CAST(json_extract_string(o, '$.wheelchair') AS BOOLEAN) END")
_CENTROID = (f"CASE WHEN json_type(o, '$.centroid') = 'OBJECT' THEN struct_pack("
             f"lat := {double_value('centroid.lat')}, lon := {double_value('centroid.lon')}) END")
RECORD_COLUMNS = (
    f"{text_value('vehicle_id')} AS vehicle_id, {text_value('vendor_id')} AS vendor_id, "
    f"{text_value('plate')} AS plate, {text_value('status')} AS status, "
    f"{int_value('model_year')} AS model_year, {int_value('seats')} AS seats, {text_value('fuel')} AS fuel, "
    f"{_BOOL} AS wheelchair, {timestamp_value(text_value('updated_at'))} AS updated_at, "
    f"{int_value('zone_id')} AS zone_id, {text_value('name')} AS name, {text_value('borough')} AS borough, "
    f"{_CENTROID} AS centroid")
RECORD_NAMES = ("vehicle_id, vendor_id, plate, status, model_year, seats, fuel, wheelchair, updated_at, "
                "zone_id, name, borough, centroid")

# Every record of every 2xx response, and whether each response succeeded.
RECORDS_SQL = f"""
WITH responses AS (
  SELECT response_id, source_name, timezone('UTC', fetched_at) AS fetched_at, status_code, body,
         status_code BETWEEN 200 AND 299 AS ok,
         CASE WHEN json_valid(body) THEN json_type(body) END AS shape
  FROM api_responses),
bodies AS (
  SELECT *, ok AND coalesce(shape IN ('ARRAY', 'OBJECT'), false) AS success,
         CASE WHEN NOT ok THEN NULL
              WHEN shape = 'ARRAY' THEN json_extract(body, '$[*]')
              WHEN shape = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]')
              WHEN shape = 'OBJECT' THEN [CAST(body AS JSON)] END AS items
  FROM responses),
positions AS (
  SELECT response_id, source_name, fetched_at, items, unnest(range(len(items))) AS record_index
  FROM bodies WHERE items IS NOT NULL),
records AS (
  SELECT response_id, source_name, fetched_at, CAST(record_index AS INTEGER) AS record_index,
         {RECORD_COLUMNS}
  FROM (SELECT *, items[record_index + 1] AS o FROM positions)),
latest_per_source AS (
  SELECT source_name, arg_max(response_id, (fetched_at, response_id)) AS response_id
  FROM bodies WHERE success GROUP BY ALL),
latest_per_day AS (
  SELECT source_name, CAST(fetched_at AS DATE) AS run_date,
         arg_max(response_id, (fetched_at, response_id)) AS response_id
  FROM bodies WHERE success GROUP BY ALL),
dated AS (
  SELECT r.source_name, d.run_date, r.* EXCLUDE (source_name)
  FROM records r JOIN latest_per_day d USING (response_id))
"""

RESPONSE_RECORDS_SQL = RECORDS_SQL + f"""
SELECT response_id, source_name, fetched_at, record_index, {RECORD_NAMES} FROM records"""

FETCH_FAILURES_SQL = RECORDS_SQL + """
SELECT response_id, source_name, fetched_at, status_code,
       CASE WHEN NOT ok THEN 'http_status' ELSE 'unparseable' END AS reason
FROM bodies WHERE NOT success"""

RAW_LANDING_SQL = RECORDS_SQL + f"""
SELECT source_name, response_id, record_index, {RECORD_NAMES}
FROM records JOIN latest_per_source USING (source_name, response_id)"""

DATED_LANDING_SQL = RECORDS_SQL + f"""
SELECT source_name, run_date, response_id, record_index, {RECORD_NAMES} FROM dated"""

LANDED_TO_BRONZE_SQL = RECORDS_SQL + f"""
SELECT {RECORD_NAMES} FROM dated"""

VEHICLE_STATUS_DAILY_SQL = RECORDS_SQL + """
SELECT run_date, status, count(DISTINCT vehicle_id) AS vehicles
FROM dated WHERE vehicle_id IS NOT NULL GROUP BY ALL"""

_REGISTRY = """
registry AS (
  SELECT vehicle_id, vendor_id, plate, status, model_year, seats, fuel, wheelchair, updated_at, response_id
  FROM records WHERE vehicle_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id
                             ORDER BY fetched_at DESC, response_id DESC, record_index DESC) = 1)"""

VEHICLE_REGISTRY_SQL = RECORDS_SQL + "," + _REGISTRY + """
SELECT * FROM registry"""

VEHICLE_REGISTRY_GOLD_SQL = RECORDS_SQL + "," + _REGISTRY + """
SELECT vendor_id, status, count(*) AS vehicles, count(*) FILTER (WHERE wheelchair) AS wheelchair_vehicles
FROM registry GROUP BY ALL"""

ZONE_REGISTRY_SQL = RECORDS_SQL + """
SELECT zone_id, name, borough, centroid.lat AS lat, centroid.lon AS lon
FROM records WHERE zone_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY fetched_at DESC, response_id DESC, record_index DESC) = 1"""

ENDPOINT_RESOLVE_SQL = """
SELECT source_name,
       base_url IS NOT NULL AND relative_url IS NOT NULL AND destination.path IS NOT NULL
         AND destination.file_name IS NOT NULL AS valid,
       CASE WHEN base_url IS NOT NULL AND relative_url IS NOT NULL AND destination.path IS NOT NULL
                 AND destination.file_name IS NOT NULL
            THEN regexp_replace(base_url, '/$', '') || '/' || regexp_replace(relative_url, '^/', '') END
         AS request_url,
       CASE WHEN base_url IS NOT NULL AND relative_url IS NOT NULL AND destination.path IS NOT NULL
                 AND destination.file_name IS NOT NULL
            THEN concat_ws('/', destination.container, destination.path,
                           replace(replace(replace(destination.file_name, '{yyyy}', '2026'), '{MM}', '03'),
                                   '{dd}', '15')) END AS landing_file
FROM api_sources"""
