"""Raw REST responses: bodies into records, failures into a quarantine report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rivulet.functions.datetimes import read_timestamp
from rivulet.functions.payload import STRICT_JSON
from rivulet.session import PRODUCT_SQL_CONF, sql_conf

RESPONSES_DDL = ("response_id BIGINT, source_name STRING, request_url STRING, fetched_at TIMESTAMP, "
                 "status_code INT, content_type STRING, body STRING")

# Superset record schema of the vehicle and zone endpoints.  updated_at is
# read as text and converted like every other datetime (Z and offsets applied).
RECORD_FIELDS = ("vehicle_id", "vendor_id", "plate", "status", "model_year", "seats", "fuel",
                 "wheelchair", "updated_at", "zone_id", "name", "borough", "centroid")
RECORD_TEXT_DDL = ("vehicle_id STRING, vendor_id STRING, plate STRING, status STRING, model_year INT, "
                   "seats INT, fuel STRING, wheelchair BOOLEAN, updated_at STRING, zone_id INT, "
                   "name STRING, borough STRING, centroid STRUCT<lat: DOUBLE, lon: DOUBLE>")
RECORD_ORDER = ("fetched_at", "response_id", "record_index")


def http_ok(status: Column) -> Column:
    return status.between(200, 299)


def json_document(body: Column) -> Column:
    """The body as one line of JSON, or NULL unless all of it is one valid array or object."""
    # A body is one JSON value if an array of it and its hash has two elements, the hash last.
    # Text that closes the array itself cannot bring the hash along.
    own = F.xxhash64(body).cast("string")
    both = F.from_json(F.concat(F.lit("["), body, F.lit(","), own, F.lit("]")), "ARRAY<STRING>", STRICT_JSON)
    one = F.transform(F.array(both), lambda parsed: F.when((F.size(parsed) == 2) & (parsed[1] == own), parsed[0]))
    return F.when(body.rlike(r"^[ \t\r\n]*[\[{]"), one[0])


def body_items(body: Column) -> Column:
    """The records of a body as JSON texts of one line each, or NULL when it holds none.

    An array gives its elements, an object whose ``data`` is an array gives
    those elements, and any other object is itself the one record.
    """
    def items(document: Column) -> Column:
        data = F.from_json(document, "data ARRAY<STRING>").getField("data")
        return (F.when(document.startswith("["), F.from_json(document, "ARRAY<STRING>"))
                .when(data.isNotNull(), data)
                .when(document.isNotNull(), F.array(document)))

    found = F.transform(F.array(json_document(body)), items)[0]
    return F.transform(found, lambda record: F.coalesce(record, F.lit("null")))


def response_items(responses: DataFrame, keep=("response_id", "source_name", "fetched_at")) -> DataFrame:
    """One row per record of every 2xx response: position and raw JSON text."""
    ok = responses.where(http_ok(F.col("status_code")))
    return ok.select(*keep, F.posexplode(body_items(F.col("body"))).alias("record_index", "record_json")) \
        .withColumn("record_index", F.col("record_index").cast("int"))


def parse_records(items: DataFrame, text_col: str = "record_json") -> DataFrame:
    """Parse raw record texts against the superset schema, keeping other columns."""
    spark = items.sparkSession
    with sql_conf(spark, PRODUCT_SQL_CONF):
        rest = [c for c in items.columns if c != text_col]
        parsed = items.select(*rest, F.from_json(F.col(text_col), RECORD_TEXT_DDL).alias("_r"))
        fields = [F.col("_r").getField(f).alias(f) for f in RECORD_FIELDS]
        fields[RECORD_FIELDS.index("updated_at")] = \
            read_timestamp(F.col("_r").getField("updated_at")).alias("updated_at")
        return parsed.select(*rest, *fields)


def response_records(responses: DataFrame) -> DataFrame:
    """Every record of every successful response, parsed."""
    return parse_records(response_items(responses))


def failure_reason() -> Column:
    """Why a response yields no records, or NULL if it does: ``http_status`` or ``unparseable``."""
    return (F.when(~http_ok(F.col("status_code")), F.lit("http_status"))
            .when(json_document(F.col("body")).isNull(), F.lit("unparseable")))


def record_counts() -> Column:
    """How many records a response holds, or NULL if it failed."""
    return F.when(failure_reason().isNull(), F.size(body_items(F.col("body")))).cast("bigint")


def fetch_failures(responses: DataFrame) -> DataFrame:
    """Responses that yield no records: HTTP errors and unparseable 2xx bodies."""
    return (responses.select("response_id", "source_name", "fetched_at", "status_code",
                             failure_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def successful(responses: DataFrame) -> DataFrame:
    """Responses that land: a 2xx status and a body that is a JSON array or object."""
    return responses.where(http_ok(F.col("status_code")) & json_document(F.col("body")).isNotNull())


def latest_response(responses: DataFrame, per: list[str]) -> DataFrame:
    """The latest response of each group: greatest fetched_at, then greatest response_id.

    Each task keeps one body per group before the shuffle.
    """
    rest = [c for c in ("response_id", "fetched_at", "status_code", "body") if c not in per]
    latest = F.max_by(F.struct(*rest), F.struct("fetched_at", "response_id"))
    return responses.groupBy(*per).agg(latest.alias("latest")).select(*per, "latest.*")


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RESPONSES_DDL).parquet(path)
