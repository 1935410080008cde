"""Datetime text, payloads and response bodies in wrong forms give NULL.  All input is made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.functions.datetimes import read_timestamp, timestamp_sql
from rivulet.functions.payload import decode_payload, parse_payload
from rivulet.session import PRODUCT_SQL_CONF, sql_conf
from rivulet.sources.responses import json_document

TIMES = {
    "2026-03-14T10:15:00": dt.datetime(2026, 3, 14, 10, 15), "2026-03-14 10:15:00.000001": dt.datetime(2026, 3, 14, 10, 15, 0, 1),
    "2026-03-14T10:15:00Z": dt.datetime(2026, 3, 14, 10, 15), "2026-03-14T10:15:00+02:00": dt.datetime(2026, 3, 14, 8, 15),
    "2026-03-14": None, "2026": None, "10:15": None, "10:15:00": None, "T10:15:00": None, "2026-03": None, "": None,
    "03/14/2026 10:15": None, "2026-02-30T10:15:00": None, "2026-03-14T10:15:00\n": None, " 2026-03-14T10:15:00": None,
    "2026-03-14T25:15:00": None, "2026-03-14T10:15:00 CET": None, "today": None,
}


def test_only_whole_datetimes_are_read(spark):
    with sql_conf(spark, PRODUCT_SQL_CONF):
        rows = spark.createDataFrame([(t,) for t in TIMES], "text string").select(
            "text", read_timestamp(F.col("text")), F.expr(timestamp_sql("text"))).collect()
    assert {r[0]: r[1] for r in rows} == TIMES
    assert {r[0]: r[2] for r in rows} == TIMES


@pytest.mark.parametrize("payload, vendor", [
    ('{"vendor_id":"2"}', "2"), (' {"vendor_id":"2"} ', "2"), ('{"vendor_id":"2"},{}] junk', None),
    ('{"vendor_id":"2"},{"payload hash":1}] junk', None), ('{"vendor_id":"2"},{}', None), ('{"vendor_id":"2"} junk', None),
    ('{"vendor_id":"2"}{"vendor_id":"3"}', None), ('[{"vendor_id":"2"}]', None), ("null", None), ("", None), ('{"vendor_id":"2"', None),
])
def test_a_payload_is_one_object_and_nothing_else(spark, payload, vendor):
    row = spark.createDataFrame([(bytearray(payload.encode()),)], "value binary").select(
        F.inline(F.array(parse_payload(F.col("value"), "vendor_id STRING, fare DOUBLE")))).collect()
    assert [tuple(r) for r in row] == [(vendor, None)]


@pytest.mark.parametrize("body, document", [
    ("[1]", "[1]"), ('{"a": 1}', '{"a":1}'), ("[1],[2]] junk", None), ("[1],0] junk", None), ("[1],[2]", None), ("[1] junk", None), ("1", None)])
def test_a_body_is_one_document_and_nothing_else(spark, body, document):
    assert spark.createDataFrame([(body,)], "body string").select(json_document(F.col("body"))).first()[0] == document


@pytest.mark.parametrize("value, text", [
    (b"plain", "plain"), ("Größe".encode(), "Größe"), (b"", ""), (None, None), (b"a\xffb", "a�b"),
    (b"\xe2\x82", "�"), (b"\xc3(", "�("), ("\U0001f600".encode(), "\U0001f600")])
def test_payload_bytes_as_text(spark, value, text):
    data = bytearray(value) if value is not None else None
    assert spark.createDataFrame([(data,)], "value binary").select(decode_payload(F.col("value"))).first()[0] == text
