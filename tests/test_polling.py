"""Polling endpoints as a stream: every response is stored once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.sources.polling import poll_endpoints, read_polled

RESPONSES = "response_id long, source_name string, request_url string, fetched_at timestamp, status_code int, content_type string, body string"


@pytest.fixture()
def endpoints(spark, tmp_path):
    (tmp_path / "served.json").write_text('[{"vehicle_id": "v1"}]')
    rows = [("a", f"file://{tmp_path}/served.json", "a.json", True), ("a", f"file://{tmp_path}/served.json", "a.json", True),
            ("gone", f"file://{tmp_path}/missing.json", "b.json", True), ("bad", None, None, False)]
    return spark.createDataFrame(rows, "source_name string, request_url string, landing_file string, valid boolean")


def test_endpoints_are_asked_at_each_poll(spark, endpoints, tmp_path):
    table, progress = str(tmp_path / "polled"), str(tmp_path / "progress")
    for polls in (1, 2):
        poll_endpoints(endpoints, table, progress)
        rows = read_polled(spark, table).collect()
        assert sorted(r.source_name for r in rows) == sorted(["a", "gone"] * polls)
    assert {r.body for r in rows if r.source_name == "a"} == {'[{"vehicle_id": "v1"}]'}
    assert {r.status_code for r in rows if r.source_name == "gone"} == {None}
    assert len({r.response_id for r in rows}) == 4


def test_a_stopped_poll_neither_loses_nor_repeats_responses(spark, endpoints, tmp_path):
    """The responses, one an hour, are made up for the test."""
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    served = spark.createDataFrame([(i, "a", "u", start + dt.timedelta(hours=i), 200, None, "[]") for i in range(10)], RESPONSES)
    spans = []

    def fetch(asked, since, until):
        spans.append((since, until))
        found = served.where((F.col("fetched_at") >= F.lit(since)) & (F.col("fetched_at") < F.lit(until)))
        if len(spans) == 2:
            found.limit(1).write.parquet(str(tmp_path / "polled" / "batch_id=1"))
            raise RuntimeError("stopped between fetching and storing")
        return found

    def poll(hour):
        poll_endpoints(endpoints, str(tmp_path / "polled"), str(tmp_path / "progress"), fetch=fetch,
                       until=f"2026-03-01T{hour:02}:00:00")

    poll(4)
    with pytest.raises(Exception, match="stopped between"):
        poll(7)
    poll(7)
    poll(7)
    poll(12)
    assert sorted(r.response_id for r in read_polled(spark, str(tmp_path / "polled")).collect()) == list(range(10))
    assert spans[1] == spans[2] and len(spans) == 4
