"""Topic adapters and the manifest helpers, without a broker or network."""

import datetime as dt

import pyarrow.parquet as pq
from helpers import assert_same_rows

from rivulet.functions.payload import ENVELOPE_DDL
from rivulet.plans.registry import vehicle_registry_upsert
from rivulet.sources.responses import RESPONSES_DDL
from rivulet.sources.topics import FileTopic, KafkaTopic, topic_tables


def test_kafka_topic_options_and_envelope(spark):
    topic = KafkaTopic("broker:9093", "trips", {"kafka.security.protocol": "SASL_SSL",
                                                 "maxOffsetsPerTrigger": "1000"})
    opts = topic._reader_options()
    assert opts["subscribe"] == "trips" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "broker:9093" and opts["maxOffsetsPerTrigger"] == "1000"
    # Rows shaped like the Kafka source's output, made up for this test.
    raw = spark.createDataFrame(
        [(None, bytearray(b"{}"), "trips", 3, 7, dt.datetime(2026, 3, 1), 0)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
        "timestampType INT")
    env = KafkaTopic._envelope(raw)
    assert env.columns == ["topic", "msg_partition", "msg_offset", "msg_ts", "msg_key", "value"]


def test_file_topic_from_file_reads_one_file(spark, tmp_path):
    folder = tmp_path / "topic"
    rows = [("t", 0, i, dt.datetime(2026, 3, 1), None, bytearray(b"{}")) for i in range(3)]
    df = spark.createDataFrame(rows, "topic STRING, msg_partition INT, msg_offset BIGINT, msg_ts TIMESTAMP, "
                                     "msg_key BINARY, value BINARY")
    df.coalesce(1).write.parquet(str(folder / "a"))
    df.limit(1).coalesce(1).write.parquet(str(folder / "b"))
    topic = FileTopic(str(folder / "a"))
    assert topic.read_batch(spark).count() == 3


def test_tables_are_read_whole_as_a_file_and_as_a_folder_of_files(spark, tmp_path):
    # Messages and responses made up for this test.
    messages = spark.createDataFrame([("trips", 0, i, dt.datetime(2026, 3, 1), None, bytearray(b"{}")) for i in range(3)],
                                     ENVELOPE_DDL)
    responses = spark.createDataFrame(
        [(i, "s", "https://h.example/v", dt.datetime(2026, 3, i), 200, None, f'[{{"vehicle_id": "v{i}", "status": "active"}}]')
         for i in (1, 2, 3)], RESPONSES_DDL)
    for name, table in (("trip_messages", messages), ("api_responses", responses)):
        table.repartition(3).write.parquet(str(tmp_path / "folders" / f"{name}.parquet"))
        (tmp_path / "files").mkdir(exist_ok=True)
        pq.write_table(table.toArrow(), tmp_path / "files" / f"{name}.parquet")
    for kind in ("folders", "files"):
        topic = topic_tables(str(tmp_path / kind))["trips"]
        assert topic.read_batch(spark).count() == 3
        copy = FileTopic(str(tmp_path / f"copy of {kind}"))
        copy.publish_stream(topic.read_stream(spark), str(tmp_path / f"progress of {kind}"))
        assert copy.read_batch(spark).count() == 3
        registry = vehicle_registry_upsert(spark, str(tmp_path / kind))
        assert {r.vehicle_id for r in registry.collect()} == {"v1", "v2", "v3"}


def test_product_over_a_text_topic(spark, tmp_path):
    from test_product_streams import RUN_1, RUN_2, SPEC

    from rivulet.plans.product import ProductLocations, ProductPipeline
    from rivulet.sources.topics import TextTopic

    topic = TextTopic(str(tmp_path / "lines"))
    product = ProductPipeline(spark, SPEC, topic, ProductLocations.under(str(tmp_path / "lake")))
    topic.publish(spark.createDataFrame([(m,) for m in RUN_1], "value STRING"))
    product.refresh()
    topic.publish(spark.createDataFrame([(m,) for m in RUN_2], "value STRING"))
    product.refresh()
    assert product.read_bronze().count() == len(RUN_1) + len(RUN_2)
    assert_same_rows(product.read_gold().collect(), product.backfill().collect())
