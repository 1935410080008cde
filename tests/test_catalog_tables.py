"""Layers as catalog tables: found by name, merged by key, widened in place.

The messages are the made-up ones of ``test_product_streams``.
"""

import dataclasses

import pytest
from helpers import assert_same_rows
from test_product_streams import RUN_1, RUN_2, SPEC, publish

from rivulet.plans.product import LAYERS, ProductLocations, ProductPipeline
from rivulet.plans.published import CatalogPipeline, product_tables_publish, with_own_tables
from rivulet.plans.trips import pipeline
from rivulet.sources.topics import FileTopic
from rivulet.spec import ProductSpec, load_specs
from rivulet.streaming.catalog import CatalogTables
from rivulet.streaming.merge import MergeTable
from rivulet.streaming.tables import CheckpointMismatch, SchemaChangeRefused


@pytest.fixture()
def named(spark, tmp_path):
    """A pipeline into tables of databases of its own, dropped after the test."""
    made = f"t{abs(hash(str(tmp_path))) % 10**8}"
    spec = dataclasses.replace(SPEC, **{f"{layer}_table": f"{made}_{layer}.trips" for layer in LAYERS})
    yield CatalogPipeline(spark, spec, FileTopic(str(tmp_path / "topic")), ProductLocations.under(str(tmp_path / "lake")),
                          CatalogTables(spark, folder=str(tmp_path / "tables")))
    for layer in LAYERS:
        spark.sql(f"DROP DATABASE IF EXISTS {made}_{layer} CASCADE")


def state(spark, p):
    return {layer: (spark.sql(f"SELECT * FROM {p.path(layer)}").count(), spark.table(p.path(layer)).inputFiles())
            for layer in LAYERS}


def test_runs_reach_the_gold_of_one_run_and_an_idle_run_changes_no_table(spark, named):
    publish(spark, named.source, RUN_1, 0)
    named.refresh()
    assert spark.sql(f"SELECT count(*) FROM {named.path('bronze')}").first()[0] == len(RUN_1)
    publish(spark, named.source, RUN_2, 100)
    named.refresh()
    assert_same_rows(spark.sql(f"SELECT * FROM {named.path('gold')}").collect(), named.backfill().collect())
    assert_same_rows(named.read_silver().collect(), named.silver_backfill().collect())
    before = state(spark, named)
    named.refresh()
    assert state(spark, named) == before


def test_a_stopped_gold_batch_is_repeated_without_harm(spark, named):
    publish(spark, named.source, RUN_1, 0)
    named.refresh()
    publish(spark, named.source, RUN_2, 100)

    def stop(batch_id):
        raise RuntimeError("stopped before the checkpoint took note")

    named.on_gold_batch = stop
    with pytest.raises(Exception, match="stopped before"):
        named.refresh()
    named.on_gold_batch = None
    named.refresh()
    assert_same_rows(named.read_gold().collect(), named.backfill().collect())


def test_gold_is_merged_where_the_format_can(spark, named, monkeypatch):
    """No format with MERGE is installed here, so the statement is recorded and only its changes are read."""
    statements, changes = [], []

    def record(self, session, statement):
        statements.append(statement)
        changes.extend(session.table(statement.split(" USING ")[1].split()[0]).collect())

    monkeypatch.setattr(MergeTable, "merge", record)
    monkeypatch.setattr(named.tables, "keyed", lambda name, keys: MergeTable(spark, name, keys, table_format="parquet"))
    publish(spark, named.source, RUN_1, 0)
    named.refresh()
    assert statements == []
    publish(spark, named.source, RUN_2, 100)
    named.refresh()
    database = named.path("gold").split(".")[0]
    assert len(statements) == 1 and len(changes) == 3
    assert statements[0].startswith(f"MERGE INTO `{database}`.`trips` AS t USING rivulet_changes_")
    assert statements[0].endswith("ON t.`window_start` <=> s.`window_start` AND t.`vendor_id` <=> s.`vendor_id` "
                                  "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *")
    assert isinstance(CatalogTables(spark, "delta").keyed("gold.trips", ["vendor_id"]), MergeTable)


def test_a_widened_table_reads_null_in_its_earlier_rows(spark, named):
    publish(spark, named.source, RUN_1, 0)
    named.spec = dataclasses.replace(named.spec, bronze_ddl="vendor_id STRING, fare_amount DOUBLE")
    named.refresh(["bronze"])
    publish(spark, named.source, RUN_2, 100)
    named.spec = dataclasses.replace(named.spec, bronze_ddl="vendor_id STRING, fare_amount DOUBLE, tip_amount DOUBLE")
    named.refresh(["bronze"])
    rows = spark.sql(f"SELECT tip_amount, fare_amount FROM {named.path('bronze')}").collect()
    assert sorted(r.tip_amount for r in rows if r.tip_amount is not None) == [0, 1, 4]
    assert len(rows) == len(RUN_1) + len(RUN_2)
    named.spec = dataclasses.replace(named.spec, bronze_ddl="vendor_id STRING, fare_amount STRING")
    with pytest.raises(SchemaChangeRefused):
        named.refresh(["bronze"])


def test_progress_is_kept_where_the_spec_says(spark, named, tmp_path):
    spec = ProductSpec.from_nested({
        "product_name": "trips", "source": {"topic": "trips"},
        "bronze": {"table": "bronze.trips", "schema_string": SPEC.bronze_ddl, "checkpoint_path": str(tmp_path / "progress/b")},
        "silver": {"table": "silver.trips", "checkpoint_path": str(tmp_path / "progress/s")},
        "gold": {"table": "gold.trips", "checkpoint_path": str(tmp_path / "progress/g"),
                 "aggregation": {"group_by": ["vendor_id"], "expressions": ["count(*) AS trips"]}}})
    publish(spark, named.source, RUN_1, 0)
    p = ProductPipeline(spark, spec, named.source, ProductLocations.under(str(tmp_path / "folders")))
    p.refresh()
    assert all((tmp_path / f"progress/{layer}/commits/0").exists() for layer in "bsg")
    assert p.rebuild_gold("gold.again").checkpoint("gold") != p.checkpoint("gold")
    named.spec = dataclasses.replace(named.spec, bronze_checkpoint=str(tmp_path / "progress/named"))
    named.refresh(["bronze"])
    assert (tmp_path / "progress/named/commits/0").exists()
    named.spec = dataclasses.replace(named.spec, bronze_checkpoint=str(tmp_path / "progress/new"))
    with pytest.raises(CheckpointMismatch):
        named.refresh(["bronze"])


def test_every_product_is_published_under_a_name_of_its_own(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{data_dir}/product_specs.parquet").collect()
    broken = {**rows[1].asDict(), "product_name": "broken", "filters": ["no_such_column > 0"], "bronze_table": rows[0].bronze_table}
    nameless = {**rows[1].asDict(), "product_name": "nameless", "bronze_table": None}
    schema = spark.read.parquet(f"{data_dir}/product_specs.parquet").schema
    spark.createDataFrame([rows[0], [broken[f] for f in schema.names], [nameless[f] for f in schema.names]], schema) \
        .coalesce(1).write.parquet(str(tmp_path / "product_specs.parquet"))
    for topic in ("trip_messages", "dispatch_messages"):
        (tmp_path / f"{topic}.parquet").symlink_to(f"{data_dir}/{topic}.parquet")
    for _ in range(2):
        report = {(r.product_name, r.layer): (r.table_name, r.row_count) for r in product_tables_publish(spark, str(tmp_path)).collect()}
        assert len(report) == 9
        assert {name for (product, _), (name, count) in report.items() if count is None} == {
            "bronze.broken", "silver.trip_hourly_distance", "gold.trip_hourly_distance"}
        assert report["nameless", "silver"][0] == "silver.nameless" and report["nameless", "bronze"][0] == "bronze.nameless"
        spec = load_specs(spark, str(tmp_path / "product_specs.parquet"))[0]
        whole = pipeline(spark, data_dir, spec, "publish_test")
        assert report["trip_metrics", "gold"] == ("gold.trip_metrics", whole.backfill().count())
        assert report["trip_metrics", "silver"][1] == whole.silver_backfill().count()
        assert spark.sql("SELECT count(*) FROM gold.trip_metrics").first()[0] == whole.backfill().count()


def test_names_of_other_tables_are_left_alone():
    spec = dataclasses.replace(SPEC, product_name="a")
    other = dataclasses.replace(SPEC, product_name="b")
    given = {"bronze": "bronze.trips", "silver": "silver.trips", "gold": None}
    first, second = with_own_tables([spec, other, dataclasses.replace(spec, topic="shadowed")], {"a": given, "b": given},
                                    {"silver.trips", "silver.a", "gold.b"}.__contains__)
    assert (first.bronze_table, first.silver_table, first.gold_table) == ("bronze.trips", "silver.a_2", "gold.a")
    assert (second.bronze_table, second.silver_table, second.gold_table) == ("bronze.b", "silver.b", "gold.b_2")
    assert first.topic == "trips"
