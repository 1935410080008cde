"""The command-line entry point, on the project's tables."""

from helpers import assert_same_rows

from rivulet.__main__ import main
from rivulet.plans import trips


def test_refresh_layers_one_by_one(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    base = ["--specs", f"{data_dir}/product_specs.parquet", "--product", "trip_metrics",
            "--root", str(tmp_path / "trip_metrics"), "--topic-folder", data_dir,
            "--topic-glob", "trip_messages.parquet"]
    for step in ("bronze", "silver", "gold"):
        pipeline = main(base + ["--step", step], spark=spark)
    assert_same_rows(pipeline.read_gold().collect(),
                     trips.trip_window_metrics_batch(spark, data_dir).collect())
    main(base, spark=spark)
    assert pipeline.read_bronze().count() == trips.messages(spark, data_dir).count()


def test_specs_from_a_yaml_file(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    spec_file = tmp_path / "products.yml"
    spec_file.write_text("""
data_products:
  - product_name: hourly
    source: {topic: trips}
    bronze: {table: bronze.hourly, schema_string: "pickup_datetime STRING, trip_distance DOUBLE"}
    silver:
      table: silver.hourly
      transformations: ["CAST(pickup_datetime AS TIMESTAMP) AS pickup_datetime"]
    gold:
      table: gold.hourly
      aggregation:
        group_by: ["hour(pickup_datetime) AS pickup_hour"]
        expressions: ["count(*) AS trips"]
""")
    pipeline = main(["--specs", str(spec_file), "--product", "hourly", "--root", str(tmp_path / "h"),
                     "--topic-folder", data_dir, "--topic-glob", "trip_messages.parquet"], spark=spark)
    gold = pipeline.read_gold()
    assert gold.columns == ["pickup_hour", "trips"]
    assert sum(r.trips for r in gold.collect()) == trips.messages(spark, data_dir).count()
    (tmp_path / "hourly.yml").write_text(spec_file.read_text())
    again = main(["--config-dir", str(tmp_path), "--product", "hourly", "--root", str(tmp_path / "h2"),
                  "--topic-folder", data_dir, "--topic-glob", "trip_messages.parquet", "--step", "bronze"],
                 spark=spark)
    assert again.read_bronze().count() == trips.messages(spark, data_dir).count()
