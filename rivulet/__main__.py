"""Refresh one data product from the command line, for example from spark-submit.

    python -m rivulet --specs s3://lake/config/product_specs --product trip_metrics \\
        --root s3://lake/products/trip_metrics --topic-folder s3://lake/topics/trips --step bronze

``--specs`` is a ``product_specs`` Parquet table or a YAML file with
``data_products``; ``--config-dir`` instead reads ``<folder>/<product>.yml``.
The first spec with the product's name wins.  ``--step``
runs one layer (bronze, silver or gold) or ``all`` of them in order.  Kafka
connector options come from ``--kafka-option key=value`` and are never
printed.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rivulet.plans.product import LAYERS, ProductLocations, ProductPipeline
from rivulet.sources.topics import FileTopic, KafkaTopic
from rivulet.spec import ProductSpec, find_spec, load_specs, specs_from_yaml


def read_specs(spark: SparkSession, location: str) -> list[ProductSpec]:
    if location.endswith((".yml", ".yaml")):
        text = "\n".join(r.value for r in spark.read.text(location, wholetext=True).collect())
        return specs_from_yaml(text)
    return load_specs(spark, location)


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="rivulet", description="Refresh a data product from its spec.")
    specs = parser.add_mutually_exclusive_group(required=True)
    specs.add_argument("--specs", help="product_specs Parquet table or YAML file")
    specs.add_argument("--config-dir", help="folder holding <product>.yml with data_products")
    parser.add_argument("--product", required=True)
    parser.add_argument("--root", required=True, help="folder for the product's tables and checkpoints")
    parser.add_argument("--step", default="all", choices=[*LAYERS, "all"])
    source = parser.add_mutually_exclusive_group()
    source.add_argument("--topic-folder", help="folder of Parquet files in the message envelope schema")
    source.add_argument("--kafka-servers", help="Kafka bootstrap servers (needs --kafka-topic)")
    parser.add_argument("--topic-glob", help="file name pattern inside --topic-folder")
    parser.add_argument("--kafka-topic")
    parser.add_argument("--kafka-option", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--watermark", help="optional delay for gold, such as '2 hours'")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> ProductPipeline:
    args = parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = spark or SparkSession.builder.appName(f"rivulet-{args.product}").getOrCreate()
    location = args.specs or f"{args.config_dir.rstrip('/')}/{args.product}.yml"
    spec = find_spec(read_specs(spark, location), args.product)
    if args.topic_folder:
        source = FileTopic(args.topic_folder, glob=args.topic_glob)
    elif not args.kafka_servers:
        source = None
    else:
        if not args.kafka_topic:
            raise SystemExit("--kafka-servers needs --kafka-topic")
        options = dict(o.split("=", 1) for o in args.kafka_option)
        source = KafkaTopic(args.kafka_servers, args.kafka_topic, options)
    pipeline = ProductPipeline(spark, spec, source, ProductLocations.under(args.root),
                               watermark_delay=args.watermark)
    pipeline.refresh(LAYERS if args.step == "all" else [args.step])
    return pipeline


if __name__ == "__main__":
    main()
