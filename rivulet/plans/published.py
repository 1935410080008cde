"""Data products as tables of the catalog, for users who know only SQL."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from rivulet.plans.product import LAYERS, ProductLocations, ProductPipeline, aggregate, refine
from rivulet.session import new_run_dir
from rivulet.sources.topics import topic_tables
from rivulet.spec import ProductSpec, load_specs
from rivulet.streaming.catalog import CatalogTables
from rivulet.streaming.merge import quoted

log = logging.getLogger(__name__)

RUN = "product_tables_publish"


class CatalogPipeline(ProductPipeline):
    """A product whose layers are catalog tables under the names in its spec.

    ``tables`` chooses their format.  ``locations`` only places the checkpoints of layers for
    which the spec names none.
    """

    def __init__(self, spark: SparkSession, spec: ProductSpec, source, locations: ProductLocations,
                 tables: CatalogTables, **options) -> None:
        super().__init__(spark, spec, source, locations, **options)
        self.tables = tables

    def path(self, layer: str) -> str:
        return getattr(self.spec, f"{layer}_table")

    def run_bronze(self) -> None:
        with self._conf():
            self.tables.append(self.bronze_frame(self.source.read_stream(self.spark)), self.path("bronze"),
                               self.checkpoint("bronze"), f"{self.spec.product_name}_bronze")

    def run_silver(self) -> None:
        with self._conf():
            bronze = self.tables.stream(self.path("bronze"), self.max_files_per_batch)
            self.tables.append(refine(bronze, self.spec), self.path("silver"), self.checkpoint("silver"),
                               f"{self.spec.product_name}_silver")

    def run_gold(self) -> None:
        with self._conf(streaming_state=True):
            silver = self.tables.stream(self.path("silver"), self.max_files_per_batch)
            if self.watermark_delay and self.spec.time_window:
                silver = silver.withWatermark(self.spec.time_window.time_column, self.watermark_delay)
            self.tables.upsert(aggregate(silver, self.spec), self.path("gold"), self.gold_keys(silver),
                               self.checkpoint("gold"), on_batch_written=self.on_gold_batch,
                               query_name=f"{self.spec.product_name}_gold")

    def read_bronze(self) -> DataFrame:
        return self.spark.table(self.path("bronze"))

    def read_silver(self) -> DataFrame:
        return self.spark.table(self.path("silver"))

    def read_gold(self, since_batch: int | None = None) -> DataFrame:
        if since_batch is not None:
            raise ValueError("catalog tables keep no list of the groups that a micro-batch changed")
        return self.spark.table(self.path("gold"))


def with_own_tables(specs: Iterable[ProductSpec], named: dict[str, dict[str, str | None]],
                    occupied: Callable[[str], bool]) -> list[ProductSpec]:
    """The first spec of each product, with table names that nothing else uses.

    ``named`` holds the names that each product's spec gives, None where it gives none.  A name
    belongs to the first product that lists it, unless it is ``occupied`` already; others get their
    product's name in that layer, numbered if it is taken.
    """
    first = {spec.product_name: spec for spec in reversed(list(specs))}
    order = [name for name in named if name in first]
    taken: dict[str, tuple[str, str]] = {}
    for product in order:
        for layer in LAYERS:
            if named[product][layer]:
                taken.setdefault(named[product][layer].lower(), (product, layer))
    out = []
    for product in order:
        names = {}
        for layer in LAYERS:
            name, number = named[product][layer], 1
            base = f"{layer}.{product}"
            while not name or occupied(name) or taken.setdefault(name.lower(), (product, layer)) != (product, layer):
                name, number = base if number == 1 else f"{base}_{number}", number + 1
            names[f"{layer}_table"] = name
        out.append(dataclasses.replace(first[product], **names))
    return out


def publish_products(spark: SparkSession, specs: list[ProductSpec], sources: dict, locations: ProductLocations,
                     tables: CatalogTables) -> DataFrame:
    """Refresh every product into its tables and report ``product_name, layer, table_name, row_count``.

    A product that fails is logged and has no counts; the others run all the same.
    """
    report = []
    for spec in specs:
        counts: dict[str, int | None] = dict.fromkeys(LAYERS)
        try:
            CatalogPipeline(spark, spec, sources[spec.topic], locations, tables).refresh()
            counts = {layer: spark.table(getattr(spec, f"{layer}_table")).count() for layer in LAYERS}
        except Exception:
            log.exception("product %s could not be refreshed", spec.product_name)
        report += [(spec.product_name, layer, getattr(spec, f"{layer}_table"), counts[layer]) for layer in LAYERS]
    return spark.createDataFrame(report, "product_name STRING, layer STRING, table_name STRING, row_count BIGINT")


def product_tables_publish(spark: SparkSession, data_dir: str, table_format: str = "parquet") -> DataFrame:
    """Publish every product of ``product_specs`` as named tables, and report what each layer holds.

    Names that an earlier call published are led to the new files, and the old files stay where
    they are.  Tables made by anyone else keep their names.
    """
    path = f"{data_dir}/product_specs.parquet"
    root = new_run_dir(spark, RUN)
    named: dict[str, dict[str, str | None]] = {}
    for row in spark.read.parquet(path).collect():
        named.setdefault(row.product_name, {layer: row[f"{layer}_table"] for layer in LAYERS})

    def occupied(name: str) -> bool:
        return spark.catalog.tableExists(name) and not published_earlier(spark, name)

    specs = with_own_tables(load_specs(spark, path), named, occupied)
    for spec in specs:
        for name in (spec.bronze_table, spec.silver_table, spec.gold_table):
            spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")
    return publish_products(spark, specs, topic_tables(data_dir), ProductLocations.under(root),
                            CatalogTables(spark, table_format, f"{root}/tables"))


def published_earlier(spark: SparkSession, name: str) -> bool:
    """Whether a table's files lie in the folder of an earlier call; dropping it then leaves them alone."""
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(name)}").collect()}
    return about.get("Type") == "EXTERNAL" and f"/{RUN}-" in about.get("Location", "")
