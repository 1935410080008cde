"""The product spec: one topic, three tables and the rules between them."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class TimeWindow:
    """A tumbling event-time window: ``duration`` buckets of ``time_column``."""

    time_column: str
    duration: str


@dataclass(frozen=True)
class ProductSpec:
    """Everything needed to refresh one data product.

    ``transformations`` and ``enrichments`` are ``<expr> AS <name>`` rules
    applied in order; ``filters`` are predicates that must all be TRUE;
    ``group_by`` holds column names or expressions and ``expressions`` the
    aliased aggregates of the gold table.  Table names are opaque strings that
    a :class:`rivulet.plans.product.ProductLocations` maps to storage.  A layer's
    checkpoint is where its progress is kept; empty means a folder beside the tables.
    ``functions`` are SQL functions that rules may call, each written as
    ``name(parameter TYPE, ...) RETURNS TYPE RETURN <expr>``; functions that the
    session knows already, such as registered Python ones, can be called too.
    ``landing`` is a folder of landed files, one record a line, that the product
    reads instead of a topic.
    """

    product_name: str
    topic: str
    bronze_ddl: str
    transformations: tuple[str, ...] = ()
    enrichments: tuple[str, ...] = ()
    filters: tuple[str, ...] = ()
    group_by: tuple[str, ...] = ()
    time_window: TimeWindow | None = None
    expressions: tuple[str, ...] = ()
    bronze_table: str = ""
    silver_table: str = ""
    gold_table: str = ""
    bronze_checkpoint: str = ""
    silver_checkpoint: str = ""
    gold_checkpoint: str = ""
    functions: tuple[str, ...] = ()
    landing: str = ""

    @classmethod
    def from_mapping(cls, row: Mapping[str, Any]) -> ProductSpec:
        """Build a spec from a flat mapping (a ``product_specs`` row)."""
        window = row.get("time_window")
        if window is not None and not isinstance(window, TimeWindow):
            window = TimeWindow(window["time_column"], window["duration"])
        return cls(
            product_name=row["product_name"],
            topic=row.get("topic") or "",
            bronze_ddl=row["bronze_ddl"],
            transformations=tuple(row.get("transformations") or ()),
            enrichments=tuple(row.get("enrichments") or ()),
            filters=tuple(row.get("filters") or ()),
            group_by=tuple(row.get("group_by") or ()),
            time_window=window,
            expressions=tuple(row.get("expressions") or ()),
            bronze_table=row.get("bronze_table") or f"bronze.{row['product_name']}",
            silver_table=row.get("silver_table") or f"silver.{row['product_name']}",
            gold_table=row.get("gold_table") or f"gold.{row['product_name']}",
            bronze_checkpoint=row.get("bronze_checkpoint") or "",
            silver_checkpoint=row.get("silver_checkpoint") or "",
            gold_checkpoint=row.get("gold_checkpoint") or "",
            functions=tuple(row.get("functions") or ()),
            landing=row.get("landing") or "",
        )

    @classmethod
    def from_nested(cls, product: Mapping[str, Any]) -> ProductSpec:
        """Build a spec from the nested layout of a YAML data product.

        The layout has ``source.topic`` or ``source.landing``, ``bronze.{table, schema_string}``,
        ``silver.{table, transformations, enrichments, filters}`` and
        ``gold.{table, aggregation.{group_by, window, expressions}}``; each layer
        may name its ``checkpoint_path``, and the product its ``functions``.
        """
        bronze = product.get("bronze", {})
        silver = product.get("silver", {})
        gold = product.get("gold", {})
        agg = gold.get("aggregation", {})
        window = agg.get("window")
        return cls.from_mapping({
            "product_name": product["product_name"],
            "topic": product.get("source", {}).get("topic", ""),
            "bronze_ddl": bronze["schema_string"],
            "transformations": silver.get("transformations"),
            "enrichments": silver.get("enrichments"),
            "filters": silver.get("filters"),
            "group_by": agg.get("group_by"),
            "time_window": window,
            "expressions": agg.get("expressions"),
            "bronze_table": bronze.get("table"),
            "silver_table": silver.get("table"),
            "gold_table": gold.get("table"),
            "bronze_checkpoint": bronze.get("checkpoint_path"),
            "silver_checkpoint": silver.get("checkpoint_path"),
            "gold_checkpoint": gold.get("checkpoint_path"),
            "functions": product.get("functions"),
            "landing": product.get("source", {}).get("landing"),
        })

    def with_gold(self, group_by: Sequence[str], expressions: Sequence[str],
                  time_window: TimeWindow | None = None, gold_table: str | None = None) -> ProductSpec:
        """The same product with a different gold aggregation.

        A new gold table starts from a checkpoint of its own.
        """
        same = gold_table in (None, self.gold_table)
        return dataclasses.replace(
            self, group_by=tuple(group_by), expressions=tuple(expressions),
            time_window=time_window, gold_table=gold_table or self.gold_table,
            gold_checkpoint=self.gold_checkpoint if same else "")


def load_specs(spark: SparkSession, path: str) -> list[ProductSpec]:
    """Read a ``product_specs`` Parquet table into specs, in file order.

    The table is configuration (a handful of rows), so it is collected.
    """
    return [ProductSpec.from_mapping(r.asDict(recursive=True))
            for r in spark.read.parquet(path).collect()]


def specs_from_yaml(text: str) -> list[ProductSpec]:
    """Specs from YAML text holding ``data_products: [...]`` in the nested layout."""
    import yaml

    document = yaml.safe_load(text) or {}
    return [ProductSpec.from_nested(p) for p in document.get("data_products", [])]


def find_spec(specs: Iterable[ProductSpec], name: str) -> ProductSpec:
    """The first spec named ``name``; later specs with the same name are shadowed."""
    for spec in specs:
        if spec.product_name == name:
            return spec
    raise ValueError(f"no data product named {name!r}")
