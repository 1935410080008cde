"""A data product as bronze, silver and gold layers.

Each layer is a pure DataFrame -> DataFrame step that works on batch and
streaming input alike:

* bronze: the message payload parsed against the spec's DDL, one row per
  message, nothing dropped;
* silver: transformation rules, then enrichment rules, then filters;
* gold: keyed and optionally windowed aggregates.

:meth:`ProductPipeline.backfill` composes them into one batch plan.
:meth:`ProductPipeline.refresh` runs them as three checkpointed streaming
queries that each drain the input available when they start and stop: bronze
and silver append, gold keeps aggregate state and upserts the groups each
micro-batch changes.  Layers share only tables.
"""

from __future__ import annotations

import contextlib
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from rivulet.functions.payload import parse_payload
from rivulet.operators.rollup import key_names, rollup
from rivulet.operators.rules import apply_filters, apply_rules
from rivulet.session import LISTING_CONF, PRODUCT_SQL_CONF, ROCKSDB_CONF, ROCKSDB_PROVIDER, sql_conf
from rivulet.sources.topics import TextTopic
from rivulet.spec import ProductSpec
from rivulet.streaming.tables import (
    KeyedTable,
    append_stream,
    read_append_table,
    stream_append_table,
    upsert_stream,
)

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
ENVELOPE_KEPT = ("msg_partition", "msg_offset", "msg_ts", "value")


def ddl_schema(spark: SparkSession, ddl: str) -> StructType:
    """A StructType from Spark DDL text."""
    return spark.createDataFrame([], ddl).schema


def parse_messages(messages: DataFrame, schema: StructType | str,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Bronze rows: the kept envelope columns, then the parsed payload fields.

    The parsed struct is expanded through a generator so that predicates
    written on the fields later are not pushed below it, which would parse
    each payload once per referenced field.
    """
    parsed = F.inline(F.array(parse_payload(F.col("value"), schema)))
    return messages.select(*keep, parsed)


def refine(bronze: DataFrame, spec: ProductSpec) -> DataFrame:
    """Silver rows: transformations, then enrichments, then filters."""
    df = apply_rules(bronze, spec.transformations)
    df = apply_rules(df, spec.enrichments)
    return apply_filters(df, spec.filters)


def aggregate(silver: DataFrame, spec: ProductSpec) -> DataFrame:
    """Gold rows: one per group present, all-time aggregates."""
    return rollup(silver, spec.group_by, spec.expressions, spec.time_window)


@dataclass(frozen=True)
class ProductLocations:
    """Where a product's tables and checkpoints live.

    Table names are opaque: ``bronze.trip_metrics`` becomes the folder
    ``<tables>/bronze/trip_metrics``.  A name that already is a path or URI is
    used as it is.  Each table gets its own checkpoint folder.
    """

    tables: str
    checkpoints: str

    @classmethod
    def under(cls, root: str) -> ProductLocations:
        return cls(f"{root}/tables", f"{root}/checkpoints")

    def table(self, name: str) -> str:
        if "/" in name or ":" in name:
            return name
        return f"{self.tables}/{name.replace('.', '/')}"

    def checkpoint(self, name: str) -> str:
        """The checkpoint folder of a table: its name (or path, without scheme) under ``checkpoints``."""
        tail = name.split("://", 1)[-1].strip("/").replace(":", "").replace(".", "/")
        return f"{self.checkpoints}/{tail}"


class ProductPipeline:
    """Refreshes one product from its spec, over a topic, into its tables.

    ``source`` is any object with ``read_stream(spark)`` and
    ``read_batch(spark)`` returning messages in the envelope schema (see
    :mod:`rivulet.sources.topics`); None reads the spec's landed files.  ``keep_payload`` keeps the message
    position, broker time and raw bytes in bronze, for replay and audit.
    ``state_store`` picks the provider for gold's aggregate state; RocksDB
    keeps unbounded state off the JVM heap.  ``watermark_delay`` (off by
    default) bounds gold's state by the window's time column: rows arriving
    later than the delay behind the latest event time seen are dropped, which
    changes totals, so late-data correction then stops at that delay.
    ``gold_table().compact()`` folds gold's log of changed rows into a new base.
    ``max_files_per_batch`` bounds how many bronze or silver files one
    micro-batch of silver or gold reads, so a first run over a large table
    proceeds (and recovers) batch by batch.  ``on_gold_batch`` is called with
    each gold micro-batch id after its rows are stored and before the
    checkpoint commits it, for monitoring or for exercising recovery.
    """

    def __init__(self, spark: SparkSession, spec: ProductSpec, source, locations: ProductLocations,
                 *, keep_payload: bool = False, state_store: str | None = ROCKSDB_PROVIDER,
                 on_gold_batch: Callable[[int], None] | None = None,
                 watermark_delay: str | None = None,
                 max_files_per_batch: int | None = None) -> None:
        self.spark = spark
        self.spec = spec
        if source is None and not spec.landing:
            raise ValueError(f"product {spec.product_name!r} has neither a topic to read nor landed files")
        self.source = source or TextTopic(spec.landing, recursive=True, skip_blank=True)
        self.locations = locations
        self.keep_payload = keep_payload
        self.state_store = state_store
        self.on_gold_batch = on_gold_batch
        self.watermark_delay = watermark_delay
        self.max_files_per_batch = max_files_per_batch

    # -- locations -------------------------------------------------------
    def path(self, layer: str) -> str:
        return self.locations.table(getattr(self.spec, f"{layer}_table"))

    def checkpoint(self, layer: str) -> str:
        """Where the layer's progress is kept: where the spec says, or beside the tables."""
        return getattr(self.spec, f"{layer}_checkpoint") or self.locations.checkpoint(getattr(self.spec, f"{layer}_table"))

    @contextlib.contextmanager
    def _conf(self, streaming_state: bool = False) -> Iterator[None]:
        """Settings and functions under which the product's rules are compiled."""
        settings = PRODUCT_SQL_CONF | LISTING_CONF
        if streaming_state and self.state_store:
            settings |= ROCKSDB_CONF if self.state_store == ROCKSDB_PROVIDER else {
                "spark.sql.streaming.stateStore.providerClass": self.state_store}
        with sql_conf(self.spark, settings):
            for function in self.spec.functions:
                self.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function}")
            yield

    # -- pure layers -----------------------------------------------------
    def bronze_frame(self, messages: DataFrame) -> DataFrame:
        keep = ENVELOPE_KEPT if self.keep_payload else ()
        return parse_messages(messages, ddl_schema(self.spark, self.spec.bronze_ddl), keep)

    def silver_frame(self, bronze: DataFrame) -> DataFrame:
        with self._conf():
            return refine(bronze, self.spec)

    def gold_frame(self, silver: DataFrame) -> DataFrame:
        with self._conf():
            return aggregate(silver, self.spec)

    def gold_keys(self, silver: DataFrame) -> list[str]:
        return key_names(silver, self.spec.group_by, self.spec.time_window)

    def backfill(self, messages: DataFrame | None = None) -> DataFrame:
        """Gold computed in one batch plan over the whole topic (no state)."""
        with self._conf():
            msgs = self.source.read_batch(self.spark) if messages is None else messages
            return aggregate(refine(self.bronze_frame(msgs), self.spec), self.spec)

    def silver_backfill(self, messages: DataFrame | None = None) -> DataFrame:
        """Silver computed in one batch plan over the whole topic."""
        with self._conf():
            msgs = self.source.read_batch(self.spark) if messages is None else messages
            return refine(self.bronze_frame(msgs), self.spec)

    # -- streaming layers ------------------------------------------------
    def run_bronze(self) -> None:
        """Append new messages, parsed, to bronze; drain and stop."""
        with self._conf():
            bronze = self.bronze_frame(self.source.read_stream(self.spark))
            append_stream(bronze, self.path("bronze"), self.checkpoint("bronze"),
                          name=f"{self.spec.product_name}_bronze")

    def run_silver(self) -> None:
        """Append refined new bronze rows to silver; drain and stop."""
        with self._conf():
            bronze = stream_append_table(self.spark, self.path("bronze"), self.max_files_per_batch)
            silver = refine(bronze, self.spec)
            append_stream(silver, self.path("silver"), self.checkpoint("silver"),
                          name=f"{self.spec.product_name}_silver")

    def gold_table(self) -> KeyedTable:
        silver = read_append_table(self.spark, self.path("silver"))
        return KeyedTable(self.spark, self.path("gold"), self.gold_keys(silver))

    def run_gold(self) -> None:
        """Aggregate new silver rows into state and upsert changed groups."""
        with self._conf(streaming_state=True):
            silver = stream_append_table(self.spark, self.path("silver"), self.max_files_per_batch)
            if self.watermark_delay:
                if self.spec.time_window is None:
                    raise ValueError("a watermark needs a time window in the gold aggregation")
                silver = silver.withWatermark(self.spec.time_window.time_column, self.watermark_delay)
            table = KeyedTable(self.spark, self.path("gold"), self.gold_keys(silver))
            upsert_stream(aggregate(silver, self.spec), table, self.checkpoint("gold"),
                          on_batch_written=self.on_gold_batch,
                          name=f"{self.spec.product_name}_gold")

    def rebuild_gold(self, gold_table: str, spec: ProductSpec | None = None) -> ProductPipeline:
        """Rebuild gold from all of silver into a new table and checkpoint.

        Use after changing keys, window or measures: the old gold table and
        its checkpoint stay as they are, and silver is read from its start.
        ``spec`` carries the new aggregation (default: this product's).
        """
        base = spec or self.spec
        rebuilt_spec = base.with_gold(base.group_by, base.expressions, base.time_window, gold_table=gold_table)
        rebuilt = ProductPipeline(self.spark, rebuilt_spec, self.source, self.locations,
                                  keep_payload=self.keep_payload, state_store=self.state_store,
                                  watermark_delay=self.watermark_delay,
                                  max_files_per_batch=self.max_files_per_batch)
        rebuilt.refresh(["gold"])
        return rebuilt

    def refresh(self, steps: Sequence[str] = LAYERS) -> None:
        """Run the chosen layers in bronze, silver, gold order."""
        unknown = set(steps) - set(LAYERS)
        if unknown:
            raise ValueError(f"unknown steps {sorted(unknown)}; choose from {LAYERS}")
        for layer in LAYERS:
            if layer in steps:
                log.info("refreshing %s of %s into %s", layer, self.spec.product_name, self.path(layer))
                getattr(self, f"run_{layer}")()

    # -- reads -----------------------------------------------------------
    def read_bronze(self) -> DataFrame:
        return read_append_table(self.spark, self.path("bronze"))

    def read_silver(self) -> DataFrame:
        return read_append_table(self.spark, self.path("silver"))

    def read_gold(self, since_batch: int | None = None) -> DataFrame:
        """Current gold; with ``since_batch``, only groups changed from that batch on."""
        table = self.gold_table()
        if not table.exists() and not table.keys:
            return self.gold_frame(self.read_silver())
        return table.read(since_batch)
