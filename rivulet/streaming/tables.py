"""Tables written by streams: append-only tables and keyed (upserted) tables.

Both are folders of Parquet files under a path.  Beside the data each table
keeps one small hidden marker: the id of the checkpoint it belongs to, its
current schema, and for keyed tables the micro-batch its log was last folded
through.  A checkpoint and its table form one unit; pairing a table
with another checkpoint would make the file sink skip batch ids it has already
seen, or rebuild gold from one batch of changes, so the pairing is checked
before every run.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from rivulet.operators.upsert import latest_per_key

log = logging.getLogger(__name__)

TABLE_MARKER = "_rivulet_table"
BATCH_COLUMN = "batch_id"


class CheckpointMismatch(RuntimeError):
    """A table and a checkpoint that do not belong together."""


class SchemaChangeRefused(RuntimeError):
    """A column kept its name but changed its type."""


def read_lines(spark: SparkSession, path: str) -> list[str] | None:
    """Lines of the text files at ``path``, or None if nothing is there."""
    try:
        return [r.value for r in spark.read.text(path).collect()]
    except AnalysisException:
        return None


def checkpoint_id(spark: SparkSession, checkpoint: str) -> str | None:
    """The persistent query id stored in a streaming checkpoint, if any."""
    lines = read_lines(spark, f"{checkpoint}/metadata")
    return json.loads(lines[0])["id"] if lines else None


def has_commits(spark: SparkSession, checkpoint: str) -> bool:
    """Whether the checkpoint has committed at least one micro-batch."""
    try:
        return bool(spark.read.text(f"{checkpoint}/commits").limit(1).count())
    except AnalysisException:
        return False


def read_marker(spark: SparkSession, table: str) -> dict | None:
    """The table's marker: its checkpoint id and its widest schema so far."""
    lines = read_lines(spark, f"{table}/{TABLE_MARKER}")
    return max(map(json.loads, lines), key=lambda marker: marker["revision"]) if lines else None


def write_marker(spark: SparkSession, table: str, marker: dict) -> None:
    """Store a new revision of the marker beside the earlier ones, so that a stopped write changes nothing."""
    line = json.dumps({**marker, "revision": marker.get("revision", 0) + 1})
    spark.range(1).select(F.lit(line).alias("value")).write.mode("append").text(f"{table}/{TABLE_MARKER}")


def stored_schema(spark: SparkSession, table: str) -> StructType | None:
    """The schema a table was last widened to, or None for a new table."""
    marker = read_marker(spark, table)
    return StructType.fromJson(marker["schema"]) if marker else None


def widened_schema(old: StructType | None, new: StructType) -> StructType:
    """Old columns in their order, then new ones; a changed type is refused."""
    if old is None:
        return new
    by_name = {f.name: f for f in new.fields}
    fields: list[StructField] = []
    for f in old.fields:
        g = by_name.get(f.name)
        if g is not None and g.dataType.simpleString() != f.dataType.simpleString():
            raise SchemaChangeRefused(
                f"column {f.name} would change from {f.dataType.simpleString()} "
                f"to {g.dataType.simpleString()}; run a full refresh instead")
        fields.append(f)
    known = {f.name for f in old.fields}
    fields.extend(f for f in new.fields if f.name not in known)
    return StructType(fields)


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def prepare_run(spark: SparkSession, table: str, checkpoint: str, schema: StructType):
    """Check that table and checkpoint belong together; return (marker, widened schema).

    A table without its checkpoint, a checkpoint without its table, or a
    table bound to another checkpoint is refused: the file sink would skip
    batch ids it has seen, and gold would be rebuilt from one batch of
    changes.  A full refresh uses new locations for both.
    """
    marker = read_marker(spark, table)
    if marker is None:
        if has_commits(spark, checkpoint):
            raise CheckpointMismatch(
                f"checkpoint {checkpoint} has committed batches but table {table} is missing; "
                "run a full refresh into new locations")
        return None, schema
    current = checkpoint_id(spark, checkpoint)
    if current is None:
        raise CheckpointMismatch(
            f"table {table} exists but checkpoint {checkpoint} is new; run a full refresh into new locations")
    if current != marker["checkpoint"]:
        raise CheckpointMismatch(f"table {table} belongs to checkpoint {marker['checkpoint']}, not {current}")
    return marker, widened_schema(StructType.fromJson(marker["schema"]), schema)


def record_run(spark: SparkSession, table: str, marker: dict | None, query: StreamingQuery,
               schema: StructType) -> None:
    """Bind the table to the query's checkpoint and record its schema, if either is new."""
    fresh = {**(marker or {}), "checkpoint": str(query.id), "schema": json.loads(schema.json())}
    if marker != fresh:
        write_marker(spark, table, fresh)


def read_append_table(spark: SparkSession, table: str) -> DataFrame:
    """Batch read of an append-only table under its widest schema.

    Files written before a column was added read it as NULL.  Only files
    committed by the stream are read (the sink's metadata log decides).
    """
    schema = stored_schema(spark, table)
    if schema is None:
        raise FileNotFoundError(f"no table at {table}")
    return spark.read.schema(schema).parquet(table)


def stream_append_table(spark: SparkSession, table: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Streaming read of an append-only table: existing rows, then new ones."""
    schema = stored_schema(spark, table)
    if schema is None:
        raise FileNotFoundError(f"no table at {table}")
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.parquet(table)


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
    progress = query.recentProgress
    rows = sum(p.get("numInputRows", 0) for p in progress)
    log.info("query %s drained: %d micro-batches, %d input rows", query.name or query.id, len(progress), rows)


def append_stream(df: DataFrame, table: str, checkpoint: str, name: str | None = None) -> None:
    """Append a stream to a table, draining what is available, then stop.

    The table is created on the first run; later runs read only input beyond
    the checkpoint, and new columns widen the table in place.  The Parquet
    file sink commits each micro-batch exactly once.
    """
    spark = df.sparkSession
    marker, schema = prepare_run(spark, table, checkpoint, df.schema)
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    record_run(spark, table, marker, query, schema)
    drain(query)


class KeyedTable:
    """A table upserted by key from a stream of changed rows, over Parquet.

    Micro-batch ``n`` writes its changed rows to ``<path>/batch_id=n``,
    replacing that folder, so replaying a batch after a failure between the
    write and the checkpoint commit leaves the table unchanged.  Readers take
    the latest row per key: the greatest ``order_by`` tuple, or the latest
    batch when none is given.  A write costs only the changed rows.

    :meth:`compact` folds everything up to the last batch into a base folder
    (``<path>/_compacted/through=n``) recorded in the table marker; later reads
    scan the base plus the batches after it, and partition pruning skips the
    folded batch folders, which stay in place.  On a table format with MERGE,
    the same upsert is a ``MERGE INTO`` per batch.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 order_by: Sequence[str] = ()) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.order_by = list(order_by)

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Store one micro-batch of changed rows (idempotent per batch id)."""
        changes.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def marker(self) -> dict | None:
        return read_marker(self.spark, self.path)

    def exists(self) -> bool:
        return self.marker() is not None

    def mark(self, schema: StructType) -> None:
        """Record the schema of a table written outside a stream."""
        write_marker(self.spark, self.path, {**(self.marker() or {}), "checkpoint": None, "schema": json.loads(schema.json())})

    def _schema(self, marker: dict | None) -> StructType:
        if marker is None:
            raise FileNotFoundError(f"no keyed table at {self.path}")
        schema = StructType.fromJson(marker["schema"])
        return StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())])

    def versions(self, since_batch: int | None = None) -> DataFrame:
        """Stored row versions with their batch id.

        With ``since_batch``, only the batch folders from that batch on (the
        groups those micro-batches changed).  Otherwise the compacted base, if
        any, plus the batches after it.
        """
        marker = self.marker()
        full = self._schema(marker)
        batches = self.spark.read.schema(full).parquet(self.path)
        if since_batch is not None:
            return batches.where(F.col(BATCH_COLUMN) >= since_batch)
        base = marker.get("compacted_through")
        if base is None:
            return batches
        folded = self.spark.read.schema(full).parquet(f"{self.path}/_compacted/through={base}")
        return folded.unionByName(batches.where(F.col(BATCH_COLUMN) > base))

    def read(self, since_batch: int | None = None) -> DataFrame:
        """The current table: one row per key, the latest version of each."""
        order = self.order_by + [BATCH_COLUMN]
        return latest_per_key(self.versions(since_batch), self.keys, order).drop(BATCH_COLUMN)

    def last_batch(self) -> int | None:
        """The highest batch id stored so far."""
        try:
            row = self.spark.read.schema(self._schema(self.marker())).parquet(self.path) \
                .agg(F.max(BATCH_COLUMN)).first()
        except FileNotFoundError:
            return None
        return row[0]

    def batches_since_compaction(self) -> int:
        last = self.last_batch()
        if last is None:
            return 0
        base = (self.marker() or {}).get("compacted_through")
        return last - (base if base is not None else -1)

    def compact(self) -> None:
        """Fold all versions up to the last batch into a new base folder."""
        marker = self.marker()
        last = self.last_batch()
        if marker is None or last is None or marker.get("compacted_through") == last:
            return
        current = self.versions().where(F.col(BATCH_COLUMN) <= last)
        order = self.order_by + [BATCH_COLUMN]
        folded = latest_per_key(current, self.keys, order).withColumn(BATCH_COLUMN, F.lit(last).cast("long"))
        log.info("folding %s through micro-batch %d", self.path, last)
        folded.write.mode("overwrite").parquet(f"{self.path}/_compacted/through={last}")
        write_marker(self.spark, self.path, {**marker, "compacted_through": last})


def upsert_stream(df: DataFrame, table: KeyedTable, checkpoint: str, *,
                  prepare: Callable[[DataFrame], DataFrame] | None = None,
                  on_batch_written: Callable[[int], None] | None = None,
                  output_mode: str = "update", name: str | None = None) -> None:
    """Upsert every micro-batch of a stream into a keyed table, then stop.

    ``prepare`` shapes a micro-batch before it is stored (for example keeping
    the last message per key).  ``on_batch_written`` runs after a batch is
    stored and before the checkpoint commits it.  The table is created by the
    first batch; a table without its checkpoint, or the reverse, is refused
    instead of being rebuilt from one batch of changes, and so are rows whose
    columns changed (new keys or measures need a full refresh into new
    locations).
    """
    spark = df.sparkSession
    shaped = prepare(df) if prepare else df
    marker, schema = prepare_run(spark, table.path, checkpoint, shaped.schema)
    if marker is not None and _columns(StructType.fromJson(marker["schema"])) != _columns(shaped.schema):
        # Keys or measures changed: the aggregate state in the checkpoint no
        # longer fits, and old rows would mix two definitions.
        raise SchemaChangeRefused(
            f"the rows of {table.path} changed shape; run a full refresh into new locations")

    def store(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(prepare(batch) if prepare else batch, batch_id)
        log.info("stored micro-batch %d of %s", batch_id, table.path)
        if on_batch_written is not None:
            on_batch_written(batch_id)

    writer = (df.writeStream.outputMode(output_mode).foreachBatch(store)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    record_run(spark, table.path, marker, query, schema)
    drain(query)
