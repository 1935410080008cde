"""Streams into tables of the catalog, which any SQL user finds by name.

Append tables grow through Spark's own table sink.  Keyed tables are merged in place
where the table format knows ``MERGE``; for plain file formats each micro-batch writes the
merged table beside the old one and then points the name to it.

A table remembers the checkpoint that feeds it as a property, so that a stream is never
restarted into a table whose rows it would repeat.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.upsert import keyed_upsert
from rivulet.streaming.merge import MergeTable, quoted
from rivulet.streaming.tables import CheckpointMismatch, checkpoint_id, drain, has_commits, widened_schema

log = logging.getLogger(__name__)

CHECKPOINT_PROPERTY = "rivulet.checkpoint"
#: Formats whose tables Spark can change with MERGE, given their libraries.
MERGE_FORMATS = ("delta", "iceberg", "hudi")


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """A property of a table, or None if it is not set."""
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {quoted(name)}").collect()}.get(key)


def check_pairing(spark: SparkSession, name: str, checkpoint: str) -> None:
    """Refuse a checkpoint that does not belong to the table.

    A table without the property was made elsewhere; it goes on with the checkpoint it is given.
    """
    exists = spark.catalog.tableExists(name)
    if not exists and has_commits(spark, checkpoint):
        raise CheckpointMismatch(f"checkpoint {checkpoint} has committed batches but table {name} is missing; "
                                 "use a new checkpoint to fill it anew")
    bound = table_property(spark, name, CHECKPOINT_PROPERTY) if exists else None
    if bound and bound != checkpoint_id(spark, checkpoint):
        raise CheckpointMismatch(f"table {name} belongs to another checkpoint than {checkpoint}")


def bind(spark: SparkSession, name: str, query_id: str) -> None:
    if table_property(spark, name, CHECKPOINT_PROPERTY) != query_id:
        spark.sql(f"ALTER TABLE {quoted(name)} SET TBLPROPERTIES ('{CHECKPOINT_PROPERTY}' = '{query_id}')")


class RewrittenTable:
    """A keyed table in a format without MERGE: every micro-batch writes it anew.

    The name moves to the new files only once they are complete, so readers see whole
    versions and a stopped batch leaves the old one.  Repeating a batch merges the same
    rows again.  Earlier versions stay on disk until their owner removes them.
    """

    def __init__(self, spark: SparkSession, name: str, keys: Sequence[str], folder: str, table_format: str) -> None:
        self.spark, self.name, self.keys = spark, name, list(keys)
        self.folder, self.table_format = folder, table_format

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        session = changes.sparkSession
        version = f"{self.folder}/version-{batch_id}-{uuid.uuid4().hex[:8]}"
        if not session.catalog.tableExists(self.name):
            changes.write.format(self.table_format).option("path", version).saveAsTable(self.name)
            return
        keyed_upsert(session.table(self.name), changes, self.keys).write.format(self.table_format).save(version)
        session.sql(f"ALTER TABLE {quoted(self.name)} SET LOCATION '{version}'")


class CatalogTables:
    """Tables of one format in Spark's catalog.

    ``folder`` holds the tables' files; without it, the catalog chooses their place, and
    keyed tables need a format with MERGE.
    """

    def __init__(self, spark: SparkSession, table_format: str = "parquet", folder: str | None = None) -> None:
        self.spark, self.table_format, self.folder = spark, table_format, folder

    def place(self, name: str) -> str | None:
        return f"{self.folder}/{name.replace('.', '/')}" if self.folder else None

    def create_database(self, name: str) -> None:
        """Create the database that a two-part name lies in, if there is none."""
        database, _, table = name.rpartition(".")
        if table and database and "." not in database and not self.spark.catalog.databaseExists(database):
            where = f" LOCATION '{self.folder}/{database}'" if self.folder else ""
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}{where}")

    def append(self, df: DataFrame, name: str, checkpoint: str, query_name: str | None = None) -> None:
        """Append a stream to the table, draining what is available, then stop.

        The first run creates the table.  Columns that it lacks are added to it, and its
        earlier rows read NULL there; a column that changed its type is refused.
        """
        spark = self.spark
        check_pairing(spark, name, checkpoint)
        if spark.catalog.tableExists(name):
            known = spark.table(name).schema
            added = widened_schema(known, df.schema).fields[len(known.fields):]
            if added:
                columns = ", ".join(f"{quoted(f.name, parts=False)} {f.dataType.simpleString()}" for f in added)
                spark.sql(f"ALTER TABLE {quoted(name)} ADD COLUMNS ({columns})")
        else:
            self.create_database(name)
            spark.catalog.createTable(name, path=self.place(name), source=self.table_format, schema=df.schema)
        writer = (df.writeStream.format(self.table_format).outputMode("append")
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True))
        query = (writer.queryName(query_name) if query_name else writer).toTable(name)
        bind(spark, name, str(query.id))
        drain(query)

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """The table's rows and those appended later, as a stream."""
        reader = self.spark.readStream
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
        return reader.table(name)

    def keyed(self, name: str, keys: Sequence[str]) -> MergeTable | RewrittenTable:
        if self.table_format in MERGE_FORMATS:
            return MergeTable(self.spark, name, keys, table_format=self.table_format)
        if not self.folder:
            raise ValueError(f"{self.table_format} tables cannot be merged in place, so they need a folder")
        return RewrittenTable(self.spark, name, keys, self.place(name), self.table_format)

    def upsert(self, df: DataFrame, name: str, keys: Sequence[str], checkpoint: str, *,
               on_batch_written: Callable[[int], None] | None = None, query_name: str | None = None) -> None:
        """Merge every micro-batch of changed rows into the table by its keys, then stop."""
        check_pairing(self.spark, name, checkpoint)
        self.create_database(name)
        table = self.keyed(name, keys)

        def store(batch: DataFrame, batch_id: int) -> None:
            # A merge reads its changes more than once; their aggregation must not run again.
            changes = batch.persist()
            try:
                table.write_batch(changes, batch_id)
            finally:
                changes.unpersist()
            log.info("merged micro-batch %d into %s", batch_id, name)
            if on_batch_written is not None:
                on_batch_written(batch_id)

        writer = (df.writeStream.outputMode("update").foreachBatch(store)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True))
        query = (writer.queryName(query_name) if query_name else writer).start()
        drain(query)
        if not self.spark.catalog.tableExists(name):
            # Nothing has arrived yet; the table is there all the same.
            self.spark.catalog.createTable(name, path=self.place(name), source=self.table_format, schema=df.schema)
        bind(self.spark, name, str(query.id))
