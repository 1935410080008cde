"""Keyed upserts for table formats with ``MERGE INTO`` (Delta Lake, Apache Iceberg).

:class:`MergeTable` offers the interface of
:class:`rivulet.streaming.tables.KeyedTable` (``write_batch`` and ``read``)
over a catalog table, so that a stream's micro-batches are merged in place
instead of logged.  Keys match null-safely; with ``order_by``, a change
replaces a row only if it is not older.  A replayed batch merges the same
rows again and changes nothing, since rows carry totals, not increments.
Spark's own Parquet tables do not support MERGE, so this path needs one of
those formats installed on the cluster.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def quoted(name: str, parts: bool = True) -> str:
    """A name in back quotes; dots separate its parts unless ``parts`` is off."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in (name.split(".") if parts else [name]))


def _q(name: str) -> str:
    return quoted(name, parts=False)


def merge_statement(target: str, source_view: str, keys: Sequence[str],
                    order_by: Sequence[str] = ()) -> str:
    """``MERGE INTO`` replacing matched rows whole and inserting new keys."""
    on = " AND ".join(f"t.{_q(k)} <=> s.{_q(k)}" for k in keys) or "TRUE"
    newer = ""
    if order_by:
        cols = ", ".join
        newer = (f" AND struct({cols(f's.{_q(c)}' for c in order_by)}) >= "
                 f"struct({cols(f't.{_q(c)}' for c in order_by)})")
    return (f"MERGE INTO {target} AS t USING {source_view} AS s ON {on} "
            f"WHEN MATCHED{newer} THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *")


class MergeTable:
    """A catalog table upserted by key with one MERGE per micro-batch."""

    def __init__(self, spark: SparkSession, name: str, keys: Sequence[str],
                 order_by: Sequence[str] = (), table_format: str = "delta") -> None:
        self.spark = spark
        self.name = name
        self.keys = list(keys)
        self.order_by = list(order_by)
        self.table_format = table_format

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Create the table from the first batch, then merge every later one."""
        session = changes.sparkSession
        if not self.exists():
            changes.write.format(self.table_format).saveAsTable(self.name)
            return
        view = f"rivulet_changes_{batch_id}_{uuid.uuid4().hex[:8]}"
        changes.createOrReplaceTempView(view)
        try:
            self.merge(session, merge_statement(quoted(self.name), view, self.keys, self.order_by))
        finally:
            session.catalog.dropTempView(view)

    def merge(self, session: SparkSession, statement: str) -> None:
        session.sql(statement)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)
