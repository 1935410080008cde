"""Session settings and working locations shared by every job."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

# Settings under which product rules are compiled.  Datetime text is read in
# UTC, and a rule such as CAST(x AS TIMESTAMP) yields NULL for unreadable text
# instead of failing the whole job (ANSI mode off), as a streaming ETL must.
PRODUCT_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "false",
}

# Streams over many small files list them in this many tasks; Spark's own setting starts one for
# nearly every folder, which takes longer than listing it.
LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# State off the JVM heap, of which each micro-batch stores only the changed keys.
ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextlib.contextmanager
def sql_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply runtime SQL settings for the duration of a block, then restore them.

    Expressions capture the ANSI mode and time zone when a DataFrame is built,
    and a streaming query copies the session settings when it starts, so plans
    built or started inside the block keep these settings afterwards.
    """
    saved = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the cluster's ``spark.checkpoint.dir``.

    On a cluster that setting must name storage every executor can reach.  A
    local-mode session without it gets a fresh temporary folder, registered as
    its checkpoint directory, so that tests and single-machine runs work.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="rivulet-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one job run's tables and checkpoints."""
    return f"{shared_root(spark)}/rivulet/{name}-{uuid.uuid4().hex[:12]}"
