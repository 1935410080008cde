"""Poll endpoints as a stream, without a scheduler that remembers what was fetched.

A small streaming source plays the clock: its offset is the time up to which all endpoints
have been polled, and Spark keeps it in the checkpoint.  Each micro-batch polls every
endpoint for one span of time and stores the responses under its own number, so a batch
that was stopped halfway is repeated and replaces what it had stored.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from rivulet.sources.responses import RESPONSES_DDL
from rivulet.sources.rest import FetchPolicy, fetch_endpoints
from rivulet.streaming.tables import BATCH_COLUMN, drain

# The clock runs in Python processes of its own, which need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START = "1970-01-01T00:00:00+00:00"


def utc(text: str) -> dt.datetime:
    """A time in ISO form, in UTC unless it says otherwise."""
    time = dt.datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


class PollClock(DataSource):
    """One row ``since, until`` for each span of time that has passed; ``until`` sets the present."""

    @classmethod
    def name(cls) -> str:
        return "poll_clock"

    def schema(self) -> str:
        return "since TIMESTAMP, until TIMESTAMP"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return PollClockReader(self.options.get("until"))


class PollClockReader(DataSourceStreamReader):
    def __init__(self, until: str | None) -> None:
        self.until = until

    def initialOffset(self) -> dict:
        return {"until": START}

    def latestOffset(self) -> dict:
        return {"until": (utc(self.until) if self.until else dt.datetime.now(dt.timezone.utc)).isoformat()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((start["until"], end["until"]))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield tuple(utc(time) for time in partition.value)


def ask(endpoints: DataFrame, since: dt.datetime, until: dt.datetime, policy: FetchPolicy = FetchPolicy()) -> DataFrame:
    """What the endpoints answer now; an endpoint that fails gives its error as a response."""
    return fetch_endpoints(endpoints, policy).withColumn("response_id", F.xxhash64("request_url", "fetched_at"))


def poll_endpoints(endpoints: DataFrame, table: str, checkpoint: str, *,
                   fetch: Callable[[DataFrame, dt.datetime, dt.datetime], DataFrame] = ask,
                   until: str | None = None, every: str | None = None) -> None:
    """Poll all valid endpoints once and store their responses, or go on polling at an interval.

    ``endpoints`` is a resolved manifest, read anew for each poll, so added entries join in.
    ``fetch`` takes it with the span of time since the last poll and returns responses.
    ``every``, such as ``10 minutes``, keeps the stream running until it is stopped.
    """
    spark = endpoints.sparkSession
    spark.dataSource.register(PollClock)
    clock = spark.readStream.format(PollClock.name())
    clock = clock.option("until", until) if until else clock
    names = [c.split()[0] for c in RESPONSES_DDL.split(", ")]

    def store(ticks: DataFrame, batch_id: int) -> None:
        span = ticks.agg(F.min("since").cast("double"), F.max("until").cast("double")).first()
        since, to = (dt.datetime.fromtimestamp(s, dt.timezone.utc) for s in span)
        fetch(endpoints.where("valid"), since, to).select(*names).write.mode("overwrite").parquet(
            f"{table}/{BATCH_COLUMN}={batch_id}")

    writer = clock.load().writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).queryName("endpoint_polls")
    drain((writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start())


def read_polled(spark: SparkSession, table: str) -> DataFrame:
    """All stored responses."""
    return spark.read.schema(f"{RESPONSES_DDL}, {BATCH_COLUMN} BIGINT").parquet(table).drop(BATCH_COLUMN)
