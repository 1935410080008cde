"""Message topics as DataFrames in one envelope schema.

A topic is either a Kafka topic or a folder of Parquet files holding messages
in the envelope schema (``ENVELOPE_DDL``), which stands in for a broker where
none is reachable.  Both read as a stream from the earliest message, and as a
bounded table for backfills.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rivulet.functions.payload import ENVELOPE_DDL
from rivulet.streaming.tables import drain

# What a message says about itself beside its payload, as Kafka's headers do.
HEADERS_DDL = "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"


def headers(**values: Column) -> Column:
    """Message headers holding the text of each value; NULL values are kept as such."""
    return F.array(*[F.struct(F.lit(key).alias("key"), value.cast("string").cast("binary").alias("value"))
                     for key, value in values.items()]).alias("headers")


def header(name: str) -> Column:
    """The text of a message's header of this name."""
    return F.filter("headers", lambda h: h["key"] == name)[0]["value"].cast("string")


def table_pattern(path: str) -> str:
    """A pattern that only ``path`` matches: a file stream reads a single file only by a pattern."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder or '.'}/{{{name}}}"


@dataclass(frozen=True)
class FileTopic:
    """Messages stored as Parquet files in ``folder``.

    ``glob`` narrows the files read by their names.  ``max_files_per_trigger``
    bounds each micro-batch; a drained run then takes several batches.
    """

    folder: str
    glob: str | None = None
    max_files_per_trigger: int | None = None

    @classmethod
    def from_file(cls, path: str) -> FileTopic:
        """The messages of a Parquet table, be it a single file or a folder of files."""
        return cls(table_pattern(path))

    def _options(self) -> dict[str, str]:
        opts = {}
        if self.glob:
            opts["pathGlobFilter"] = self.glob
        return opts

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(ENVELOPE_DDL).options(**self._options())
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.folder)

    def read_batch(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(ENVELOPE_DDL).options(**self._options()).parquet(self.folder)

    def publish(self, messages: DataFrame) -> None:
        """Append messages (at least a ``value`` column) as new files."""
        cols = [c for c in ("topic", "msg_key", "value") if c in messages.columns]
        messages.select(*cols).write.mode("append").parquet(self.folder)

    def publish_stream(self, messages: DataFrame, checkpoint: str, name: str | None = None) -> None:
        """Publish a stream of messages (``value``, optionally ``msg_key`` and ``headers``), then stop.

        The checkpoint keeps what has been published, so each message is published once.
        """
        cols = [c for c in ("msg_key", "value", "headers") if c in messages.columns]
        writer = (messages.select(*cols).writeStream.format("parquet").option("path", self.folder)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True))
        drain((writer.queryName(name) if name else writer).start())

    def read_with_headers(self, spark: SparkSession) -> DataFrame:
        """All messages with their headers."""
        return spark.read.schema(f"{ENVELOPE_DDL}, {HEADERS_DDL}").options(**self._options()).parquet(self.folder)


@dataclass(frozen=True)
class TextTopic:
    """Messages as lines of text files under ``folder`` (JSON lines, landed files).

    Each line is one message payload; the envelope columns other than
    ``value`` read NULL.  ``recursive`` also reads files in subfolders, such
    as a dated landing zone, and ``skip_blank`` leaves out blank lines, which
    stand for snapshots without records there.
    """

    folder: str
    recursive: bool = False
    max_files_per_trigger: int | None = None
    skip_blank: bool = False

    def _options(self) -> dict[str, str]:
        opts = {}
        if self.recursive:
            opts["recursiveFileLookup"] = "true"
        if self.max_files_per_trigger:
            opts["maxFilesPerTrigger"] = str(self.max_files_per_trigger)
        return opts

    def _envelope(self, lines: DataFrame) -> DataFrame:
        lines = lines.where("value != ''") if self.skip_blank else lines
        return lines.select(
            F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("msg_partition"),
            F.lit(None).cast("bigint").alias("msg_offset"), F.lit(None).cast("timestamp").alias("msg_ts"),
            F.lit(None).cast("binary").alias("msg_key"), F.col("value").cast("binary").alias("value"))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self._envelope(spark.readStream.options(**self._options()).text(self.folder))

    def read_batch(self, spark: SparkSession) -> DataFrame:
        opts = {k: v for k, v in self._options().items() if k != "maxFilesPerTrigger"}
        return self._envelope(spark.read.options(**opts).text(self.folder))

    def publish(self, messages: DataFrame) -> None:
        """Append messages (a ``value`` column) as lines of new text files."""
        messages.select(F.col("value").cast("string")).write.mode("append").text(self.folder)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic read with Spark's Kafka connector.

    ``options`` carries connector settings such as ``kafka.security.protocol``
    or ``kafka.sasl.jaas.config`` and ``maxOffsetsPerTrigger``; they are passed
    through and never logged.  The first run starts at the earliest offset,
    later runs at the checkpoint.
    """

    bootstrap_servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _reader_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, "subscribe": self.topic,
                "startingOffsets": "earliest", **dict(self.options)}

    @staticmethod
    def _envelope(df: DataFrame) -> DataFrame:
        return df.select(
            F.col("topic"), F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_ts"),
            F.col("key").alias("msg_key"), F.col("value"))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self._envelope(spark.readStream.format("kafka").options(**self._reader_options()).load())

    def read_batch(self, spark: SparkSession) -> DataFrame:
        opts = {**self._reader_options(), "endingOffsets": "latest"}
        return self._envelope(spark.read.format("kafka").options(**opts).load())

    def publish(self, messages: DataFrame) -> None:
        """Write keyless messages (the ``value`` column) to the topic."""
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers, "topic": self.topic,
                **{k: v for k, v in self.options.items() if k.startswith("kafka.")}}
        messages.select("value").write.format("kafka").options(**opts).save()

    def publish_stream(self, messages: DataFrame, checkpoint: str, name: str | None = None) -> None:
        """Publish a stream of messages (``value``, optionally ``msg_key`` and ``headers``), then stop.

        The checkpoint keeps what has been published.  Kafka may still receive the messages of a
        stopped micro-batch twice; headers that name their origin let readers tell.
        """
        cols = [F.col("msg_key").alias("key")] if "msg_key" in messages.columns else []
        cols += [F.col(c) for c in ("value", "headers") if c in messages.columns]
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers, "topic": self.topic, "includeHeaders": "true",
                **{k: v for k, v in self.options.items() if k.startswith("kafka.")}}
        writer = (messages.select(*cols).writeStream.format("kafka").options(**opts)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True))
        drain((writer.queryName(name) if name else writer).start())


def topic_tables(sf_dir: str) -> dict[str, FileTopic]:
    """The file stand-ins of the ``trips`` and ``dispatch`` topics in a data folder."""
    return {"trips": FileTopic.from_file(f"{sf_dir}/trip_messages.parquet"),
            "dispatch": FileTopic.from_file(f"{sf_dir}/dispatch_messages.parquet")}
