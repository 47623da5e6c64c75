"""Message-bus topics and text-line feeds, batch or streaming.

Topics are read from Kafka (``format="kafka"``) or, where no broker is at hand, from
Parquet files with the same record columns (topic, partition, offset, timestamp,
timestamp_type, key, value). Line feeds are text files or Parquet with a ``value``
column. Both readers return the same columns in batch and streaming mode, so every
downstream operator is shared.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats.schemas import FEED_LINE, TOPIC_RECORD
from feedstats.session import configure

RECORD_COLUMNS = [f.name for f in TOPIC_RECORD.fields]


@dataclass
class TopicSource:
    """Where topic records come from.

    ``format`` is ``"kafka"`` (``options`` holds ``kafka.bootstrap.servers`` and the
    like) or ``"parquet"`` (``path`` is a folder or file of records). Reading
    covers all offsets unless ``options`` has ``startingOffsets`` or ``endingOffsets``.
    ``starts`` gives each partition, named by topic and number, the offset to start at. For
    Kafka it must name every partition of the topics read; otherwise those left out are
    read from their beginning."""

    format: str = "parquet"
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    glob: str | None = None
    max_files_per_trigger: int | None = None
    starts: Mapping[tuple[str, int], int] = field(default_factory=dict)

    def starting_offsets(self) -> str:
        """``starts`` as Kafka's option of that name."""
        found: dict[str, dict[str, int]] = {}
        for (topic, partition), offset in self.starts.items():
            found.setdefault(topic, {})[str(partition)] = offset
        return json.dumps(found)


def _from_starts(records: DataFrame, source: TopicSource) -> DataFrame:
    """Leave out records below the start of their partition."""
    starts = [(topic, partition, offset) for (topic, partition), offset in source.starts.items()]
    starts = records.sparkSession.createDataFrame(starts, "topic string, partition int, _start long")
    # One row for each partition of the bus.
    joined = records.join(F.broadcast(starts), ["topic", "partition"], "left")
    return joined.where(F.col("offset") >= F.coalesce("_start", F.lit(0))).select(*RECORD_COLUMNS)


def read_topics(spark: SparkSession, source: TopicSource, topics: Sequence[str] | None = None, streaming: bool = False) -> DataFrame:
    """Records of ``topics`` (all when None) with the record columns."""
    configure(spark)
    if source.format == "kafka":
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").option("startingOffsets", source.starting_offsets() if source.starts else "earliest")
        if not streaming:
            reader = reader.option("endingOffsets", "latest")
        reader = reader.options(**source.options)
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        elif "subscribe" not in source.options and "subscribePattern" not in source.options:
            reader = reader.option("subscribePattern", ".*")
        df = reader.load().withColumnRenamed("timestampType", "timestamp_type")
        df = df.select(*RECORD_COLUMNS)
    else:
        if streaming:
            reader = spark.readStream.schema(TOPIC_RECORD)
            if source.glob:
                reader = reader.option("pathGlobFilter", source.glob)
            if source.max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
            df = reader.parquet(source.path)
        else:
            reader = spark.read
            if source.glob:
                reader = reader.option("pathGlobFilter", source.glob)
            df = reader.schema(TOPIC_RECORD).parquet(source.path)
        df = df.select(*RECORD_COLUMNS)
        if source.starts:
            df = _from_starts(df, source)
    if topics:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df


def read_lines(spark: SparkSession, path: str, streaming: bool = False, fmt: str = "parquet", glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A line feed. Text files give one ``value`` per line, with the time it is read as
    ``received_at``; Parquet feeds carry line_no, received_at and value. Text files are split across tasks and replayable,
    unlike a single socket into the driver."""
    configure(spark)
    if fmt == "text":
        reader = spark.readStream if streaming else spark.read
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        if streaming and max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.text(path).select(F.current_timestamp().alias("received_at"), "value")
    reader = spark.readStream.schema(FEED_LINE) if streaming else spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*[f.name for f in FEED_LINE.fields])


@dataclass
class TopicSink:
    """Where (topic, value[, key]) records go: Kafka or a Parquet folder of records."""

    format: str = "parquet"
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)


def message_columns(df: DataFrame) -> DataFrame:
    cols = ["topic", "value"] + (["key"] if "key" in df.columns else [])
    return df.select(*cols)


def publish(df: DataFrame, sink: TopicSink, mode: str = "append") -> None:
    """Write each row as one message on its ``topic`` (batch). Messages in a Parquet sink have a
    bus time, but no partition or offset; ``read_topics`` reads them from its path."""
    out = message_columns(df)
    if sink.format == "kafka":
        out.write.format("kafka").options(**sink.options).save()
    else:
        out.withColumn("timestamp", F.current_timestamp()).write.mode(mode).partitionBy("topic").parquet(sink.path)


def read_published(spark: SparkSession, sink: TopicSink) -> DataFrame:
    """Messages written by ``publish`` to a Parquet sink."""
    return spark.read.parquet(sink.path)
