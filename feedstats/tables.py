"""Loading the feed's tables from a folder of Parquet files."""

from __future__ import annotations

import os
import posixpath
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from feedstats.session import configure
from feedstats.sources.transports import TopicSource


def table_path(base_dir: str, name: str) -> str:
    return posixpath.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of ``<base_dir>/<name>.parquet``. Column pruning and filters reach
    the Parquet scan, so jobs select only what they use."""
    configure(spark)
    return spark.read.parquet(table_path(base_dir, name))


def _local_file(path: str) -> bool:
    parsed = urlparse(path)
    if parsed.scheme not in ("", "file"):
        return False
    return os.path.isfile(parsed.path if parsed.scheme else path)


def topic_source(base_dir: str, name: str = "topic_records", max_files_per_trigger: int | None = None) -> TopicSource:
    """A table of bus records as source of topics, in batch or streaming."""
    path = table_path(base_dir, name)
    if _local_file(path):
        return TopicSource(path=base_dir, glob=f"{name}.parquet", max_files_per_trigger=max_files_per_trigger)
    return TopicSource(path=path, max_files_per_trigger=max_files_per_trigger)


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the same table, every file present read once from the start and
    later files as they land. A table is normally a directory of part files, which is
    streamed as it is; a table stored as one local file is streamed from its folder,
    filtered to that file's name."""
    configure(spark)
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _local_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)
