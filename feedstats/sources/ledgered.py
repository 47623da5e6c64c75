"""Append-only tables that stay exactly-once under replays and crashes.

Spark commits a write per task, so a job that fails part-way, or a micro-batch that is
replayed after a restart, can leave rows that must not be seen twice. A ledgered table
writes every batch under its own (stream id, batch id, attempt) tag and then appends one
row to a ledger. Readers see a batch only through its first ledger row, so a batch
written but never recorded is invisible, and a batch id already recorded is skipped
when it is replayed. Data and ledger are plain Parquet under one folder. ``compaction``
rewrites small files; readers of the whole table then follow the layout that it records.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("stream_id", T.StringType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("attempt", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)

TAGS = ["_stream_id", "_batch_id", "_attempt"]
# Folders that readers scan after a compaction, with their sizes, and the batches in them.
LAYOUT_SCHEMA = T.StructType(
    [
        T.StructField("folder", T.StringType()),
        T.StructField("part", T.StringType()),
        T.StructField("files", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("stream_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _tagged(schema: T.StructType) -> T.StructType:
    """``schema`` with the tags that files hold beside the rows' own columns."""
    kinds = zip(TAGS, (T.StringType(), T.LongType(), T.StringType()))
    return T.StructType([*schema.fields, *(T.StructField(name, kind) for name, kind in kinds)])


def _first_attempts(ledger: DataFrame) -> DataFrame:
    """The attempt of each batch that readers see."""
    return ledger.groupBy("stream_id", "batch_id").agg(F.min_by("attempt", "committed_at").alias("attempt"))


class LedgeredTable:
    """A Parquet table at ``path`` whose batches become visible once, atomically.

    ``schema`` is that of its rows. Writers declare it, so that a table to which nothing
    was written yet can be read."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.data_path = posixpath.join(path, "data")
        self.ledger_path = posixpath.join(path, "_ledger")
        self._last: dict[str, int] = {}

    def declare(self, schema: T.StructType) -> None:
        """Set the schema of the rows where none is known yet."""
        self.schema = self.schema or schema

    def _ledger(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        except Exception as err:  # the ledger folder does not exist before the first commit
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def _last_batch(self, stream_id: str) -> int:
        """Highest batch id recorded for ``stream_id``, -1 if there is none. The ledger is
        partitioned by stream id and read once per stream and process; one process writes a
        given stream id at a time, as a streaming query does."""
        if stream_id not in self._last:
            ledger = self._ledger()
            top = None if ledger is None else ledger.filter(F.col("stream_id") == stream_id).agg(F.max("batch_id")).first()[0]
            self._last[stream_id] = -1 if top is None else int(top)
        return self._last[stream_id]

    def committed(self, stream_id: str, batch_id: int) -> bool:
        """Whether the batch was recorded. Batches normally come in the order of their ids, so
        the ledger is only searched for one that comes again."""
        if int(batch_id) > self._last_batch(stream_id):
            return False
        this = (F.col("stream_id") == stream_id) & (F.col("batch_id") == int(batch_id))
        return not self._ledger().filter(this).isEmpty()

    def write_batch(
        self,
        df: DataFrame,
        stream_id: str,
        batch_id: int,
        after_write: Callable[[str, int], None] | None = None,
        partition_by: list[str] | None = None,
    ) -> bool:
        """Write one batch unless its id is already recorded; returns whether it wrote.

        ``after_write`` runs between writing the rows and recording the batch, e.g. to
        report progress; if it raises, the batch stays invisible and a replay writes it
        again under a new attempt. ``partition_by`` columns also give one folder per
        value (the columns stay in the rows as well)."""
        self.declare(df.schema)
        if self.committed(stream_id, batch_id):
            return False
        attempt = "a" + uuid.uuid4().hex
        target = posixpath.join(self.data_path, stream_id, str(batch_id), attempt)
        tagged = df.withColumns(
            {"_stream_id": F.lit(stream_id), "_batch_id": F.lit(batch_id).cast("long"), "_attempt": F.lit(attempt)}
        )
        writer = tagged
        if partition_by:
            writer = tagged.withColumns({f"_part_{c}": F.col(c) for c in partition_by})
            writer.write.mode("errorifexists").partitionBy(*[f"_part_{c}" for c in partition_by]).parquet(target)
        else:
            writer.write.mode("errorifexists").parquet(target)
        if after_write is not None:
            after_write(stream_id, batch_id)
        row = [(stream_id, int(batch_id), attempt, dt.datetime.now(dt.timezone.utc))]
        record = self.spark.createDataFrame(row, LEDGER_SCHEMA).coalesce(1)
        record.write.mode("append").partitionBy("stream_id").parquet(self.ledger_path)
        self._last[stream_id] = max(int(batch_id), self._last_batch(stream_id))
        return True

    def read(self, schema: T.StructType | None = None, with_tags: bool = False, stream_id: str | None = None,
             batch_id: int | None = None) -> DataFrame:
        """The rows of every recorded batch, each batch once (its first recorded attempt).

        ``stream_id`` asks for the batches of one stream, ``batch_id`` for one of these. Then only
        files of that stream or batch are listed and scanned, however many others there are."""
        schema = schema or self.schema
        if stream_id is None and self.layout.current_version() is not None:
            out = self.read_folders(self.folders(), schema)
            return out if with_tags else out.drop(*TAGS)
        ledger = self._ledger()
        folder, attempts = "data", None if ledger is None else _first_attempts(ledger)
        if stream_id is not None and attempts is not None:
            attempts = attempts.where(F.col("stream_id") == stream_id)
            if batch_id is not None:
                attempts = attempts.where(F.col("batch_id") == int(batch_id))
            first = attempts.first()
            folder = posixpath.join(folder, stream_id, *([] if batch_id is None or first is None else [str(int(batch_id)), first["attempt"]]))
            attempts = None if first is None else attempts
        if attempts is None:
            if schema is None:
                raise ValueError(f"no such batch has been recorded in {self.path}")
            empty = self.spark.createDataFrame([], _tagged(schema))
            return empty if with_tags else empty.drop(*TAGS)
        out = self.read_folders([folder], schema)
        if batch_id is None or stream_id is None:
            visible = attempts.select(F.col("stream_id").alias("_stream_id"), F.col("batch_id").alias("_batch_id"), F.col("attempt").alias("_attempt"))
            out = out.join(visible, TAGS, "left_semi")
        return out if with_tags else out.drop(*TAGS)

    def read_folders(self, folders: list[str], schema: T.StructType | None = None) -> DataFrame:
        """All rows, with their tags, of files in ``folders`` (below the table's own) and folders in them."""
        schema = schema or self.schema
        if not folders:
            return self.spark.createDataFrame([], _tagged(schema))
        reader = self.spark.read.option("recursiveFileLookup", "true")
        if schema is not None:
            reader = reader.schema(_tagged(schema))
        data = reader.parquet(*[posixpath.join(self.path, folder) for folder in folders])
        return data.drop(*[c for c in data.columns if c.startswith("_part_")])

    @property
    def layout(self) -> VersionedTable:
        """What the last compaction recorded; nothing if there was none."""
        return VersionedTable(self.spark, posixpath.join(self.path, "_layout"))

    def places(self) -> DataFrame:
        """The folders (below the table's own) that together hold each row once, and all recorded
        batches. A batch that no compaction has seen has a folder of its own, of unknown size."""
        known = self.layout.read(LAYOUT_SCHEMA)
        ledger = self._ledger()
        if ledger is None:
            return known
        new = _first_attempts(ledger).join(known.select("stream_id", "batch_id"), ["stream_id", "batch_id"], "left_anti")
        folder = F.concat_ws("/", F.lit("data"), "stream_id", F.col("batch_id").cast("string"), "attempt")
        return known.unionByName(new.select(folder.alias("folder"), "stream_id", "batch_id"), allowMissingColumns=True)

    def folders(self) -> list[str]:
        """The folders that hold what readers of the whole table see, below the table's own."""
        return [row["folder"] for row in self.places().where("folder is not null").select("folder").collect()]

    def last_batch(self, stream_id: str) -> int | None:
        """The highest batch id recorded for ``stream_id``."""
        last = self._last_batch(stream_id)
        return None if last < 0 else last

    def batches(self) -> DataFrame:
        """The recorded batches: one ledger row per (stream id, batch id)."""
        ledger = self._ledger()
        if ledger is None:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return ledger.groupBy("stream_id", "batch_id").agg(F.min("committed_at").alias("committed_at"))


class VersionedTable:
    """A table replaced as a whole, atomically: each write is a new version that
    becomes current only when its ledger row is recorded, so a failed write leaves the
    previous version current."""

    def __init__(self, spark: SparkSession, path: str, name: str = "versions"):
        self.table = LedgeredTable(spark, path)
        self.name = name

    def current_version(self) -> int | None:
        batches = self.table.batches().filter(F.col("stream_id") == self.name)
        top = batches.agg(F.max("batch_id").alias("v")).first()
        return None if top is None or top["v"] is None else int(top["v"])

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and make it current; returns its number."""
        current = self.current_version()
        version = 0 if current is None else current + 1
        self.table.write_batch(df, self.name, version)
        return version

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """The rows of the current version."""
        version = self.current_version()
        return self.table.read(schema=schema, stream_id=self.name, batch_id=-1 if version is None else version)
