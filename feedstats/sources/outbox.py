"""Publishing to topics so that no failure loses a message.

A bus can't take part in the commit of a table. Messages are therefore recorded in an outbox
first and then sent. What was not recorded as sent is sent again after a failure, which may
repeat messages; their key tells that they are the same."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstats.sources.ledgered import LedgeredTable
from feedstats.sources.transports import TopicSink, publish


class Outbox(LedgeredTable):
    """A ledgered table of messages (``topic``, ``value`` and more) that also go to ``sink``. Jobs
    that publish to a ledgered table take one in its place.

    ``key`` names the column whose text becomes the message key. A batch counts as committed
    once its messages are sent."""

    def __init__(self, spark: SparkSession, path: str, sink: TopicSink, key: str | None = "id", schema: T.StructType | None = None,
                 send: Callable[[DataFrame, TopicSink], None] = publish):
        super().__init__(spark, path, schema)
        self.sink, self.key, self.send = sink, key, send
        self.sent = LedgeredTable(spark, posixpath.join(path, "sent"), T.StructType([T.StructField("messages", T.LongType())]))

    def committed(self, stream_id: str, batch_id: int) -> bool:
        return super().committed(stream_id, batch_id) and self.sent.committed(stream_id, batch_id)

    def write_batch(self, df: DataFrame, stream_id: str, batch_id: int, after_write: Callable[[str, int], None] | None = None,
                    partition_by: list[str] | None = None) -> bool:
        """Record the messages of a batch, then send them. A batch recorded earlier is sent as it was
        recorded, whatever ``df`` now holds. Returns whether it was recorded now."""
        self.declare(df.schema)
        wrote = not super().committed(stream_id, batch_id) and super().write_batch(df, stream_id, batch_id, after_write, partition_by)
        self._deliver(stream_id, batch_id)
        return wrote

    def deliver(self) -> int:
        """Send every batch that was recorded but not sent, oldest first; returns how many there were.
        Few batches can wait, as each is sent before the next one is recorded."""
        waiting = self.batches().join(self.sent.batches(), ["stream_id", "batch_id"], "left_anti").orderBy("committed_at").collect()
        for batch in waiting:
            self._deliver(batch["stream_id"], batch["batch_id"])
        return len(waiting)

    def _deliver(self, stream_id: str, batch_id: int) -> None:
        if self.sent.committed(stream_id, batch_id):
            return
        messages = self.read(stream_id=stream_id, batch_id=batch_id)
        if self.key is not None:
            messages = messages.withColumn("key", F.col(self.key).cast("string").cast("binary"))
        self.send(messages, self.sink)
        self.sent.write_batch(messages.agg(F.count(F.lit(1)).alias("messages")), stream_id, batch_id)
