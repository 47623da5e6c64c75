"""Writing small inputs as one Parquet file per micro-batch, in arrival order."""

import datetime as dt
import json
import os
import posixpath
import time

import pyarrow as pa
import pyarrow.parquet as pq

LINE_SCHEMA = pa.schema([("line_no", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())])
RECORD_SCHEMA = pa.schema([
    ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")),
    ("timestamp_type", pa.int32()), ("key", pa.binary()), ("value", pa.binary()),
])


def write_batches(folder: str, batches, schema, name: str = "batch") -> str:
    """Write each list of row dicts as its own file with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for i, rows in enumerate(batches):
        path = posixpath.join(folder, f"{name}-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (base + i * 10, base + i * 10))
    return folder


def at(hhmm: str) -> dt.datetime:
    h, m = map(int, hhmm.split(":"))
    return dt.datetime(2026, 3, 1, h, m, tzinfo=dt.timezone.utc)


# The lines and records below are made up for the tests.
def line(n: int, subreddit: str, score, hhmm: str) -> dict:
    return {"line_no": n, "received_at": at(hhmm), "value": json.dumps({"text": f"t{n}", "subreddit": subreddit, "score": score})}


def record(n: int, subreddit: str, score, hhmm: str) -> dict:
    payload = json.dumps({"text": f"t{n}", "subreddit": subreddit, "score": score, "num_comments": 0,
                          "created_utc": 1.0, "timestamp": "2026-03-01T00:00:00.000000"}).encode()
    return {"topic": "feed.posts.01", "partition": 0, "offset": n, "timestamp": at(hhmm), "timestamp_type": 0,
            "key": None, "value": payload}
