"""Comparison helpers: results as sorted multisets of plain Python values."""

import datetime as dt
import math

import duckdb

TABLES = ["listings", "topic_records", "feed_lines", "archived_posts", "score_history", "routes", "seen_ids", "events",
          "archive_log", "batch_offsets"]


def plain(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, plain(v)) for k, v in value.items()))
    return value


def rows_of(rows):
    return sorted((tuple(plain(v) for v in r) for r in rows), key=repr)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def spark_rows(df):
    return rows_of(df.collect())


def first_difference(got, expected):
    exp = set(expected)
    have = set(got)
    return [r for r in got if r not in exp][:3], [r for r in expected if r not in have][:3]
