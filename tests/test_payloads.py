"""Payload codec: decoding rules, malformed reasons and the encode/decode round trip."""

import json

import pytest

from feedstats.functions.payloads import decode_columns, encode, with_malformed_reason
from feedstats.plans import archives, bus, lines
from feedstats.schemas import POST4, POST6, POST6_FIELDS
from feedstats.tables import read_table
import pyarrow.parquet as pq

INT_RANGE = (-(2**31), 2**31 - 1)
STRING_FIELDS = {"text", "subreddit", "timestamp"}
INT_FIELDS = {"score", "num_comments"}


class Whole(int):
    """A JSON integer that keeps its text."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


class Decimal(float):
    """Any other JSON number, with its text."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def no_constant(name):
    raise ValueError(f"{name} is not JSON")


def strict_decode(text, fields):
    """The decoding rules read strictly with Python's json module."""
    out = {f: None for f in fields}
    if text is None:
        return out, "null_value"
    if text.strip(" \t\r\n") == "":
        return out, "blank"
    try:
        obj = json.loads(text, parse_int=Whole, parse_float=Decimal, parse_constant=no_constant)
    except ValueError:
        return out, "not_json"
    if not isinstance(obj, dict):
        return out, "not_object"
    bad = False
    for f in fields:
        v = obj.get(f)
        if v is None:
            continue
        if f in STRING_FIELDS:
            if isinstance(v, str):
                out[f] = v
            elif isinstance(v, (Whole, Decimal)):
                out[f] = v.text
            else:
                bad = True
        elif f in INT_FIELDS:
            if isinstance(v, int) and not isinstance(v, bool) and INT_RANGE[0] <= v <= INT_RANGE[1]:
                out[f] = v
            else:
                bad = True
        else:
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                out[f] = float(v)
            else:
                bad = True
    return out, ("bad_field" if bad else None)


# Made-up payloads for the test, one per rule, including broken ones on purpose.
ODD_PAYLOADS = [
    None,
    b"",
    b"   \t",
    b"not json at all",
    b"null",
    b'[{"text": "a", "subreddit": "b"}]',
    b'{"text": 12345, "subreddit": "x", "score": 4}',
    b'{"text": "a", "score": "7", "num_comments": 1}',
    b'{"text": "a", "score": 1.5, "num_comments": 1}',
    b'{"text": "a", "score": 3000000000, "num_comments": 1}',
    b'{"text": "\xff\xfe broken", "subreddit": "C", "score": 3}',
    b'{"text": "abc", "subreddit": "x", "score": 12, "num',
    b'\t{"text": "a\\u00e9\\ud83d\\ude00", "score": 2}  \r',
    b'{"created_utc": 1774845586, "score": -5, "flair": "extra"}',
    b"{}",
    b'{"text": null, "subreddit": "s", "score": null}',
    b"123",
    b'{"text": "a", "score": 1} trailing text',
    b'{"text": "a"}\t \r\n',
    b'{"text": true, "subreddit": {"a": 1}, "timestamp": [1], "score": 2}',
    b'{"text": "true", "subreddit": "{not an object", "timestamp": "[x]", "score": 3}',
    b'{"text": "a"}}',
    b'{"text": "a"} {"text": "b"}',
    b'{"text": "a"},{"text": "b"}',
    b'{"text": "a"}], "more": [{"text": "b"}',
    b'{"text": "a"} junk }',
    b"123 abc",
    b"[1] x",
    b'"only a string"',
    b'{"text": NaN}',
    b'{"text": 1.10, "subreddit": 1e3, "timestamp": -0, "score": 1}',
    b'{"text": 12345678901234567890.1230, "subreddit": "\\": 1.50", "timestamp": "1.50", "score": "7"}',
    b'{"text": "first", "text": 2.50, "score": 1, "score": 2}',
    b'{"text": 1e999, "extra": {"a": 1, "a": 2}}',
]


def test_decode_follows_rules_on_odd_payloads(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ODD_PAYLOADS)], "i int, value binary")
    got = {r.i: r for r in decode_columns(df, "value", POST6, keep=["i"]).collect()}
    reasons = {r.i: r.reason for r in with_malformed_reason(df, "value").collect()}
    for i, raw in enumerate(ODD_PAYLOADS):
        text = None if raw is None else raw.decode("utf-8", "replace")
        expected, why = strict_decode(text, POST6_FIELDS)
        if raw is not None and text.encode("utf-8") != raw:
            why = "bad_utf8"
        assert tuple(got[i][f] for f in POST6_FIELDS) == tuple(expected[f] for f in POST6_FIELDS), raw
        assert reasons[i] == why, raw


def test_invalid_utf8_becomes_replacement_characters(spark):
    df = spark.createDataFrame([(b'{"text": "\xff\xfe broken"}',)], "value binary")
    assert decode_columns(df, "value", POST6).first().text == "�� broken"


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_bus_decoding_and_quarantine_match_strict_reading(spark, sf001, odd_dir, table):
    base = sf001 if table == "sf0.01" else odd_dir
    expected, reasons = {}, {}
    for r in pq.read_table(f"{base}/topic_records.parquet").to_pylist():
        key = (r["topic"], r["partition"], r["offset"])
        raw = r["value"]
        text = None if raw is None else raw.decode("utf-8", "replace")
        fields, why = strict_decode(text, POST6_FIELDS)
        if raw is not None and text.encode("utf-8") != raw:
            why = "bad_utf8"
        expected[key] = tuple(fields[f] for f in POST6_FIELDS)
        if why:
            reasons[key] = why
    got = {(r.topic, r.partition, r.offset): tuple(r[f] for f in POST6_FIELDS) for r in bus.decode_topic_messages(spark, base).collect()}
    assert got == expected
    quarantined = {(r.topic, r.partition, r.offset): r.reason for r in bus.malformed_message_quarantine_rows(spark, base).collect()}
    assert quarantined == reasons


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_line_quarantine_matches_strict_reading(spark, sf001, odd_dir, table):
    base = sf001 if table == "sf0.01" else odd_dir
    reasons = {}
    for r in pq.read_table(f"{base}/feed_lines.parquet").to_pylist():
        _, why = strict_decode(r["value"], [f.name for f in POST4.fields])
        if why:
            reasons[r["line_no"]] = why
    got = {r.line_no: r.reason for r in lines.malformed_line_quarantine_rows(spark, base).collect()}
    assert got == reasons


def test_encoded_payloads_keep_every_key_and_decode_back(spark, sf001):
    encoded = archives.encode_posts_json(spark, sf001).collect()
    originals = read_table(spark, sf001, "archived_posts").collect()
    assert len(encoded) == len(originals)
    for row in encoded:
        obj = json.loads(bytes(row.value).decode("utf-8"))
        assert set(obj) == set(POST6_FIELDS)
    decoded = sorted(map(repr, archives.json_roundtrip(spark, sf001).collect()))
    assert decoded == sorted(map(repr, originals))


def test_round_trip_of_awkward_strings(spark):
    # Made-up rows with control characters, quotes, emoji and surrounding spaces.
    rows = [("a", " \t lead\"quote\\ \u0001\u001f 😀 é ", "s p", None, 0, 1.7e9 + 0.123456, None),
            ("a", None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "archive string, text string, subreddit string, score int, num_comments int, created_utc double, timestamp string")
    back = decode_columns(df.select("archive", encode(POST6_FIELDS).alias("value")), "value", POST6, keep=["archive"])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
