"""JSON message payloads: bytes to text, decoding, encoding and malformed-payload reasons.

Decoding keeps every record. A payload that is not a JSON object gives all fields null;
a field that is missing, null or of the wrong type is null while the other fields are
kept (Spark's PERMISSIVE ``from_json`` with partial results). Integer fields accept only
JSON integers that fit 32 bits: ``"7"``, ``1.5`` and ``3000000000`` become null. A JSON
number in a string field becomes its text as written; a boolean, object or array there is null.
Invalid UTF-8 bytes become U+FFFD before parsing. All of it runs as built-in Spark
expressions, with no Python code per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstats.schemas import POST6


def payload_text(value: Column | str) -> Column:
    """Message bytes (or text) as a string, invalid UTF-8 sequences replaced by U+FFFD."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


# Parser options: strict JSON text (no single-quoted strings, no NaN or Infinity).
DECODE_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# White space that may surround a payload.
BLANKS = " \t\n\r\f\v"

# What precedes a JSON number outside strings, from the end of the number before, and the
# number itself.
NUMBERS = r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# How the parser writes a number that it reads into a string field.
NUMBER_TEXT = r'^"?-?(Infinity|[0-9.]+(E-?[0-9]+)?)"?$'


def flatten(df: DataFrame, struct_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Promote a struct's fields to top-level columns, keeping ``keep`` columns first."""
    return df.select(*keep, f"{struct_col}.*")


def evaluate_once(df: DataFrame, columns: dict[str, Column], keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``columns`` (``keep`` columns first, all columns when None) so that each
    expression is evaluated once per row.

    The optimizer copies a projected expression into every filter placed on it, so a
    filter on a decoded field would parse the payload a second time. The columns are
    therefore produced by a one-element generator: filters on generator output stay
    above it, and the parse happens exactly once."""
    head = list(df.columns) if keep is None else list(keep)
    return df.select(*head, F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def _parse(text: Column, schema: T.StructType) -> Column:
    """``text`` parsed as the first of two array elements, of which the second is a mark.

    The parser stops at the end of the first value and ignores what follows, so a payload
    with more text after its object would pass. In the array that text displaces the mark or
    breaks the syntax. The mark is a hash of the text, so that no text can hold its own.
    ``corrupt`` is filled when some field can't be converted."""
    post = T.StructType([*schema.fields, T.StructField("_end", T.LongType())])
    whole = T.StructType([T.StructField("posts", T.ArrayType(post)), T.StructField("corrupt", T.StringType())])
    wrapped = F.concat(F.lit('{"posts":['), text, F.lit(","), _mark(text), F.lit("]}"))
    return F.from_json(wrapped, whole, {**DECODE_OPTIONS, "columnNameOfCorruptRecord": "corrupt"})


def _mark(text: Column) -> Column:
    return F.concat(F.lit('{"_end":'), F.xxhash64(text).cast("string"), F.lit("}"))


def _is_one_value(parsed: Column, text: Column) -> Column:
    """Whether the ``text`` given to ``_parse`` was a single object or null."""
    posts = parsed["posts"]
    return F.coalesce((F.size(posts) == 2) & (F.get(posts, F.lit(1))["_end"] == F.xxhash64(text)), F.lit(False))


def _string_fields(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def _any(conditions: Sequence[Column]) -> Column:
    """True when some condition is true; nulls count as false."""
    return F.coalesce(F.greatest(F.lit(False), *conditions), F.lit(False))


def _in_doubt(value: Column) -> Column:
    """A decoded string that may come from a JSON number, boolean, object or array."""
    return value.isin("true", "false") | value.startswith("{") | value.startswith("[") | value.rlike(NUMBER_TEXT)


def _typed_strings(text: Column, post: Column, schema: T.StructType) -> Column:
    """The string fields with their JSON types, numbers as strings that keep their digits.

    The parser turns any value into text, and writes 1.10 as 1.1. Only rows with a string in
    doubt are therefore parsed again, with every number in quotes; others get null."""
    names = _string_fields(schema)
    types = T.StructType([T.StructField(n, T.VariantType()) for n in names])
    quoted = F.regexp_replace(text, NUMBERS, '$1"$2"')
    return F.when(_any([_in_doubt(post[n]) for n in names]), F.from_json(quoted, types, DECODE_OPTIONS))


def _is_string(typed: Column, field: str) -> Column:
    return F.coalesce(F.schema_of_variant(typed[field]) == "STRING", F.lit(False))


def decode_columns(df: DataFrame, value_col: str = "value", schema: T.StructType = POST6, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns followed by the decoded payload's fields."""
    staged = evaluate_once(df, {"_text": payload_text(value_col)}, keep)
    text, parsed, post, typed = F.col("_text"), F.col("_parsed"), F.col("_post"), F.col("_typed")
    staged = evaluate_once(staged, {"_parsed": _parse(text, schema)}, [*keep, "_text"])
    staged = staged.select(*keep, "_text", F.when(_is_one_value(parsed, text), F.get(parsed["posts"], F.lit(0))).alias("_post"))
    staged = evaluate_once(staged, {"_typed": _typed_strings(text, post, schema)}, [*keep, "_post"])
    fields = {f.name: post[f.name] for f in schema.fields}
    for name in _string_fields(schema):
        exact = F.when(_is_string(typed, name), F.variant_get(typed[name], "$", "string"))
        fields[name] = F.when(_in_doubt(post[name]), exact).otherwise(post[name])
    return flatten(staged.select(*keep, F.struct(*[value.alias(name) for name, value in fields.items()]).alias("_post")), "_post", keep)


def encode(fields: Sequence[str]) -> Column:
    """UTF-8 JSON bytes of one object holding ``fields``; null fields are written as
    null, never left out, and every character is escaped so it survives decoding."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"}).cast("binary")


def encode_text(fields: Sequence[str]) -> Column:
    """Like ``encode`` but as a string, for text-line sinks."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


# Reasons a payload is set aside, in the order they are tested.
REASONS = ["null_value", "bad_utf8", "blank", "not_json", "not_object", "bad_field"]


def with_malformed_reason(df: DataFrame, value_col: str = "value", schema: T.StructType = POST6, binary: bool = True,
                          name: str = "reason") -> DataFrame:
    """Add ``name``: the first reason the payload is not a well-formed post, or null.

    The payload is parsed once, as for decoding. Only when that finds neither an object nor
    null is the text parsed again, as any JSON value, to tell ``not_json`` from
    ``not_object``. Repeated keys are no reason."""
    raw, text = F.col(value_col), F.col("_mr_text")
    valid = F.is_valid_utf8(raw.cast("string")) if binary else F.lit(True)
    staged = evaluate_once(df, {"_mr_valid_utf8": valid, "_mr_text": payload_text(value_col)})
    staged = evaluate_once(staged, {"_mr_parsed": _parse(text, schema)})
    parsed = F.col("_mr_parsed")
    post = F.get(parsed["posts"], F.lit(0))
    staged = evaluate_once(staged, {"_mr_typed": _typed_strings(text, post, schema)})
    mistyped = _any([_in_doubt(post[n]) & ~_is_string(F.col("_mr_typed"), n) for n in _string_fields(schema)])
    values = F.from_json(F.concat(F.lit("["), text, F.lit(","), _mark(text), F.lit("]")), "array<string>", DECODE_OPTIONS)
    is_json = F.slice(values, 2, 2) == F.array(_mark(text))
    reason = (
        F.when(raw.isNull(), F.lit("null_value"))
        .when(~F.col("_mr_valid_utf8"), F.lit("bad_utf8"))
        .when(F.btrim(text, F.lit(BLANKS)) == "", F.lit("blank"))
        .when(_is_one_value(parsed, text) & post.isNull(), F.lit("not_object"))
        .when(_is_one_value(parsed, text) & (parsed["corrupt"].isNotNull() | mistyped), F.lit("bad_field"))
        .when(_is_one_value(parsed, text), F.lit(None).cast("string"))
        .when(is_json, F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )
    return evaluate_once(staged, {name: reason}, [c for c in df.columns if c != name])
