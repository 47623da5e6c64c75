"""Property test: decoding and malformed reasons agree with a strict reading of the rules
on random payloads (made up by Hypothesis), decoded in one Spark job per batch."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedstats.functions.payloads import decode_columns, with_malformed_reason
from feedstats.schemas import POST6, POST6_FIELDS
from tests.test_payloads import strict_decode

# Values a field may hold: strings (with escapes and non-ASCII), integers in and out of
# 32-bit range, floats and null; string fields also get booleans, arrays, objects and
# strings that look like them.
text_values = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
number_values = st.one_of(
    st.integers(min_value=-(2**31), max_value=2**31 - 1),
    st.integers(min_value=2**31, max_value=2**40),
    st.integers(min_value=-(2**40), max_value=-(2**31) - 1),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
)
field_values = st.one_of(st.none(), text_values, number_values)
odd_values = st.one_of(st.booleans(), st.lists(st.integers(), max_size=2), st.dictionaries(st.sampled_from("ab"), st.integers(), max_size=2),
                       st.sampled_from(["true", "false", "{x", "[1]"]))


@st.composite
def payloads(draw):
    obj = {}
    for name in POST6_FIELDS:
        if draw(st.booleans()):
            value = draw(field_values)
            if name in ("text", "subreddit", "timestamp") and draw(st.integers(0, 4)) == 0:
                value = draw(odd_values)
            obj[name] = value
    if draw(st.booleans()):
        obj["extra"] = draw(field_values)
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    shape = draw(st.sampled_from(["object", "object", "object", "padded", "truncated", "array", "blank", "scalar", "trailing"]))
    if shape == "padded":
        text = "\t " + text + " \r"
    elif shape == "truncated":
        text = text[: draw(st.integers(min_value=1, max_value=max(1, len(text) - 1)))]
    elif shape == "array":
        text = "[" + text + "]"
    elif shape == "blank":
        text = draw(st.sampled_from(["", " ", "\t", " \r\n"]))
    elif shape == "trailing":
        text = text + draw(st.sampled_from([" x", "1", ",", " ]", "null", "}", " {}", ',{"text": "b"}', " x }"]))
    elif shape == "scalar":
        text = draw(st.sampled_from(["null", "123", '"x"', "true"]))
    return text


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payloads(), min_size=40, max_size=40))
def test_random_payloads_follow_the_rules(spark, batch):
    df = spark.createDataFrame([(i, t.encode("utf-8")) for i, t in enumerate(batch)], "i int, value binary")
    decoded = {r.i: tuple(r[f] for f in POST6_FIELDS) for r in decode_columns(df, "value", POST6, keep=["i"]).collect()}
    reasons = {r.i: r.reason for r in with_malformed_reason(df, "value").collect()}
    for i, text in enumerate(batch):
        fields, why = strict_decode(text, POST6_FIELDS)
        expected = tuple(fields[f] for f in POST6_FIELDS)
        if why is None or why == "bad_field":
            for f, got in zip(POST6_FIELDS, decoded[i]):
                want = fields[f]
                if isinstance(want, float) and got is not None:
                    assert abs(got - want) <= 1e-9 * max(1.0, abs(want)), (text, f)
                else:
                    assert got == want, (text, f, got, want)
        else:
            assert decoded[i] == expected, text
        assert reasons[i] == why, (text, reasons[i], why)
