"""Secret scanning: an inverted index of trigrams says which documents a rule can match.

From each rule's regular expression follows a Boolean query over trigrams: a match contains
all trigrams of at least one set. Postings say which documents hold which trigram. Only
documents that satisfy a rule's query are searched with its expression; a rule without a
mandatory trigram is searched in all of them."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstats.operators.sizing import sized_broadcast
from feedstats.session import staged


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` (leftmost, not overlapping) whose ``group`` has at least
    ``least`` characters are secrets of this ``kind``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

# Literal strings followed at once; a part of an expression with more ends the literal.
MOST_LITERALS = 64

Query = list[frozenset[str]]


def trigram_query(pattern: str) -> Query:
    """Sets of lower-case trigrams, of which every match holds at least one whole set. An
    empty list means that nothing is mandatory."""
    return min(_clauses(re._parser.parse(pattern)), key=len, default=[])


def _clauses(parsed) -> list[Query]:
    """Queries that all hold for a match of the parsed expression, one for each stretch of
    it that stands for few literal strings."""
    clauses, literals = [], [""]

    def flush() -> None:
        sets = {frozenset(s[k:k + 3] for k in range(len(s) - 2)) for s in literals}
        if frozenset() not in sets:
            clauses.append([s for s in sets if not any(other < s for other in sets)])
        literals[:] = [""]

    for part in parsed:
        strings = _strings([part])
        if strings is not None and len(strings) * len(literals) <= MOST_LITERALS:
            literals[:] = [a + b for a, b in product(literals, strings)]
            continue
        flush()
        if strings is not None:
            literals[:] = strings
        elif str(part[0]) == "SUBPATTERN":
            clauses.extend(_clauses(part[1][-1]))
        elif str(part[0]) in ("MAX_REPEAT", "MIN_REPEAT") and part[1][0] > 0:
            clauses.extend(_clauses(part[1][2]))
    flush()
    return clauses


def _strings(parsed) -> list[str] | None:
    """All strings that a parsed expression matches, in lower case; None if they are many."""
    out = {""}
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            found = {chr(value).lower()}
        elif name == "SUBPATTERN":
            found = _strings(value[-1])
        elif name == "BRANCH":
            branches = [_strings(branch) for branch in value[1]]
            found = None if None in branches else {s for branch in branches for s in branch}
        elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
            found = {chr(code).lower() for _, code in value}
        elif name == "MAX_REPEAT" and value[1] == 1:
            found = _strings(value[2])
            found = found if found is None or value[0] else {"", *found}
        else:
            found = None
        if found is None or len(found) * len(out) > MOST_LITERALS:
            return None
        out = {a + b for a in out for b in found}
    return sorted(out)


def trigram_postings(docs: DataFrame, trigrams: Sequence[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The inverted index for ``trigrams``: a row (``trigram``, ``key``) for each of them
    that the lower-case text of a document holds."""
    lower = F.lower(text)
    held = F.array_compact(F.array(*[F.when(F.contains(lower, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select(F.explode(held).alias("trigram"), F.col(key))


def candidates(postings: DataFrame, queries: dict[str, Query], key: str = "doc_id") -> DataFrame:
    """Documents whose postings satisfy a query, with the names of these queries. Postings
    are intersected by counting, for each set, the trigrams that a document holds."""
    wanted = {}
    for name, query in queries.items():
        for k, grams in enumerate(query):
            wanted[name, k] = F.count_if(F.col("trigram").isin(*sorted(grams))) == len(grams)
    met = {name: [test for (owner, _), test in wanted.items() if owner == name] for name in queries}
    names = F.array_compact(F.array(*[F.when(_any(tests), F.lit(name)) for name, tests in met.items()]))
    return postings.distinct().groupBy(key).agg(names.alias("rules")).where(F.size("rules") > 0)


def _any(tests: Sequence[Column]) -> Column:
    out = tests[0]
    for test in tests[1:]:
        out = out | test
    return out


def running_totals(numbers: Column, block: int = 256) -> Column:
    """Running totals of an array. Appending one by one copies all earlier totals, so this
    happens within blocks only."""
    add = lambda done, n: F.concat(done, F.array(F.coalesce(F.element_at(done, -1), F.lit(0)) + n))
    totals = lambda values: F.slice(F.aggregate(values, F.array(F.lit(0)), add), 2, F.size(values))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / block).cast("int")),
                         lambda b: totals(F.slice(numbers, b * block + 1, block)))
    ends = F.aggregate(blocks, F.array(F.lit(0)), lambda done, b: F.concat(done, F.array(F.element_at(done, -1) + F.element_at(b, -1))))
    shifted = F.transform(F.arrays_zip(blocks.alias("block"), ends.alias("shift")),
                          lambda b: F.transform(b["block"], lambda n: n + b["shift"]))
    return F.when(F.size(numbers) > 0, F.flatten(F.slice(shifted, 1, F.size(blocks)))).otherwise(F.array().cast("array<int>"))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key`` and ``secrets``, an array of (start, kind, end)
    in code points, end exclusive, ordered by start and then by the order of ``rules``.

    Whole texts are searched; null and empty ones have no secrets. Rows with a null key are
    in no posting and are searched with every rule. Repeated keys share their candidates,
    which only adds texts to search."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    queries = {kind: query for kind, query in queries.items() if query}
    source = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    if queries:
        trigrams = sorted({t for query in queries.values() for grams in query for t in grams})
        found = candidates(trigram_postings(source, trigrams, "id"), queries, "id").where("id is not null")
        found = sized_broadcast(staged(found, "secret-candidates"))
        source = source.join(found, "id", "left")
    else:
        source = source.withColumn("rules", F.array().cast("array<string>"))

    def searched(rule: Rule) -> Column:
        return F.lit(True) if rule.kind not in queries else F.col("id").isNull() | F.array_contains("rules", rule.kind)

    for rule in rules:
        matches = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
        source = source.withColumn(f"m_{rule.kind}", F.when(searched(rule), matches))
    spans = [F.when(F.size(f"m_{rule.kind}") > 0, _spans(rule, place)) for place, rule in enumerate(rules)]
    every = F.array_sort(F.flatten(F.array_compact(F.array(*spans))))
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    shown = F.transform(every, lambda s: F.struct(s["start"].alias("start"), kinds[s["place"]].alias("kind"), s["end"].alias("end")))
    return source.select(F.col("id").alias(key), shown.alias("secrets"))


def _spans(rule: Rule, place: int) -> Column:
    """Spans (start, place of the rule, end) of a rule's matches. The text between matches
    comes from splitting at them, so the lengths add up to the positions."""
    matches = F.col(f"m_{rule.kind}")
    between = F.split("text", rule.pattern)
    gaps = F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda gap, match: F.length(gap) + F.length(match))
    values = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches
    joined = F.arrays_zip(running_totals(gaps).alias("end"), matches.alias("match"), values.alias("value"))
    kept = F.filter(joined, lambda m: F.length(m["value"]) >= rule.least)
    return F.transform(kept, lambda m: F.struct(
        (m["end"] - F.length(m["match"])).alias("start"), F.lit(place).alias("place"), m["end"].alias("end")))
