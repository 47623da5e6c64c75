"""Spelling variants: words of a corpus that differ by one letter from a much more frequent one.

One edit changes at most one half of a word. So one word of each pair contributes its two halves
as chunks, and the other those of its grams that can equal them: grams as long as such a chunk
and within one place of it. Words that share one are compared."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstats.operators.sizing import sized_broadcast
from feedstats.session import staged

# Latin-1 letters stay, A-Z in lower case, and everything else is a space.
LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))
# Different words that a task counts before it passes the counts on.
COUNTED_WORDS = 1_000_000
# Words that share a chunk and are simply compared. Where there are more, they also have to
# agree on the rest of the word but for one letter.
GROUP_WORDS = 50


def count_words(docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """Each ``word`` of at least ``shortest`` letters that occurs ``least`` times or more in all
    whole texts, with that number ``n``. Words are runs of the letters A-Z, a-z and U+00C0 to
    U+00FF; A-Z count as lower case. Null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()

        def counted() -> pa.RecordBatch:
            words = [word for word in seen if len(word) >= shortest]
            out = {"word": pa.array([word.decode("latin-1") for word in words], pa.string()), "n": pa.array([seen[word] for word in words], pa.int64())}
            seen.clear()
            return pa.RecordBatch.from_pydict(out)

        for batch in batches:
            for row in batch.column(0):
                seen.update((row.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split())
                if len(seen) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    counts = docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least)


def _halves(length: Column) -> Column:
    """For words of ``length`` or one letter shorter: each half of such a length, as key of a
    shared chunk, with the rest of the word."""
    first = F.floor(length / 2).cast("int")
    start, end = F.col("word").substr(F.lit(1), first), F.expr("char_length(word)") - (length - first)
    return F.array(
        F.struct(length.alias("length"), F.lit(0).alias("half"), start.alias("chunk"), F.col("word").substr(first + 1, length).alias("rest")),
        F.struct(length.alias("length"), F.lit(1).alias("half"), F.col("word").substr(end + 1, length).alias("chunk"),
                 F.col("word").substr(F.lit(1), end).alias("rest")))


def _without_a_letter(rest: Column) -> Column:
    """``rest`` with each letter replaced by a gap."""
    places = F.sequence(F.lit(1), F.length(rest))
    return F.transform(places, lambda k: F.concat(rest.substr(F.lit(1), k - 1), F.lit("_"), rest.substr(k + 1, F.length(rest))))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct values of ``word`` that differ by one inserted, deleted or
    replaced letter, once each. ``words`` is read several times."""
    length = F.length("word")
    key = ["length", "half", "chunk"]
    chunks = words.select("word", F.inline(_halves(length)))
    # Grams for words as long, and for those one letter longer.
    grams = words.select("word", F.inline(F.concat(_halves(length), _halves(length + 1))))
    large = grams.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > GROUP_WORDS)
    large = sized_broadcast(staged(large, "spelling-large-groups"))

    # In large groups, words as long also share a rest with a gap for the letter that differs. Where
    # the first has a letter more, its rest without one letter is the other's.
    gaps = _without_a_letter(F.col("rest"))
    shorter = F.array_distinct(F.transform(gaps, lambda gap: F.replace(gap, F.lit("_"), F.lit(""))))
    as_long = F.col("length") == F.length("word")

    def refined(side: DataFrame, name: str, rests: Column) -> DataFrame:
        rests = F.when(F.col("size").isNull(), F.array(F.lit(""))).otherwise(rests)
        return side.join(large, key, "left").select(*key, F.col("word").alias(name), F.explode(rests).alias("rest"))

    chunks = refined(chunks, "a", F.concat(gaps, shorter))
    grams = refined(grams, "b", F.when(as_long, gaps).otherwise(F.array("rest")))
    found = chunks.join(grams, [*key, "rest"])
    # Of two words as long, either could contribute the chunks.
    once = (F.length("a") > F.length("b")) | (F.col("a") < F.col("b"))
    return found.where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct()


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """For each ``word`` with its number ``n``: how many words are near it (``n_near``), and the most
    frequent of these as its ``form`` if that one is at least ``ratio`` times as frequent (``form_n``).
    Of equally frequent ones the first in code-point order counts. ``root`` is where the forms
    of forms end, the word itself if it has none. Words must be distinct and not null."""
    words = staged(words.select("word", "n"), "spelling-words")
    pairs = near_words(words)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(words.withColumnsRenamed({"word": "b", "n": "b_n"}), "b").groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("b_n"), "b")).alias("best"))
    chosen = -F.col("best.col1") >= F.col("n") * ratio
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, F.col("best.b")).alias("form"),
        F.when(chosen, -F.col("best.col1")).alias("form_n"))
    found = staged(found, "spelling-forms")
    roots = _last_forms(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(roots: DataFrame) -> DataFrame:
    """Follow the forms of forms, twice as far in each round. Counts rise along the way, so it
    ends, after a number of steps that grows with the logarithm of the highest count."""
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        moved = staged(moved, "spelling-roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots
