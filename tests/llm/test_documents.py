"""Sharding, deduplication, decontamination and secrets on small made-up documents, against
plain Python versions. The rows include nulls, repeats, ties, long texts and odd columns."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from feedstats.llm import components, decontaminate, exact_dedup, secrets, sharding, simhash, substrings

SCHEMA = "doc_id long, text string, hash string, shard string, found string"


def docs_of(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA)


def invented(seed, n=60, words=40):
    """Made-up documents that share passages, with odd ones among them."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(12)] + ["É", "naïve", "A", "a"]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randint(14, 30))) for _ in range(4)]
    rows = []
    for doc in range(n):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, words)))]
        if rng.random() < 0.5:
            parts.insert(rng.randint(0, 1), rng.choice(passages))
        rows.append((doc * 7 - 20, "\n".join(parts)))
    odd = [(None, passages[0]), (None, None), (1000, None), (1001, ""), (1002, " \t "), (3, rows[0][1]), (3, rows[0][1]), (3, passages[1])]
    return [*rows, *odd, (2000, " ".join([passages[2]] * 300))]


# Sharding


def test_shards_change_only_into_the_new_one(spark):
    keys = spark.range(20_000).select(F.col("id").alias("doc_id"))
    for shards in (1, 2, 16, 200):
        placed = sharding.assign_shards(keys, shards).toPandas()
        assert placed["shard"].between(0, shards - 1).all()
        moved = placed[placed["shard"] != placed["grown_shard"]]
        assert (moved["grown_shard"] == shards).all()
        assert abs(len(moved) / len(placed) - 1 / (shards + 1)) < 0.02
        again = keys.select(sharding.jump_shard(F.col("doc_id"), shards + 1).alias("s")).toPandas()["s"]
        assert sorted(again) == sorted(placed["grown_shard"])
    sizes = sharding.assign_shards(keys, 16).groupBy("shard").count().toPandas()["count"]
    assert sizes.min() > 1050 and sizes.max() < 1450


def test_slots_have_no_gaps(spark):
    rows = [(k % 50 if k % 3 else 7, str(k)) for k in range(900)] + [(None, None)] * 20
    placed = sharding.number_slots(sharding.assign_shards(docs_of(spark, rows).repartition(6), 4))
    assert placed.columns == ["doc_id", "text", "hash", "shard", "found", "grown_shard", "slot"]
    seen = placed.toPandas()
    assert len(seen) == len(rows)
    for _, shard in seen.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
        assert shard.sort_values("slot")["doc_id"].dropna().is_monotonic_increasing
    with pytest.raises(ValueError):
        sharding.jump_shard(F.col("doc_id"), 0)


def test_numbering_leaves_other_columns_alone(spark):
    rows = [(k, f"r{k}", f"s{k}", f"t{k}") for k in range(50)]
    placed = sharding.number_slots(sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, _row string, _range string, _shift string"), 3))
    assert sorted((r.doc_id, r._row, r._range, r._shift) for r in placed.collect()) == rows


# Exact deduplication


@pytest.mark.parametrize("keep", ["min", "max"])
@pytest.mark.parametrize("digest", [exact_dedup.hash128, lambda text: F.substring(F.md5(text), 1, 1)])
def test_exact_copies(spark, keep, digest):
    """The second digest makes most groups hold different texts."""
    rows = invented(1) + [(5000, "Same"), (5001, "sAME"), (5002, "same"), (5003, "É"), (5004, "é"), (5004, "é")]
    got = exact_dedup.exact_copies(docs_of(spark, rows), keep=keep, digest=digest).collect()
    groups = {}
    for key, text in rows:
        normal = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        groups.setdefault(normal, []).append(key)
    best = min if keep == "min" else max
    want = []
    for keys in groups.values():
        chosen = best((k for k in keys if k is not None), default=None)
        kept = keys.index(chosen)
        want += [(k, chosen, len(keys), n == kept) for n, k in enumerate(keys)]
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.keep_id, r.group_size, r.kept)) for r in got)
    left = exact_dedup.drop_exact_copies(docs_of(spark, rows), keep=keep)
    assert left.count() == len(groups) and left.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")


# SimHash


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    """Fingerprints near one another by construction, in groups larger than one comparison."""
    monkeypatch.setattr(simhash, "GROUP_ROWS", 16)
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(500)}
    prints = [p - (1 << 64) if p >> 63 else p for p in prints | {0, 7, (1 << 64) - 1}]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    found = {r.node: r.root for r in components.components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == smallest_reachable(
        prints, [(a, b) for a in prints for b in prints if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3])


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    while True:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
        if not changed:
            return root


def test_components_of_long_paths_and_stars(spark):
    rng = random.Random(2)
    names = rng.sample(range(10_000), 400)
    links = [(names[k], names[k + 1]) for k in range(150)] + [(names[200], names[k]) for k in range(201, 390)] + [(5, 5)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest_reachable({x for link in links[:-1] for x in link}, links[:-1])
    assert found == want


def test_near_duplicate_documents(spark):
    rows = invented(3) + [(9000, None), (9001, "one"), (9002, "ONE"), (9003, "two words")]
    found = simhash.near_duplicates(docs_of(spark, rows)).collect()
    assert len(found) == len(rows)
    names = {}
    for key, text in rows:
        names.setdefault(simhash.fingerprint(text, 3), []).append(key)
    links = [(a, b) for a in names for b in names if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    root = smallest_reachable(names, links)
    least = {}
    for value, keys in names.items():
        least.setdefault(root[value], []).extend(k for k in keys if k is not None)
    assert all(r.component_id == min(least[root[r.fingerprint]], default=None) for r in found)
    assert simhash.fingerprint(" \n", 3) == simhash.fingerprint(None, 3) == 0
    left = simhash.drop_near_duplicates(docs_of(spark, rows)).where("doc_id is not null")
    assert {r.doc_id for r in left.collect()} == {r.component_id for r in found} - {None}


# Decontamination


def brute_phrases(rows, items, window):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    cut = lambda text: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    phrases = {}
    for item, text in items:
        words = cut(text)
        for k in range(max(len(words) - window, 0) + 1 if words else 0):
            phrases.setdefault(tuple(words[k:k + window]), set()).add(item)
    for key, text in rows:
        words, hit, found = cut(text), set(), set()
        for k in range(len(words)):
            for length in {len(p) for p in phrases}:
                if tuple(words[k:k + length]) in phrases and k + length <= len(words):
                    hit.update(range(k, k + length))
                    found |= phrases[tuple(words[k:k + length])]
        yield key, len(words), len(hit), sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("shard", [1 << 20, 64])
def test_benchmark_phrases(spark, monkeypatch, shard):
    """Also with shards so small that documents are cut."""
    monkeypatch.setattr(decontaminate, "MAX_WORDS", shard)
    rows = invented(5, words=20)
    items = [(1, rows[3][1]), (2, "W1, w2"), (2, rows[9][1]), (None, rows[11][1]), (3, None), (4, "..."), (5, "not there at all")]
    phrases = decontaminate.Phrases(items, 10)
    got = decontaminate.search([text for _, text in rows], phrases, 10)
    want = list(brute_phrases(rows, items, 10))
    assert [(n, sum(b - a for a, b in spans), sorted(found)) for n, spans, found in got] == [w[1:] for w in want]


def test_phrases_are_removed_in_several_passes(spark, monkeypatch):
    rows = [(1, "Keep this. the quick brown fox jumps! And this."), (2, None), (3, "The QUICK brown fox jumps"), (4, "")]
    items = spark.createDataFrame([(7, "the quick brown fox jumps"), (8, "and"), (9, None)], "item_id long, text string")
    for chars in (10_000_000, 9):
        monkeypatch.setattr(decontaminate, "PASS_CHARS", chars)
        left = {r.doc_id: (r.text, r.found["items"]) for r in decontaminate.find_phrases(docs_of(spark, rows), items, 5, remove=True).collect()}
        assert left == {1: ("Keep this.  this.", ["7", "8"]), 2: (None, []), 3: ("", ["7"]), 4: ("", [])}
    assert decontaminate.find_phrases(docs_of(spark, rows), items.limit(0)).where("size(found.spans) > 0").count() == 0


# Substring deduplication


@pytest.mark.parametrize(("common", "size"), [(10_000, 64_000_000), (2, 0)])
def test_repeated_passages(spark, monkeypatch, common, size):
    """Also with anchors that count as common from three documents on, and without a broadcast."""
    monkeypatch.setattr(substrings, "COMMON_ANCHOR", common)
    monkeypatch.setattr(substrings, "BROADCAST_BYTES", size)
    rows = invented(6) + [(8000, "a  b"), (8001, " ".join("abcdefghijklm")), (8002, "x " + " ".join("abcdefghijklm"))]
    got = sorted((str(r.doc_id), r.text, r.n_words, r.n_removed) for r in substrings.remove_repeats(docs_of(spark, rows)).collect())
    first = {}
    for key, text in rows:
        words = (text or "").split()
        for k in range(len(words) - 12):
            if key is not None:
                first[tuple(words[k:k + 13])] = min(key, first.get(tuple(words[k:k + 13]), key))
    want = []
    for key, text in rows:
        words, gone = (text or "").split(), set()
        for k in range(len(words) - 12):
            if key is not None and first[tuple(words[k:k + 13])] < key:
                gone.update(range(k, k + 13))
        want.append((str(key), " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    assert got == sorted(want)


# Secrets


def test_secrets_with_positions(spark):
    """All credentials here are made up for the test."""
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
    rows = invented(7) + [
        (1, "é😀 PassWord: 'abcdefghijklmnop' x"), (None, "token=0123456789abcdef0123"), (2, "password=token: abcdefghijklmnopq"),
        (3, "AKIA" + "Z" * 14 + " AKIA" + "Z" * 13 + " AKIAAKIA" + "1" * 12), (4, 'api_key = "deadbeefdeadbeef0", ' * 700), (5, "secret==" + "k" * 12),
        (6, "passwords: abcdefghijklmnop"), (7, "ghp_" + "a1" * 18), (8, "-----BEGIN RSA PRIVATE KEY-----"),
    ]
    want = []
    for key, text in rows:
        text = text or ""
        spans = [(m.start(), "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), "github", m.end()) for m in re.finditer("ghp_[A-Za-z0-9]{36,}", text)]
        spans += [(m.start(), "private_key", m.end()) for m in re.finditer("-----BEGIN RSA PRIVATE KEY-----", text)]
        want.append((str(key), sorted(spans, key=lambda s: (s[0], [r.kind for r in secrets.RULES].index(s[1])))))
    got = [(str(r.doc_id), [tuple(s) for s in r.secrets]) for r in secrets.find_secrets(docs_of(spark, rows)).collect()]
    assert sorted(got) == sorted(want)


def test_trigram_queries():
    assert secrets.trigram_query("[0-9a-f]{16,}") == []
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [frozenset({"aki", "kia"})]
    assert set(secrets.trigram_query("x*(abc|bcde)+y?")) == {frozenset({"abc"}), frozenset({"bcd", "cde"})}
    assert secrets.trigram_query("(abc)?d") == []


# Empty tables


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        sharding.number_slots(sharding.assign_shards(none, 4)), exact_dedup.exact_copies(none), exact_dedup.drop_exact_copies(none),
        simhash.near_duplicates(none), simhash.drop_near_duplicates(none), decontaminate.find_phrases(none, items),
        substrings.remove_repeats(none), secrets.find_secrets(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)
