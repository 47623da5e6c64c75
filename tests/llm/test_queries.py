"""The jobs over a folder of tables, digests and flags included, against plain Python versions that
share no code with the operators."""

import hashlib
import os
import re
import zlib

import pytest
import xxhash

import corpus_pipeline
from feedstats.llm import queries
from feedstats.tables import read_table

UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@pytest.fixture(scope="module", params=["sf0001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def texts_of(spark, tables, name="documents", key="doc_id"):
    return [(r[0], r[1] or "") for r in read_table(spark, tables, name).select(key, "text").collect()]


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def white_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_sharded_documents(spark, tables):
    docs = texts_of(spark, tables)
    placed = queries.shard_documents(spark, tables)
    assert rows_of(placed, "doc_id", "size", "text_crc32") == sorted((k, len(t.encode()) + 1, zlib.crc32(t.encode())) for k, t in docs)
    slots = {}
    for row in placed.collect():
        assert row.law == "key" and row.grown_shard in (row.shard, queries.SHARDS)
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values()) and set(slots) <= set(range(queries.SHARDS))


def test_exact_copies(spark, tables):
    groups = {}
    for key, text in texts_of(spark, tables):
        groups.setdefault(text.translate(UPPER), []).append(key)
    want = sorted((k, max(keys), len(keys), k == max(keys), sha256(text)) for text, keys in groups.items() for k in keys)
    assert rows_of(queries.exact_copies(spark, tables), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == want


def test_contaminated_documents(spark, tables):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(UPPER))
    phrases = {}
    for item, text in texts_of(spark, tables, "benchmark", "item_id"):
        found = words(text)
        for k in range(max(len(found) - 10, 0) + 1 if found else 0):
            phrases.setdefault(tuple(found[k:k + 10]), set()).add(str(item))
    lengths, want = {len(p) for p in phrases}, []
    for key, text in texts_of(spark, tables):
        found, hit, items = words(text), set(), set()
        for size in lengths:
            for k in range(len(found) - size + 1):
                if (met := phrases.get(tuple(found[k:k + size]))):
                    hit.update(range(k, k + size))
                    items |= met
        want.append((key, len(found), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit)))
    assert rows_of(queries.contaminated_documents(spark, tables), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(want)


def test_near_duplicates(spark, tables):
    prints = {}
    for key, text in texts_of(spark, tables):
        words = white_words(text.translate(UPPER))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[key] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    root = {value: value for value in prints.values()}

    def find(value):
        while root[value] != value:
            value = root[value]
        return value

    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= 3:
                root[find(a)] = find(b)
    first = {}
    for key, value in prints.items():
        first[find(value)] = min(key, first.get(find(value), key))
    want = sorted((key, f"{value:016x}", first[find(value)]) for key, value in prints.items())
    assert rows_of(queries.near_duplicates(spark, tables), "doc_id", "fingerprint", "component_id") == want


def test_unrepeated_texts(spark, tables):
    docs = [(key, white_words(text)) for key, text in texts_of(spark, tables)]
    first = {}
    for key, words in docs:
        for k in range(len(words) - 12):
            window = tuple(words[k:k + 13])
            first[window] = min(key, first.get(window, key))
    want = []
    for key, words in docs:
        gone = {at for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < key for at in range(k, k + 13)}
        want.append((key, len(words), len(gone), sha256(" ".join(w for k, w in enumerate(words) if k not in gone))))
    assert rows_of(queries.unrepeated_texts(spark, tables), "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(want)


def test_stages_hand_on_what_they_keep(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    kept = corpus_pipeline.drop_copies(spark, docs, sf0001)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert sorted({(t or "").translate(UPPER) for t in texts}) == sorted((t or "").translate(UPPER) for t in texts)
    assert len(texts) == len({t.translate(UPPER) for _, t in texts_of(spark, sf0001)})
    apart = corpus_pipeline.drop_near_copies(spark, kept, sf0001)
    assert apart.columns == docs.columns and 0 < apart.count() <= len(texts)
    cleaned = corpus_pipeline.remove_benchmark(spark, apart, sf0001)
    assert cleaned.columns == docs.columns and cleaned.count() == apart.count()
    assert cleaned.where("n_chars != length(text)").count() == apart.where("n_chars != length(text)").count()


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder of tokenizer files")
def test_whole_pipeline(spark, sf0001):
    docs = {r.doc_id for r in read_table(spark, sf0001, "documents").collect()}
    encoded = corpus_pipeline.run(spark, sf0001)
    found = [r.doc_id for r in encoded.select("doc_id").collect()]
    assert len(found) == len(set(found)) and set(found) <= docs and len(found) > len(docs) / 2
    assert "token_ids" in encoded.columns and "text" not in encoded.columns
