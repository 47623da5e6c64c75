"""Token links, near-duplicate embeddings and spelling variants against plain Python versions, on
small made-up rows with nulls, repeats, ties and clashing column names."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from feedstats.llm import near_vectors, spelling, token_alignment

# Token links

TEXTS = [
    None, "", " ", "Plain text, with words.", "Plain text  again\n\n  and again", "tab\t space\r\nline", "a▁mark is no space", "naïve café 漢字 😀",
    "<s> <|endoftext|> <0x41>", "\x00 zero", "x" * 3000, "don't, won't; it's  fine", "words " * 500, "the end \n ",
]


def test_units_are_cut_before_blanks():
    rng = random.Random(1)
    for text in [*filter(None, TEXTS), *("".join(rng.choices(" \n\tab\0é", k=rng.randint(1, 9))) for _ in range(3000))]:
        for some in (text, text.replace("\0", "")):
            assert token_alignment.before_blanks(" " + some) == re.findall(r"[ \n]*[^ \n]+|[ \n]+", " " + some)


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def whole_tokens(text, a, b):
    """(id, first byte, end) of each token of both sides, from the whole text at once; None if they
    don't spell it."""
    raw, alphabet = (" " + text).encode(), token_alignment.byte_alphabet()
    one, pieces = a.encode(" " + text, add_special_tokens=False), b.encode(text)
    spelled = [
        [bytes(alphabet[c] for c in token) for token in one.tokens],
        [bytes([int(p[3:-1], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode() for k in pieces for p in [b.id_to_piece(k)]]]
    if any(b"".join(side) != raw for side in spelled):
        return None
    ends = [np.cumsum([len(token) for token in side]).tolist() for side in spelled]
    return [list(zip(ids, [0, *end], end)) for ids, end in zip((one.ids, pieces), ends)]


@pytest.mark.parametrize("common", [0, 5, 200_000])
def test_token_links_match_whole_texts(spark, vocabularies, monkeypatch, common):
    """Also if the figures of all or most units have to be joined."""
    monkeypatch.setattr(token_alignment, "COMMON_UNITS", common)
    a, b = Tokenizer.from_str(vocabularies[0]), sentencepiece.SentencePieceProcessor(model_proto=vocabularies[1])
    a.encode_special_tokens = True
    rows = [(k, text, "x") for k, text in enumerate([*TEXTS, *TEXTS[3:5]])]
    aligned = token_alignment.align_documents(spark.createDataFrame(rows, "doc_id long, text string, groups string"), *vocabularies)
    found = {r.doc_id: r for r in token_alignment.score_links(aligned, *vocabularies).collect()}
    links, total = {}, Counter()
    for key, text, _ in rows:
        sides = whole_tokens(text, a, b) if text else None
        one, other = sides or ([], [])
        links[key] = [(i, j) for i, s, e in one for j, t, f in other if s < f and t < e]
        cuts = sorted({end for *_, end in one} & {end for *_, end in other})
        groups = ";".join("|".join(",".join(str(k) for k, _, end in side if start < end <= cut) for side in sides) for start, cut in zip([0, *cuts], cuts))
        assert (found[key].n_a, found[key].n_b, found[key].n_groups) == (len(one), len(other), len(cuts))
        assert found[key].groups == groups
        total.update(links[key])
    highest = {b: max(n for (_, other), n in total.items() if other == b) for _, b in total}
    for key, own in links.items():
        r = found[key]
        assert (r.n_links, r.n_best, r.count_sum) == (len(own), sum(total[p] == highest[p[1]] for p in own), sum(total[p] for p in own)), key
        assert r.n_group_links >= r.n_links
    assert found[6].n_a == 0 < found[7].n_a
    empty = token_alignment.align_documents(spark.createDataFrame([], "text string"), *vocabularies)
    assert token_alignment.score_links(empty, *vocabularies).count() == 0


def test_sparse_products():
    rng = np.random.default_rng(0)
    for _ in range(50):
        a, b = (rng.integers(0, 3, size) * (rng.random(size) < 0.4) for size in ((5, 7), (7, 4)))
        sparse = [token_alignment.Csr(np.concatenate([[0], np.cumsum((m != 0).sum(axis=1))]), np.nonzero(m)[1], m[m != 0], m.shape[1]) for m in (a, b)]
        product = sparse[0].times(sparse[1])
        dense = np.zeros((5, 4), int)
        dense[product.rows(), product.columns] = product.values
        assert (dense == a @ b).all()


# Near-duplicate embeddings


def around(rng, centre, angle, n):
    """Vectors at up to ``angle`` from a centre, of any length."""
    side = rng.normal(size=(n, len(centre)))
    side -= np.outer(side @ centre, centre)
    side /= np.linalg.norm(side, axis=1)[:, None]
    turned = rng.uniform(0, angle, n)[:, None]
    return (np.cos(turned) * centre + np.sin(turned) * side) * rng.uniform(0.1, 9, n)[:, None]


@pytest.mark.parametrize(("kind", "block"), [("float", 1 << 24), ("double", 1 << 10), ("float", 1 << 9)])
def test_near_vectors_match_all_pairs(spark, monkeypatch, kind, block):
    """Groups of near copies far larger than a block, some of them near one another."""
    monkeypatch.setattr(near_vectors, "BLOCK_BYTES", block)
    monkeypatch.setattr(near_vectors, "COSINES", 999)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 8))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    vectors = np.concatenate([rng.normal(size=(150, 8)), *[around(rng, c, a, n) for c, a, n in zip(centres, (0.1, 0.3, 0.5, 0.9), (200, 60, 60, 60))]])
    vectors = np.concatenate([vectors, vectors[:9], vectors[150:190] * 2]).astype(np.float32 if kind == "float" else np.float64)
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8]
    rows = [(k * 3, row) for k, row in enumerate(odd + vectors.tolist())] + [(None, vectors[0].tolist())]
    random.Random(0).shuffle(rows)
    found = near_vectors.near_vectors(spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>")).collect()
    good = [(key, row) for key, row in rows if row and None not in row and np.isfinite(row).all() and any(row)]
    unit = np.array([row for _, row in good])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    root = np.arange(len(good))
    while True:
        least = np.where(near, root, len(root)).min(axis=1)
        if (least == root).all():
            break
        root = least
    names = {r: min((key for (key, _), other in zip(good, root) if other == r and key is not None), default=None) for r in set(root)}
    want = [(key, int(n) - 1, names[r]) for (key, _), n, r in zip(good, near.sum(axis=1), root)] + [(3 * k, 0, 3 * k) for k in range(len(odd))]
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in found)


def test_odd_vector_tables(spark):
    rows = [(1, [1.0]), (2, [3.0, 0.0]), (3, [0.0, 1.0])]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1), (2, 1, 1), (3, 0, 3)]
    for few in ([], [(1, None)]):
        table = spark.createDataFrame(few, "vec_id long, embedding array<float>")
        assert [tuple(r) for r in near_vectors.near_vectors(table).collect()] == [(1, 0, 1)] * len(few)
    with pytest.raises(ValueError):
        near_vectors.near_vectors(table, similarity=1.5)


# Spelling variants


def edits_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) < len(b):
        a, b = b, a
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1:] == b for k in range(len(a)))


@pytest.mark.parametrize("group", [0, 3, 10_000])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, group):
    """Also if all or most words share their chunks with too many others."""
    monkeypatch.setattr(spelling, "GROUP_WORDS", group)
    rng = random.Random(8)
    counts = {"".join(rng.choices("abé", k=rng.randint(6, 8))): rng.choice([5, 5, 30, 200, 1500]) for _ in range(400)}
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert len(found) == len(counts)
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [other for other in counts if edits_apart(word, other)]
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
    for word, r in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (forms[word], root, counts[word], len(near[word]), counts.get(forms[word]))


def test_counted_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 2)
    texts = ["Éclair ÉCLAIR éclair, naïveté;NAïVETé x×××××× 漢字letter_letter2letter", None, "", "Letter " * 3, "short"]
    words = spelling.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, word int"), least=2)
    assert {r.word: r.n for r in words.collect()} == {"letter": 6, "naïveté": 2, "Éclair": 2}
    assert spelling.spelling_variants(words.limit(0)).count() == 0
