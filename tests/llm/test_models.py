"""Page texts, SentencePiece pieces, toxicity and training order on small made-up input."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from feedstats.llm import byte_pairs, html_text, queries, sentencepiece_codec, toxicity, training_order

# Page texts

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href=/a>Home</a></li></ul></nav><div class="ad">Buy!</div><article><h1>Big  news</h1><p><b>Fish &amp; chips<br>are
good.<p>Same</p><div class="comments"><p>First!</p></div><form>Name <input></form></article><footer>&copy; us</footer>"""


def test_article_without_its_surroundings(spark):
    pages = [
        (1, "http://a.example/x/1", ARTICLE), (2, "http://a.example/x/2", ARTICLE.replace("Big", "Small")), (2, "http://a.example/x/2", None),
        (3, None, "<p>alone</p>"), (4, "http://a.example/x/3", ""), (None, "not a url", "plain &lt;text&gt;"),
    ]
    df = spark.createDataFrame([(*p, "kept") for p in pages], "page_id long, url string, html string, host string")
    got = {(r.page_id, r.url, r.text, r.host) for r in html_text.extract_text(df).collect()}
    text = "Big news\n\nFish & chips are good.\n\nSame"
    assert got == {
        (1, pages[0][1], text, "kept"), (2, pages[1][1], text.replace("Big", "Small"), "kept"), (2, pages[1][1], "", "kept"),
        (3, None, "alone", "kept"), (4, pages[4][1], "", "kept"), (None, "not a url", "plain <text>", "kept"),
    }
    assert html_text.extract_text(df.limit(0)).count() == 0


def test_shared_lines_go_where_no_element_marks_the_article(spark):
    page = "<div>Our shop</div><div>{0} is here</div><div>Read on</div><div>More about {0}</div><div>Call us</div>"
    rows = [(k, f"http://s.example/{section}/{k}", page.format(f"{section}{k}")) for k in range(6) for section in ("a", "b")]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 12
    for r in got:
        name = r.url.split("/")[3] + str(r.page_id)
        assert r.text == f"{name} is here\n\nMore about {name}"


@pytest.mark.parametrize("wrapper", ["<div id='main-wrapper'>{}</div>", "<div class=main>{}</div>", "<p>Top</p><main>{}</main>"])
def test_template_text_in_a_main_part_goes(spark, wrapper):
    page = wrapper.format("<div>Our shop</div><div>{0} is here</div><div>Call us</div>")
    rows = [(k, f"http://s.example/{k}", page.format(k)) for k in range(4)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r.text for r in got) == [f"{k} is here" for k in range(4)]


@pytest.mark.parametrize(("inner", "text"), [
    ("<section class='related-work'>Others</section><div class='notice-board'>News</div>", "Others\n\nNews"),
    ("<div class='box related'>More</div><p>Text</p><div role=navigation>Up</div>", "Text"),
    ("<p>One <script>x()</script>line <button>Go</button><svg><title>t</title><p>s</p></svg>only</p>", "One line only"),
    ("<p>Before <span class='ad'>Buy <b>now</b> <span>here</span></span>after</p><p>Next</p>", "Before after\n\nNext"),
    ("<header class=top><h1>Title</h1><p>By me</p><nav>Up</nav></header><p>Text</p>", "Title\n\nText"),
    ("<p>An <span class=ad>open one</p><p>Text<td>cell</td></p>", "An\n\nText cell"),
])
def test_what_stays_in_an_article(inner, text):
    page = f"<body><header><h1>Site</h1></header><article>{inner}</article><footer>End</footer></body>"
    assert html_text.main_text(html_text.page_lines(page), []) == text


def test_many_equal_lines():
    """Pages of 10,000 equal lines take little time and memory."""
    assert len(html_text.common_subsequence([1] * 10_000, [1] * 9_000)) == 9_000
    assert html_text.common_subsequence(range(10_000), range(5_000, 15_000)) == set(range(5_000, 10_000))


def test_longest_common_subsequence():
    def length(a, b):
        best = [0] * (len(b) + 1)
        for x in a:
            best = [0] + [max(best[j + 1], best[j] + 1 if x == b[j] else 0) for j in range(len(b))]
            for j in range(len(b)):
                best[j + 1] = max(best[j + 1], best[j])
        return best[-1]

    rng = random.Random(0)
    for _ in range(200):
        a, b = ([rng.randint(0, 4) for _ in range(rng.choice([rng.randint(0, 10), 300]))] for _ in range(2))
        shared = [a[k] for k in sorted(html_text.common_subsequence(a, b))]
        rest = iter(b)
        assert all(x in rest for x in shared) and len(shared) == length(a, b)


# SentencePiece

TEXTS = [
    None, "", " ", "Plain text, with words.", "  two  spaces  ", "line\n\nbreaks\tand tabs ", "naïve café 漢字 😀", "\x00\x7f", "a" * 5000,
    "<s> </s> <0x41> <unk>", "word " * 3000,
]


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_pieces_are_those_of_sentencepiece(spark, model):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")
    encoded = sentencepiece_codec.encode_documents(docs, model)
    rows = sentencepiece_codec.decode_documents(encoded, model).collect()
    own = sentencepiece.SentencePieceProcessor(model_file=model)
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r.token_ids == own.encode(r.text or "") and r.decoded == (r.text or "")
    assert sentencepiece_codec.encode_documents(docs.limit(0), model).count() == 0


def test_rebuilt_model_agrees(model, monkeypatch):
    """Also when few units are remembered."""
    with open(model, "rb") as file:
        data = file.read()
    own = sentencepiece.SentencePieceProcessor(model_file=model)
    for known in (600_000, 4):
        monkeypatch.setattr(sentencepiece_codec, "KNOWN_UNITS", known)
        encoder = sentencepiece_codec.Encoder(data)
        for _ in range(2):
            ids, differs = encoder.encode(TEXTS)
            assert [found.tolist() for found in ids] == [own.encode(text or "") for text in TEXTS] and not any(differs)
        assert encoder.differences == 0 and encoder.verified > 0
    # Texts are cut before a space mark, never within a run of them.
    assert encoder.cut("▁▁one,▁▁▁two▁") == ["▁▁one,", "▁▁▁two", "▁"]


def test_differences_are_reported(model):
    with open(model, "rb") as file:
        encoder = sentencepiece_codec.Encoder(file.read())
    assert encoder.encode(["word " * 120_000])[1] == [False] and encoder.differences == 0
    rebuilt = encoder.tokenizer
    encoder.tokenizer = Tokenizer(models.BPE({"<unk>": 0}, [], unk_token="<unk>"))
    assert encoder.encode(["word word", "A later text."])[1] == [False, True]
    assert encoder.differences > 0
    # A normaliser that lets something go.
    encoder.tokenizer, normal = rebuilt, encoder.normalizer
    encoder.normalizer = lambda text: normal(text.replace("!", ""))
    assert encoder.encode(["word word", "word word!"])[1] == [False, True]


# Toxicity


def chatter(rng, insult):
    """Invented words, with an invented insult in some of several forms."""
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 300))]
    if insult:
        for _ in range(max(2, len(words) // 20)):
            words.insert(rng.randrange(len(words)), "grumbo" + "".join(rng.choices("aeiou", k=3)))
    return " ".join(words)


def test_toxicity_of_unseen_documents(spark):
    rng = random.Random(1)
    rows = [(k, chatter(rng, k % 4 == 0), int(k % 4 == 0)) for k in range(1200)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(1, None), (None, 1)], "doc_id long, toxic int")
    seen = F.col("doc_id") < 800
    net = toxicity.fit(docs.where(seen), labels)
    odd = spark.createDataFrame([(5000, None), (5001, ""), (5002, "?!")], docs.schema)
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs.union(odd), net).collect()}
    assert [scores[k] for k in (5000, 5001, 5002)] == [0, 0, 0]
    right = [(scores[k] >= 0.3) == bool(toxic) for k, _, toxic in rows if k >= 800]
    assert np.mean(right) > 0.95
    late = chatter(rng, False) + " fine" * 20_000 + " grumboaei you grumboiou grumboeea"
    assert toxicity.Scorer(net).score([late])[0] >= 0.3
    assert toxicity.score_documents(docs.limit(0), net).count() == 0


def test_training_takes_whole_texts(spark):
    texts = [(k, "fine " * (50 if k % 2 else 5) + "grumbo") for k in range(20)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1) for k in range(20)], "doc_id long, toxic int")
    rows = toxicity.training_rows(docs, labels, each=10, chars=100).collect()
    assert sorted((r.id, r.text) for r in rows) == texts[::2]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert toxicity.fit(docs, labels) is None
    assert {r.score for r in toxicity.score_documents(docs, None).collect()} == {0.0}


def test_gradients():
    rng = np.random.default_rng(1)
    net = toxicity.Network(3)
    net.weights = {name: w.astype(np.float64) for name, w in net.weights.items()}
    vectors, labels = rng.normal(size=(9, toxicity.INPUTS)), rng.integers(0, 2, 5)
    ids = rng.integers(0, 10, (5, toxicity.WINDOW))
    ids[:, 0] = 1

    def loss():
        score = toxicity.sigmoid(net.forward(np.concatenate([net.padding(), net.project(vectors)]), ids).astype(float))
        return -(labels * np.log(score) + (1 - labels) * np.log(1 - score)).sum()

    logits, kept = net.forward(np.concatenate([net.padding(), net.project(vectors)]), ids, keep=True)
    grads, _ = net.gradients(ids, toxicity.sigmoid(logits) - labels, kept)
    for name, grad in grads.items():
        weight = net.weights[name]
        at = tuple(rng.integers(0, n) for n in weight.shape)
        before, step, losses = weight[at], 1e-2, []
        for change in (step, -step):
            weight[at] = before + change
            losses.append(loss())
        weight[at] = before
        assert (losses[0] - losses[1]) / (2 * step) == pytest.approx(grad[at], abs=2e-3)


# Training order


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 10, 1000, 4097):
        assert sorted(training_order.permuted(np.arange(size), size, 5)) == list(range(size))
    assert training_order.permuted(np.arange(50), 50, 1).tolist() != training_order.permuted(np.arange(50), 50, 2).tolist()


def test_pieces_travel_compressed():
    # Ids of two bytes in no order, the small ones more often than the large.
    data = (50_000 * np.random.default_rng(1).random(20_000) ** 8).astype("<u2").tobytes()
    found = training_order.pieces(1000, data, size=4096, slots=50, key=3)
    codec, (slots, places, sizes, values) = pa.Codec("zstd"), [column.to_pylist() for column in found.columns]
    assert b"".join(codec.decompress(v, n, asbytes=True) for v, n in zip(values, sizes)) == data
    assert places == [1000, *range(4096, 41_000, 4096)] and slots == training_order.permuted(np.arange(len(slots)), 50, 3).tolist()
    assert sum(map(len, values)) < 0.9 * len(data)


@pytest.mark.parametrize("width", [1, 2])
def test_sequences_are_written_and_resumed(spark, scratch, width):
    rng = random.Random(width)
    texts = [bytes(rng.choices(range(100), k=width * rng.choice([0, 1, 50, 3000]))) for _ in range(80)] + [None]
    source = f"{scratch}/tokens-{width}"
    spark.createDataFrame([(t,) for t in texts], "tokens binary").repartition(5).write.parquet(source)
    docs, path, length, shard = spark.read.parquet(source), f"{scratch}/shards-{width}", 64, 100
    end, padding = bytes([255] * width), bytes([254] * width)
    slots = training_order.write_in_training_order(docs, path, length, shard, key=9, end=end, padding=padding)
    rows = training_order.read_in_training_order(spark, path, length, shard, width=width).toPandas().sort_values("slot")
    assert rows["slot"].tolist() == list(range(slots)) and (rows["slot"] // shard == rows["shard"]).all()
    order = training_order.permuted(np.arange(slots), slots, 9)
    stream = b"".join(bytes(rows["tokens"].iloc[k]) for k in order)
    while stream.endswith(padding):
        stream = stream[:-width]
    assert sorted(stream.split(end)[:-1]) == sorted(t or b"" for t in texts)
    later = training_order.read_in_training_order(spark, path, length, shard, first=slots - 130, width=width)
    assert sorted(r.slot for r in later.collect()) == list(range(slots - 130, slots))
    assert training_order.write_in_training_order(docs.limit(0), f"{scratch}/none-{width}") == 0


def test_training_sequences_hold_vocabulary_tokens(spark, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    encoder = byte_pairs.Encoder(queries.byte_pair_ranks())
    texts = [*TEXTS, "Some words that a vocabulary has. " * 900]
    spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").write.parquet(f"{scratch}/vocabulary/documents.parquet")
    rows = queries.training_sequences(spark, f"{scratch}/vocabulary").collect()
    ids = [encoder.encode(t) for t in texts]
    assert [encoder.decode(i) for i in ids] == [t or "" for t in texts]
    n_tokens = sum(map(len, ids)) // 2
    assert sum(r.n_tokens for r in rows) == n_tokens < sum(len((t or "").encode()) for t in texts) / 2
    assert sorted(r.slot for r in rows) == list(range(-(-(n_tokens + len(texts)) // 2048)))


def test_long_white_space_is_encoded():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    encoder = byte_pairs.Encoder(queries.byte_pair_ranks())
    text = "one" + " " * 1_500_000 + "two\n"
    assert encoder.decode(encoder.encode(text)) == text
