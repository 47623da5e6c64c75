"""Toxicity scores from a small recurrent network, trained and run in numpy.

A word's input is the sum of learned vectors for the word and for its character n-grams, so
that unseen forms of a known stem are recognised. A gated recurrent unit reads each window of
words in both directions, attention pools its states, and a document scores as its most toxic
window. Windows overlap and cover the whole text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstats.llm.decontaminate import words_of

WINDOW, STRIDE = 64, 48
GRAMS = (4, 5)
BUCKET_BITS, INPUTS, STATES = 16, 12, 8
# Distinct words whose inputs a task keeps; the store is emptied when it is full.
KEPT_WORDS = 150_000


def features(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and of their character n-grams, taken from the UTF-8 bytes with a
    mark at both ends, and the place of the word that each belongs to."""
    text = np.frombuffer(b"".join(b"<%b>" % word for word in words), np.uint8).astype(np.uint64) + np.uint64(1)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    left = ends[owner] - np.arange(len(text))
    powers = np.uint64(0x9E3779B97F4A7C15) ** np.arange(max(sizes, default=0), dtype=np.uint64)
    hashes, owners = [np.add.reduceat(text * powers[left - 1], ends - sizes)], [np.arange(len(words))]
    for n in GRAMS:
        begins = np.flatnonzero(left >= n)
        hashes.append(sum(text[begins + k] * powers[min(n, len(powers)) - 1 - k] for k in range(n)) if len(begins) else begins.astype(np.uint64))
        owners.append(owner[begins])
    mixed = np.concatenate(hashes) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate(owners)


def summed(rows: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """Sum of the ``rows`` of each owner, from 0 to ``size`` - 1."""
    return np.stack([np.bincount(owner, column, size) for column in rows.T], axis=1).astype(np.float32)


def windows(words: int) -> range:
    """Starts of the overlapping windows over a text of so many words."""
    return range(0, max(words - WINDOW + STRIDE, 1), STRIDE)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The weights, forward pass and gradients. Word 0 is padding, which leaves the state as
    it is and gets no attention."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = {
            "table": draw(1 << BUCKET_BITS, INPUTS, scale=0.1),
            "w": draw(2, INPUTS, 3 * STATES, scale=0.4), "b": np.zeros((2, 1, 3 * STATES), np.float32),
            "u": draw(2, STATES, 3 * STATES, scale=0.3),
            "attend": draw(2, STATES, scale=0.3), "out": draw(2, STATES, scale=0.5), "bias": np.zeros(1, np.float32),
        }

    def inputs(self, words: Sequence[bytes]) -> np.ndarray:
        """Projected inputs of each word to the gates, for both directions."""
        buckets, owner = features(words)
        return self.project(summed(self.weights["table"][buckets], owner, len(words)))

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.weights["w"] + self.weights["b"]).transpose(1, 0, 2)

    @staticmethod
    def padding() -> np.ndarray:
        row = np.zeros((1, 2, 3 * STATES), np.float32)
        row[..., :STATES] = -30
        return row

    def forward(self, gates: np.ndarray, ids: np.ndarray, keep: bool = False):
        """Logit of each row of ``ids``, word numbers into ``gates``; with ``keep`` also what
        the gradients need."""
        h = np.zeros((2, len(ids), STATES), np.float32)
        states, steps = np.empty((WINDOW, *h.shape), np.float32), []
        for t in range(WINDOW):
            x = np.stack([gates[ids[:, t], 0], gates[ids[:, -1 - t], 1]])
            inner = h @ self.weights["u"]
            zr = sigmoid(x[..., :2 * STATES] + inner[..., :2 * STATES])
            z, r = zr[..., :STATES], zr[..., STATES:]
            new = np.tanh(x[..., 2 * STATES:] + r * inner[..., 2 * STATES:])
            if keep:
                steps.append((h, z, r, new, inner[..., 2 * STATES:]))
            h = h + z * (new - h)
            states[t] = h
        # Both directions' states at a word stand side by side.
        states[:, 1] = states[::-1, 1].copy()
        focus = np.einsum("tdbs,ds->tb", states, self.weights["attend"]) - 1e9 * (ids.T == 0)
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        value = np.einsum("tdbs,ds->tb", states, self.weights["out"])
        logit = (focus * value).sum(axis=0) + self.weights["bias"]
        return (logit, (states, steps, focus, value)) if keep else logit

    def logits(self, gates: np.ndarray, ids: np.ndarray, rows: int = 4096) -> np.ndarray:
        return np.concatenate([self.forward(gates, ids[k:k + rows]) for k in range(0, len(ids), rows)])

    def gradients(self, ids: np.ndarray, error: np.ndarray, kept) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weights but for the table, and of each word's gates in ``ids``."""
        states, steps, focus, value = kept
        w = self.weights
        d_value = focus * error
        d_focus = focus * (value - (focus * value).sum(axis=0)) * error
        d_states = d_value[:, None, :, None] * w["out"][:, None] + d_focus[:, None, :, None] * w["attend"][:, None]
        grads = {"out": np.einsum("tb,tdbs->ds", d_value, states), "attend": np.einsum("tb,tdbs->ds", d_focus, states),
                 "bias": error.sum(keepdims=True), "u": np.zeros_like(w["u"])}
        d_states[:, 1] = d_states[::-1, 1].copy()
        d_gates = np.empty((*ids.shape, 2, 3 * STATES), np.float32)
        d_h = np.zeros_like(states[0])
        for t in range(WINDOW - 1, -1, -1):
            h, z, r, new, inner = steps[t]
            d_h = d_h + d_states[t]
            d_new = d_h * z * (1 - new * new)
            d_x = np.concatenate([d_h * (new - h) * z * (1 - z), d_new * inner * r * (1 - r), d_new], axis=2)
            d_inner = np.concatenate([d_x[..., :2 * STATES], d_new * r], axis=2)
            grads["u"] += h.transpose(0, 2, 1) @ d_inner
            d_h = d_h * (1 - z) + d_inner @ w["u"].transpose(0, 2, 1)
            d_gates[:, t, 0], d_gates[:, -1 - t, 1] = d_x[0], d_x[1]
        return grads, d_gates


def train(texts: Sequence[str], toxic: Sequence[int], rounds: int = 6, steps: int = 60, batch: int = 128, rate: float = 0.02,
          least: int = 4, seed: int = 0) -> Network | None:
    """A network fitted to whole-document labels, None if only one label occurs.

    Each document teaches through one window: at first any, then in each round the one that
    scores highest so far. So a clean document teaches what looks toxic but isn't. Words and
    n-grams of fewer than ``least`` documents have no part: they would only tell documents
    apart."""
    labels = np.array(toxic, np.float32)
    if len(set(labels.tolist())) < 2:
        return None
    net, rng = Network(seed), np.random.default_rng(seed)
    numbers: dict[bytes, int] = {}
    ids, owner = cut([np.array([numbers.setdefault(w, len(numbers) + 1) for w in words_of(text.lower())], np.int32) for text in texts])
    words = list(numbers)
    common = _documents_of_buckets(words, ids, owner) >= least
    net.weights["table"] *= common[:, None]
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in net.weights.items()}
    weight = np.where(labels > 0, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    last = np.searchsorted(owner, np.arange(len(texts)), "right") - 1
    for done in range(rounds):
        logits = rng.random(len(ids)) if done == 0 else net.logits(np.concatenate([net.padding(), net.inputs(words)]), ids)
        best = np.lexsort((logits, owner))[last]
        for step in range(done * steps + 1, (done + 1) * steps + 1):
            chosen = rng.integers(0, len(texts), batch)
            used, local = np.unique(np.concatenate([[0], ids[best[chosen]].ravel()]), return_inverse=True)
            grads = _batch_gradients(net, [words[w - 1] for w in used[1:]], local[1:].reshape(-1, WINDOW), labels[chosen], weight[chosen])
            if grads:
                grads["table"] *= common[:, None]
            for name, grad in grads.items():
                mean, square = moments[name]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                scale = rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                net.weights[name] -= scale * mean / (np.sqrt(square) + 1e-8)
    return net


def _documents_of_buckets(words: list[bytes], ids: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """In how many documents each bucket's words and n-grams occur."""
    if not words:
        return np.zeros(1 << BUCKET_BITS, np.int64)
    buckets, of_word = features(words)
    starts = np.searchsorted(np.sort(of_word), np.arange(len(words) + 1))
    buckets = buckets[np.argsort(of_word, kind="stable")]
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for rows in np.split(ids, np.flatnonzero(np.diff(owner)) + 1):
        held = np.unique(rows[rows > 0]) - 1
        if len(held):
            counts[np.unique(np.concatenate([buckets[starts[w]:starts[w + 1]] for w in held]))] += 1
    return counts


def _batch_gradients(net: Network, words: list[bytes], ids: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of all weights for windows ``ids`` of numbers from 1 into ``words``."""
    if not words:
        return {}
    buckets, owner = features(words)
    vectors = summed(net.weights["table"][buckets], owner, len(words))
    gates = np.concatenate([net.padding(), net.project(vectors)])
    logits, kept = net.forward(gates, ids, keep=True)
    grads, d_gates = net.gradients(ids, ((sigmoid(logits) - labels) * weight / len(ids)).astype(np.float32), kept)
    d_words = summed(d_gates.reshape(ids.size, -1), ids.ravel(), len(gates))[1:].reshape(-1, 2, 3 * STATES).transpose(1, 0, 2)
    d_vectors = (d_words @ net.weights["w"].transpose(0, 2, 1)).sum(axis=0)
    table = summed(d_vectors[owner], buckets, 1 << BUCKET_BITS)
    return {**grads, "b": d_words.sum(axis=1, keepdims=True), "w": vectors.T @ d_words, "table": table}


def cut(docs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of some documents as rows of word numbers, and the document of each."""
    rows, owner = [], []
    for k, doc in enumerate(docs):
        begins = windows(len(doc))
        padded = np.zeros(begins[-1] + WINDOW, np.int32)
        padded[:len(doc)] = doc
        rows.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE])
        owner.append(np.full(len(begins), k))
    return np.concatenate(rows), np.concatenate(owner)


class Scorer:
    """Scores texts with a trained network, keeping the inputs of words seen before."""

    def __init__(self, net: Network):
        self.net = net
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.gates = self.net.padding()

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """The highest score of any window of each text; 0 for texts without words."""
        if len(self.numbers) > KEPT_WORDS:
            self.forget()
        words = [words_of((text or "").lower()) for text in texts]
        docs = [np.fromiter(map(self.numbers.get, w, repeat(0)), np.int32, len(w)) for w in words]
        new = {w for ws, doc in zip(words, docs) if len(ws) and not doc.all() for w, n in zip(ws, doc.tolist()) if not n}
        if new:
            first = len(self.gates)
            self.numbers.update(zip(new, range(first, first + len(new))))
            self.gates = np.concatenate([self.gates, self.net.inputs(list(new))])
            docs = [doc if doc.all() else np.fromiter(map(self.numbers.get, w), np.int32, len(w)) for w, doc in zip(words, docs)]
        scores = np.zeros(len(texts))
        filled = [k for k, doc in enumerate(docs) if len(doc)]
        if filled:
            ids, owner = cut([docs[k] for k in filled])
            np.maximum.at(scores, np.array(filled)[owner], sigmoid(self.net.logits(self.gates, ids).astype(np.float64)))
        return scores


def training_rows(docs: DataFrame, labels: DataFrame, each: int = 1500, chars: int = 20_000, key: str = "doc_id",
                  text: str = "text", label: str = "toxic") -> DataFrame:
    """Up to ``each`` documents of either label, chosen by a hash of their key among those of
    at most ``chars`` characters. This bounds what is sent to the machine that trains. Longer
    ones are passed over, not cut, as a label holds for the whole text; scoring reads all
    documents. A key with both labels counts as toxic."""
    found = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text")).where(F.length("text") <= chars)
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(key).alias("id")).agg(F.max(label).alias("toxic"))
    known = known.join(found.select("id"), "id", "left_semi")
    chosen = [known.where(F.col("toxic") == value).orderBy(F.xxhash64("id"), "id").limit(each) for value in (0, 1)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))
    return found.join(chosen, "id").groupBy("id", "toxic").agg(F.max("text").alias("text"))


def fit(docs: DataFrame, labels: DataFrame, **options) -> Network | None:
    """Train on ``training_rows``, in the order of their keys, so that results repeat."""
    rows = sorted(training_rows(docs, labels, **options).collect(), key=lambda row: row["id"])
    return train([row["text"] for row in rows], [row["toxic"] for row in rows])


def score_documents(docs: DataFrame, net: Network | None, text: str = "text", score: str = "score", keep_text: bool = False) -> DataFrame:
    """``docs`` with the toxicity of each whole text, from 0 to 1, in column ``score``, which
    is replaced if it exists; the text stays only with ``keep_text``. Null and empty texts
    score 0, as do all texts if there was nothing to learn from."""
    kept = [c for c in docs.columns if c != score and (keep_text or c != text)]
    if net is None:
        return docs.select(*kept).withColumn(score, F.lit(0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(net)
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                found = scorer.score(batch.column(text).to_pylist())
                yield pa.RecordBatch.from_pydict({**{c: batch.column(c) for c in kept}, score: pa.array(found)})

    source = docs if text in kept else docs.select(*kept, text)
    return source.mapInArrow(run, docs.select(*kept).withColumn(score, F.lit(0.0)).schema)
