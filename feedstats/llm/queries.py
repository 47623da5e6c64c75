"""The language-model operators over a folder of tables: ``documents`` (doc_id, text),
``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, toxic)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats.llm import (
    byte_pairs, decontaminate, exact_dedup, html_text, near_vectors, secrets, sentencepiece_codec, sharding, simhash, substrings,
    token_alignment, toxicity, training_order,
)
from feedstats.session import staged, work_dir
from feedstats.tables import read_table

SHARDS = 16
TOXIC_FROM = 0.3


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, and the shard it has when one is added."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.number_slots(sharding.assign_shards(docs, SHARDS))
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that lie in a ten-word phrase of the benchmark."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_phrases(docs, read_table(spark, base_dir, "benchmark"), window=10)
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        sha256(F.array_join("found.items", ",")).alias("items_sha256"), (F.size("found.spans") > 0).alias("contaminated"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with the same text, of which the one with the largest id stays."""
    carry = {"text_sha256": sha256(exact_dedup.lower_ascii(F.col("text")))}
    found = exact_dedup.exact_copies(read_table(spark, base_dir, "documents"), keep="max", carry=carry)
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article on each web page."""
    texts = html_text.extract_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in each document, with their positions."""
    found = secrets.find_secrets(read_table(spark, base_dir, "documents"))
    base = ("assign", "access", "hex")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, sha256(listed(of(*base))).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def piece_model() -> str:
    """Path of the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to its text."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    encoded = sentencepiece_codec.encode_documents(docs, piece_model())
    decoded = sentencepiece_codec.decode_documents(encoded, piece_model())
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), restored.alias("restored"), "differs")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near-duplicates it is in."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document, by a network trained on the labelled three quarters of them
    whose id's checksum doesn't hold them out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    net = toxicity.fit(docs.where(~held_out), read_table(spark, base_dir, "labels").where(~held_out))
    scored = toxicity.score_documents(docs, net)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def unrepeated_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    left = substrings.remove_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"), window=13)
    return left.select("doc_id", "n_words", "n_removed", sha256(F.col("text")).alias("kept_sha256"))


def byte_pair_ranks() -> bytes:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def training_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as byte-level BPE tokens, written in training order and read back: slot
    and shard of each sequence, how many tokens of text it has, and a checksum."""
    ranks = byte_pair_ranks()
    marks = [byte_pairs.Encoder(ranks).end, byte_pairs.PADDING]
    end, padding = (mark.to_bytes(2, "little") for mark in marks)
    # Written first, as the tokens are read twice.
    encoded = byte_pairs.encode_documents(read_table(spark, base_dir, "documents").select("text"), ranks)
    docs = staged(encoded, "training-tokens", compression="zstd", **{"parquet.compression.codec.zstd.level": 6})
    path = work_dir(spark, "training-order")
    if not training_order.write_in_training_order(docs, path, end=end, padding=padding):
        return spark.createDataFrame([], "slot long, shard int, n_tokens long, crc32 long")
    rows = training_order.read_in_training_order(spark, path, width=2)
    # Each id of this vocabulary is one UTF-16 character, as all are below the surrogates.
    text = F.translate(F.decode("tokens", "UTF-16LE"), "".join(map(chr, marks)), "")
    return rows.select("slot", "shard", F.length(text).cast("long").alias("n_tokens"), F.crc32("tokens").alias("crc32"))


def token_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in each document, and how usual these links
    between token ids are in all documents."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_model(), "rb") as file:
        pieces = file.read()
    aligned = token_alignment.align_documents(read_table(spark, base_dir, "documents").select("doc_id", "text"), byte_level, pieces)
    digest = F.when(F.col("n_a") > 0, sha256(F.col("groups"))).otherwise("")
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups")
    return token_alignment.score_links(aligned, byte_level, pieces).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links")


def near_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings, of which the one with the smallest id stays."""
    found = near_vectors.near_vectors(read_table(spark, base_dir, "embeddings"), similarity=0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
