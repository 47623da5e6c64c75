"""From raw documents to token ids for language-model training.

Each stage takes the documents that the one before kept and works on all of them. Between
stages they are written to the cluster's shared checkpoint folder, so that a stage never runs
twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstats.llm import decontaminate, exact_dedup, sentencepiece_codec, simhash, toxicity
from feedstats.llm.queries import TOXIC_FROM, piece_model
from feedstats.session import staged
from feedstats.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that a network trained on the labelled ones scores as clean."""
    net = toxicity.fit(docs, read_table(spark, base_dir, "labels"))
    scored = toxicity.score_documents(docs, net, score="toxicity__score", keep_text=True)
    return scored.where(F.col("toxicity__score") < TOXIC_FROM).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def remove_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages they share with the benchmark."""
    cleaned = decontaminate.find_phrases(docs, read_table(spark, base_dir, "benchmark"), window=10, remove=True)
    changed = F.size("found.spans") > 0
    return cleaned.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """SentencePiece ids of each document, in place of its text."""
    return sentencepiece_codec.encode_documents(docs, piece_model()).drop("text", "differs")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", remove_benchmark),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), f"pipeline-{name}")
    return docs
