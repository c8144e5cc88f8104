"""Prepares a document table for training, one stage after another.

Each stage takes the documents its predecessor kept, as written to Parquet, and
its decisions take effect there.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishcast.llm import line_dedup, mixing, piece_encoding, shingle_join, toxicity
from dishcast.operators.sizing import broadcast_if_small
from dishcast.tables import fresh_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose toxicity reaches their language's threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.without_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that ten or more documents share out of all of them."""
    return line_dedup.drop_frequent_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = shingle_join.similar_documents(docs)
    extra = groups.where("component_id <> doc_id").select("doc_id").distinct()
    kept = docs.join(broadcast_if_small(extra, shingle_join.BROADCAST_IDS), "doc_id", "left_anti")
    return kept.select(docs.columns)


def mix_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until good text has its target share; every document stays at least once."""
    rates = mixing.mixing_rates(docs, mixing.quality_labels(spark, sf_dir), mixing.QUALITY_TARGETS, least=1.0)
    return mixing.mix_documents(docs, rates)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every text into the piece ids that a model trains on: (doc_id, ids, n_tokens)."""
    model = piece_encoding.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = piece_encoding.encode_texts(docs, model)
    return encoded.withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing to target weights", mix_by_quality),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
