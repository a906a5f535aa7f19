"""Prepare a training corpus from raw documents in five stages.

Toxic documents go, one of each group of near duplicates stays, personal data are masked,
sources are mixed to their target weights, and the result is packed into training
sequences. ``run(spark, base_dir)`` applies the stages to ``<base_dir>/documents.parquet``;
each stage's result is written to the shared checkpoint folder and read back, so a stage
that fails can be repeated on its own input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm import near_duplicates, packing, private_data, source_mixing, toxicity
from storeledger.llm.labelled import labelled_texts
from storeledger.session import scratch_path, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Learn toxicity from the labelled documents among ``docs`` and drop what is toxic."""
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(labelled_texts(docs, labels, "toxic")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by their kind; ``n_chars`` follows the new text."""
    return private_data.mask_private_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target weights."""
    return source_mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut the documents' tokens into pieces and give each its place in a training sequence."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("drop toxic documents", drop_toxic), ("drop near duplicates", drop_near_duplicates),
          ("mask personal data", mask_private_data), ("mix sources", mix_sources), ("pack sequences", pack)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    root = scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
