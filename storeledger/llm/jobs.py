"""Corpus jobs: each takes ``(spark, base_dir)``, where ``base_dir`` holds the tables as
``<name>.parquet``, runs one operator over a whole table and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path
from . import (near_duplicates, packing, private_data, quality_classifier, quality_rules, repeated_lines,
               repeated_passages, source_mixing, target_resampling, token_counts, toxicity, vector_search)
from .labelled import labelled_texts
from .source_divergence import source_divergence as diverging_sources


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth vector."""
    return vector_search.top_products(_read(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return near_duplicates.near_duplicate_classes(_read(spark, base_dir, "documents"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's size, its source's size and target, and the words the mix takes from it."""
    docs = source_mixing.with_copies(_read(spark, base_dir, "documents").select("doc_id", "text", "source"))
    return docs.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                       (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's personal data: undisguised finds by kind and digest, and all spans."""
    found = private_data.find_private_data(_read(spark, base_dir, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, private_data.KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain)).cast("long").alias("n_disguised"))


def _held_out(parts: int, part: int) -> Column:
    """Whether an id belongs to the ``part``-th of ``parts`` shares, which no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of good quality, learned from four fifths of the labels."""
    docs, held_out = _read(spark, base_dir, "documents"), _held_out(5, 0)
    labelled = labelled_texts(docs, _read(spark, base_dir, "labels"), "quality", ~held_out)
    model = quality_classifier.fit_quality(docs, labelled)
    return (quality_classifier.score_quality(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def unrepeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere too."""
    left = repeated_passages.remove_repeats(_read(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def section_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every line of every document."""
    return token_counts.count_section_tokens(_read(spark, base_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    pieces = packing.pack_documents(_read(spark, base_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of being toxic and the sentences at fault, learned from
    three quarters of the labels."""
    docs, held_out = _read(spark, base_dir, "documents"), _held_out(4, 2)
    model = toxicity.fit_toxicity(labelled_texts(docs, _read(spark, base_dir, "labels"), "toxic", ~held_out))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"),
                    "sentences"))


def rule_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's counts of form, its likeness to well-rated documents and the verdict."""
    docs = _read(spark, base_dir, "documents")
    well_rated = _read(spark, base_dir, "labels").filter("quality = 1").select("doc_id").distinct()
    # The ids grow with the corpus, so they are dealt by id; hashing them spares sorting the texts.
    trusted = docs.select("doc_id", "text").join(well_rated.hint("shuffle_hash"), "doc_id", "left_semi")
    ratios = quality_rules.log_ratios(quality_rules.bucket_counts(trusted), quality_rules.bucket_counts(docs))
    return quality_rules.judge_quality(docs, ratios)


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each source differs from the others of its language, and by which terms."""
    return diverging_sources(_read(spark, base_dir, "documents"))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth that is drawn by it."""
    drawn = target_resampling.resample_documents(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def unrepeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the lines that an earlier document holds too."""
    left = repeated_lines.drop_repeated_lines(_read(spark, base_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
