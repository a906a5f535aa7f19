"""Draw the documents of a corpus that are most like a target text collection.

Texts are seen as bags of hashed word n-grams. A bucket's gain is the logarithm of its share in
the target texts over that in the corpus, a document's weight the sum of gains over its
n-grams, and Gumbel noise added to the weights makes taking the highest scores a draw without
replacement in proportion to the weights' exponentials.

Words never cross line feeds, so the corpus is counted by lines: each distinct line is taken
apart once and multiplied by its occurrences, and only the n-grams that reach from one line
into the next are counted text by text.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.numbering import number_rows
from ..session import checkpoint_root
from .arrays import LOWER, spans_column, text_blocks, token_spans

BUCKETS = 10_000
MOST_WORDS = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024


def ngram_buckets(data: np.ndarray, offsets: np.ndarray, most_words: int, buckets: int, across: bool = False):
    """Bucket and text number of each run of up to ``most_words`` words, and the words per text.

    Words are runs of letters and digits, A to Z in lower case. A bucket is the CRC-32 of the
    run's words, joined by a space, modulo ``buckets``. With ``across`` only runs that reach
    over a line feed are given.
    """
    starts, ends, owner, kinds = token_spans(data, offsets)
    starts, ends, owner = starts[kinds == 1], ends[kinds == 1], owner[kinds == 1]
    n_words = np.bincount(owner, minlength=len(offsets) - 1)
    words = spans_column(LOWER[data], starts, ends).dictionary_encode()
    codes, texts = np.asarray(words.indices).astype(np.int64), words.dictionary.to_pylist()
    line = np.searchsorted(np.flatnonzero(data == 10), starts) if across else None
    runs, hashes = codes, np.array([crc32(w) for w in texts], np.int64)
    found, owners = [], []
    for n in range(1, most_words + 1):
        if n > 1:
            # A run is named by the run without its last word and that word.
            pairs, runs = np.unique(runs[:-1] * len(texts) + codes[n - 1:], return_inverse=True)
            hashes = np.array([crc32(b" " + texts[p % len(texts)], int(hashes[p // len(texts)])) for p in pairs.tolist()],
                              np.int64)
        there = owner[:len(runs)] == owner[n - 1:]
        if across:
            there &= line[:len(runs)] != line[n - 1:]
        found.append((hashes % buckets)[runs[there]])
        owners.append(owner[:len(runs)][there])
        if len(runs) < 2:
            break
    return np.concatenate(found), np.concatenate(owners), n_words


def _counts(most_words: int, buckets: int, across: bool):
    """Sum of n-grams per bucket over rows of ``(text, occurrences)``."""
    def run(batches):
        import pyarrow as pa
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            times = np.asarray(batch.column(1))
            for first, data, offsets in text_blocks(batch.column(0)):
                bucket, owner, _ = ngram_buckets(data, offsets, most_words, buckets, across)
                np.add.at(total, bucket, times[first:][owner])
        there = np.flatnonzero(total)
        yield pa.record_batch([pa.array(there), pa.array(total[there])], ["bucket", "n"])
    return run


def bucket_counts(texts: DataFrame, text_column: str = "text", most_words: int = MOST_WORDS,
                  buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all ``texts``; NULL texts have no words."""
    texts = texts.select(F.col(text_column).alias("text")).filter("text IS NOT NULL")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    counts = lines.mapInArrow(_counts(most_words, buckets, False), "bucket long, n long")
    if most_words > 1:
        counts = counts.unionByName(texts.select("text", F.lit(1).cast("long").alias("n"))
                                    .mapInArrow(_counts(most_words, buckets, True), "bucket long, n long"))
    rows = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # one row per bucket at most
    total = np.zeros(buckets, np.int64)
    total[np.asarray(rows.column("bucket"))] = np.asarray(rows.column("n"))
    return total


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of its smoothed share in the target over that in the corpus."""
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text",
                    most_words: int = MOST_WORDS) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` per row of ``docs``; texts without words weigh 0."""
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                n = len(offsets) - 1
                bucket, owner, n_words = ngram_buckets(data, offsets, most_words, len(gains))
                weight = np.zeros(n, np.int64)
                np.add.at(weight, owner, gains[bucket])
                yield pa.record_batch([batch.column(0).slice(first, n), pa.array(n_words),
                                       pa.array(np.bincount(owner, minlength=n)), pa.array(weight)],
                                      ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col(text_column)).mapInArrow(
        run, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample_documents(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       target_column: str = "text", percent: int = PERCENT, least_words: int = LEAST_WORDS,
                       most_words: int = MOST_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` per row of ``docs``.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn,
    rounded down: those of highest score, ties to the smaller id. ``rank`` counts them from 1
    and is NULL for the others. The noise of a document depends on ``seed`` and its id alone,
    so reruns agree. Rows without an id share one noise and come last among ties; repeated rows
    are drawn each for itself. An empty ``target`` gives every bucket about the same share.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(target, target_column, most_words, buckets),
                         bucket_counts(docs, text_column, most_words, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    usable = F.col("n_words") >= least_words
    scored = (weigh_documents(docs, gains, id_column, text_column, most_words)
              .withColumn("score", F.col("weight") + noise)
              .orderBy(F.desc(usable), F.desc("score"), F.asc_nulls_last("doc_id")).checkpoint())
    drawn = scored.filter(usable).count() * percent // 100
    return number_rows(scored, "place").select(
        "doc_id", "n_words", "n_features", "weight", "score",
        F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
