"""Keep or drop texts by rules of form and by their likeness to a trusted sample.

The rules count words, symbols, repeated lines and repeated runs of words. The likeness is
a log-likelihood ratio of hashed word n-grams between the trusted texts and the whole
corpus, divided by the number of n-grams, so long and short texts are held to one bound.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import (LOWER, Powers, mix, per_text, prefix_sums, span_hashes, text_blocks, token_spans, window_hashes,
                     word_spans)

BUCKET_BITS = 16
LEAST_RATIO = -0.15
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30


def ngram_buckets(data: np.ndarray, offsets: np.ndarray, powers: Powers, bits: int = BUCKET_BITS):
    """Bucket and text number of each token and each pair of neighbouring tokens.

    Tokens are runs of letters, in lower case, or of marks; runs of capitals and a token that
    follows itself count as further tokens.
    """
    starts, ends, owner, kinds = token_spans(data, offsets)
    words = span_hashes(prefix_sums(LOWER[data], powers), starts, ends, powers)
    pairs = window_hashes(words, 2)
    together = owner[1:] == owner[:-1]
    again = np.flatnonzero(together & (words[1:] == words[:-1])) + 1
    capitals = np.concatenate([[0], np.cumsum(LOWER[data] != data)])
    loud = np.flatnonzero((kinds == 1) & (ends - starts > 1) & (capitals[ends] - capitals[starts] == ends - starts))
    hashes = np.concatenate([words, pairs[together], np.full(len(again), mix(np.array([1], np.uint64))[0]),
                             np.full(len(loud), mix(np.array([2], np.uint64))[0])])
    return ((hashes >> np.uint64(64 - bits)).astype(np.int64),
            np.concatenate([owner, owner[1:][together], owner[again], owner[loud]]))


def bucket_counts(texts: DataFrame, text_column: str = "text", bits: int = BUCKET_BITS) -> np.ndarray:
    """How often each n-gram bucket occurs in all ``texts``."""
    def run(batches):
        import pyarrow as pa
        powers, counts = Powers(), np.zeros(1 << bits, np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                counts += np.bincount(ngram_buckets(data, offsets, powers, bits)[0], minlength=1 << bits)
        there = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(there), pa.array(counts[there])], ["bucket", "n"])

    rows = (texts.select(text_column).mapInArrow(run, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())  # one row per bucket at most
    counts = np.zeros(1 << bits, np.int64)
    counts[np.asarray(rows.column("bucket"))] = np.asarray(rows.column("n"))
    return counts


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log of each bucket's share in the trusted texts over that in the corpus.

    As many trusted n-grams as there are buckets are added in the corpus's proportions, so
    buckets without evidence are near 0.
    """
    share = (corpus + 1) / (corpus.sum() + len(corpus))
    return np.log((trusted + len(corpus) * share) / (trusted.sum() + len(corpus)) / share)


def _repeated_lines(lines, owners, n):
    """Lines with a word that equal an earlier line of their text."""
    keys = mix(lines + owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return per_text(owners[again], n)


def form_counts(data: np.ndarray, offsets: np.ndarray, powers: Powers, size: int = REPEAT_WORDS) -> list[np.ndarray]:
    """Per text: words, characters in them, symbols, repeated lines, words in repeated runs of ``size``."""
    n = len(offsets) - 1
    starts, ends, owner = word_spans(data, offsets)
    sums = prefix_sums(data, powers)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])[offsets]
    feeds = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], feeds + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_owner = np.searchsorted(offsets, line_starts, "right") - 1
    line_ends = np.minimum(np.append(feeds, len(data))[np.searchsorted(feeds, line_starts)], offsets[line_owner + 1])
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines, line_owner = span_hashes(sums, line_starts[filled], line_ends[filled], powers), line_owner[filled]
    # A run is named by its words and its text, so equal runs of other texts do not count.
    runs = window_hashes(span_hashes(sums, starts, ends, powers), size)
    whole = np.flatnonzero(owner[:len(runs)] == owner[size - 1:]) if len(runs) else np.zeros(0, np.int64)
    keys = mix(runs[whole] + owner[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[1:] == keys[:-1]
    repeated = whole[order[same[1:] | same[:-1]]]
    cover = np.zeros(len(owner) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + size, -1)
    return [per_text(owner, n), per_text(owner, n, (characters[ends] - characters[starts]).astype(np.float64)),
            np.diff(symbols), _repeated_lines(lines, line_owner, n),
            per_text(owner[np.cumsum(cover)[:-1] > 0], n)]


def judge_quality(docs: DataFrame, ratios: np.ndarray, id_column: str = "doc_id", text_column: str = "text",
                  least_ratio: float = LEAST_RATIO, bits: int = BUCKET_BITS) -> DataFrame:
    """One row per row of ``docs`` with its counts, ``base_failed``, ``likeness`` and ``kept``.

    ``base_failed`` marks texts of under 20 words or with over 30 % of their words in runs of
    eight that occur twice or more in the text. ``kept`` is true for the others if their
    ``likeness``, the mean of ``ratios`` over their n-grams, is at least ``least_ratio``. NULL
    and empty texts have zero counts and fail. Ids may be NULL or repeated.
    """
    def run(batches):
        import pyarrow as pa
        powers = Powers()
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                n = len(offsets) - 1
                counts = form_counts(data, offsets, powers)
                bucket, owner = ngram_buckets(data, offsets, powers, bits)
                likeness = np.bincount(owner, ratios[bucket], n) / np.maximum(np.bincount(owner, minlength=n), 1)
                failed = (counts[0] < LEAST_WORDS) | (100 * counts[4] > MOST_REPEATED_PERCENT * counts[0])
                yield pa.record_batch(
                    [batch.column(0).slice(first, n), *map(pa.array, counts), pa.array(failed), pa.array(likeness),
                     pa.array(~failed & (likeness >= least_ratio))],
                    ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                     "likeness", "kept"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col(text_column)).mapInArrow(
        run, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "base_failed boolean, likeness double, kept boolean")
