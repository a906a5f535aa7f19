"""Toxic texts and the sentences at fault, learned from labels of whole documents.

This is multiple-instance learning: a sentence has a probability of being toxic, and a
document is toxic if any of its sentences is (noisy-or). Only documents carry labels; the
sentence model is whatever makes the combined probabilities fit them.

A sentence is known by its words and their beginnings, which catch inflected and compound
forms. First, the features that are clearly more common in toxic documents are found by
counts; the model then weighs those. Sentences without any of them count as clean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .arrays import LOWER, Powers, prefix_sums, span_hashes, text_blocks, token_spans

FEATURE_BITS = 20
PREFIXES = (4, 5, 6)
TOXIC_SCORE = 0.3
LEAST_Z = 5.0
LEAST_TEXTS = 5
LEAST_LIFT = 3.0  # long texts hold more of every word and are toxic more often
STOPS = np.isin(np.arange(256), list(b".!?\n"))


def features(data: np.ndarray, offsets: np.ndarray, powers: Powers, bits: int = FEATURE_BITS):
    """``(feature, start, text)`` of each word and of each longer word's beginnings."""
    starts, ends, owner, kinds = token_spans(data, offsets)
    word = kinds == 1
    starts, ends, owner = starts[word], ends[word], owner[word]
    sums = prefix_sums(LOWER[data], powers)
    found = [(span_hashes(sums, starts, ends, powers), starts, owner)]
    for size in PREFIXES:
        longer = ends - starts > size
        found.append((span_hashes(sums, starts[longer], starts[longer] + size, powers) + np.uint64(size),
                      starts[longer], owner[longer]))
    hashes, starts, owner = (np.concatenate(x) for x in zip(*found, strict=True))
    return (hashes >> np.uint64(64 - bits)).astype(np.int64), starts, owner


@dataclass
class ToxicityModel:
    """Weights of known features; ``leak`` is the chance that a document without any is toxic."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def sentence_scores(self, feature: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
        total = np.bincount(sentence, self.weights[feature], n) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _counts(bits: int):
    """Number of toxic and of other texts that have each feature."""
    def run(batches):
        import pyarrow as pa
        powers, held = Powers(), np.zeros((2, 1 << bits), np.int64)
        for batch in batches:
            labels = np.asarray(batch.column("label"))
            for first, data, offsets in text_blocks(batch.column("text")):
                feature, _, owner = features(data, offsets, powers, bits)
                once = np.unique((owner << bits) | feature)
                toxic = labels[first + (once >> bits)] == 1
                for row in (0, 1):
                    held[row] += np.bincount(once[toxic == bool(row)] & ((1 << bits) - 1), minlength=1 << bits)
        there = np.flatnonzero(held.sum(0))
        yield pa.record_batch([pa.array(there), pa.array(held[0][there]), pa.array(held[1][there])],
                              ["feature", "clean", "toxic"])
    return run


def _evidence(known: np.ndarray, bits: int):
    """Per text its label and, for each sentence with known features, those features."""
    def run(batches):
        import pyarrow as pa
        powers = Powers()
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                feature, owner, sentence, _ = _known(data, offsets, powers, known, bits)
                limits = np.searchsorted(owner, np.arange(len(offsets)))
                lists = [pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), pa.array(x))
                         for x in (feature, sentence)]
                yield pa.record_batch([batch.column("label").slice(first, len(offsets) - 1), *lists],
                                      ["label", "features", "sentences"])
    return run


def _known(data, offsets, powers, known, bits):
    """Distinct ``(feature, text, sentence)`` rows in text order, with a byte inside each sentence."""
    feature, starts, owner = features(data, offsets, powers, bits)
    place = np.searchsorted(known, feature)
    place[place == len(known)] = 0
    hit = known[place] == feature if len(known) else np.zeros(len(feature), bool)
    feature, starts, owner = place[hit], starts[hit], owner[hit]
    sentence = np.cumsum(STOPS[data])[starts] if len(starts) else starts
    _, first = np.unique(np.stack([owner, sentence, feature]), axis=1, return_index=True)
    return feature[first], owner[first], sentence[first], starts[first]


def fit_toxicity(texts: DataFrame, bits: int = FEATURE_BITS) -> ToxicityModel:
    """Learn from rows of ``(text, label)``, a bounded number of them (see ``labelled_texts``).

    Without labels of both kinds every score is the share of toxic labels, or 0.
    """
    checkpoint_root(texts.sparkSession)
    texts = texts.select(F.coalesce("text", F.lit("")).alias("text"), "label").checkpoint()
    n_clean, n_toxic = (x or 0 for x in texts.agg(F.sum(F.expr("int(label = 0)")),
                                                  F.sum(F.expr("int(label = 1)"))).first())
    if not n_clean or not n_toxic:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0, float(bool(n_toxic)))
    # At most one row per feature reaches the driver: those whose share among toxic texts
    # exceeds that among the others by LEAST_Z standard errors and LEAST_LIFT times.
    both = (F.col("clean") + F.col("toxic")) / F.lit(n_clean + n_toxic)
    gap = F.col("toxic") / F.lit(n_toxic) - F.col("clean") / F.lit(n_clean)
    clear = gap > LEAST_Z * F.sqrt(both * (1 - both) * F.lit(1 / n_clean + 1 / n_toxic))
    known = (texts.mapInArrow(_counts(bits), "feature long, clean long, toxic long").groupBy("feature")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .filter(clear & (F.col("toxic") >= LEAST_TEXTS)
                     & (F.col("toxic") / F.lit(n_toxic) >= LEAST_LIFT * F.col("clean") / F.lit(n_clean))).select("feature").toArrow().column(0))
    known = np.sort(np.asarray(known))
    rows = texts.mapInArrow(_evidence(known, bits), "label int, features array<long>, sentences array<long>").toArrow()
    label = np.asarray(rows.column("label"), np.float64)
    lists = rows.column("features").combine_chunks()
    owner = np.repeat(np.arange(len(label)), np.asarray(lists.value_lengths()))
    feature = np.asarray(lists.flatten())
    _, sentence = np.unique(np.stack([owner, np.asarray(rows.column("sentences").combine_chunks().flatten())]),
                            axis=1, return_inverse=True)
    return _fit(label, feature, sentence.ravel(), owner, known)


def _fit(label, feature, sentence, owner, known, steps: int = 400, rate: float = 0.05,
         decay: float = 1e-4) -> ToxicityModel:
    """Most likely noisy-or model, by Adam over all documents at once."""
    n = int(sentence.max()) + 1 if len(sentence) else 0
    text_of = np.zeros(n, np.int64)
    text_of[sentence] = owner
    bare = np.bincount(owner, minlength=len(label)) == 0
    leak = float(np.clip(label[bare].mean() if bare.any() else 0.0, 1e-4, 1 - 1e-4))
    values = np.append(np.full(len(known), 1.0), -2.0)
    mean, square = np.zeros(len(values)), np.zeros(len(values))
    for step in range(1, steps + 1):
        model = ToxicityModel(known, values[:-1], values[-1], leak)
        p = np.clip(model.sentence_scores(feature, sentence, n), 1e-9, 1 - 1e-9)
        clean = np.exp(np.bincount(text_of, np.log1p(-p), len(label))) * (1 - leak)
        # d loss / d (sentence's total): p for clean texts, -p * clean / toxic for toxic ones.
        slope = p * np.where(label == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)[text_of] / len(label)
        grad = np.append(np.bincount(feature, slope[sentence], len(known)), slope.sum()) + decay * values
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad ** 2
        values = values - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(known, values[:-1], float(values[-1]), leak)


def _judged(model: ToxicityModel, data: np.ndarray, offsets: np.ndarray, powers: Powers, bits: int):
    """Each text's score, and the text, a byte within, and the score of sentences with evidence."""
    feature, owner, sentence, inside = _known(data, offsets, powers, model.features, bits)
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (sentence[1:] != sentence[:-1])
    owner, inside, number = owner[new], inside[new], np.cumsum(new) - 1
    p = model.sentence_scores(feature, number, len(owner))
    clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), len(offsets) - 1)) * (1 - model.leak)
    return 1 - clean, owner, inside, p


def _located(data: np.ndarray, offsets: np.ndarray, owner: np.ndarray, inside: np.ndarray):
    """Start and end, in code points of their texts, of the sentences around the bytes ``inside``."""
    stops = np.flatnonzero(STOPS[data]) + 1
    limits = np.concatenate([[0], stops, [len(data)]])
    after = np.searchsorted(stops, inside, "right") + 1
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    first = characters[offsets[owner]]
    return (characters[np.maximum(limits[after - 1], offsets[owner])] - first,
            characters[np.minimum(limits[after], offsets[owner + 1])] - first)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text",
                   bits: int = FEATURE_BITS, least_sentence: float = 0.3) -> DataFrame:
    """``(doc_id, score, sentences)`` for every row of ``docs``.

    ``score`` is the probability that the text is toxic; ``sentences`` locates those of at
    least ``least_sentence``, as ``(start, end, score)`` in code points. NULL and empty texts
    get the model's ``leak``. Ids may be NULL or repeated; other columns are ignored.
    """
    def run(batches):
        import pyarrow as pa
        powers = Powers()
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                n = len(offsets) - 1
                scores, owner, inside, p = _judged(model, data, offsets, powers, bits)
                found, bad = [[] for _ in range(n)], p >= least_sentence
                places = _located(data, offsets, owner[bad], inside[bad])
                for text, start, end, score in zip(*(x.tolist() for x in (owner[bad], *places, p[bad])), strict=True):
                    found[text].append({"start": start, "end": end, "score": score})
                one = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
                yield pa.record_batch([batch.column(0).slice(first, n), pa.array(scores),
                                       pa.array(found, pa.list_(one))], ["doc_id", "score", "sentences"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col(text_column)).mapInArrow(
        run, f"doc_id {kind}, score double, sentences array<struct<start: long, end: long, score: double>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, most: float = TOXIC_SCORE, text_column: str = "text",
               bits: int = FEATURE_BITS) -> DataFrame:
    """``docs`` without the rows whose text scores ``most`` or higher; all columns stay."""
    place = docs.columns.index(text_column)

    def run(batches):
        import pyarrow as pa
        powers = Powers()
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(place)):
                scores = _judged(model, data, offsets, powers, bits)[0]
                yield batch.slice(first, len(scores)).filter(pa.array(scores < most))

    return docs.mapInArrow(run, docs.schema)
