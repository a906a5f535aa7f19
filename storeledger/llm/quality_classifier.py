"""Text quality from pooled random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector. A word's meaning vector is the sum of
the index vectors of its neighbours over the whole corpus, counted in one pass without
building a co-occurrence table. Words are hashed to a fixed number of slots, so the table of
vectors has a fixed size. A document is the mean and the spread of its words' vectors. A network
with one hidden layer, fitted in numpy on a bounded number of labelled documents, scores it,
and a temperature fitted on documents left aside turns the score into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import LOWER, Powers, prefix_sums, span_hashes, text_blocks, token_spans

SLOT_BITS = 13
WIDTH = 48
REACH = 2
CAPITALS, AGAIN = 0, 1  # slots of the two marks below


def word_slots(data: np.ndarray, offsets: np.ndarray, powers: Powers, bits: int = SLOT_BITS):
    """Slot and text number of each word, in text order.

    Words are runs of letters, in lower case, and runs of marks. A word in capitals and a
    word that repeats the one before are followed by a mark of their own, as if it were a word.
    """
    starts, ends, owner, kinds = token_spans(data, offsets)
    words = span_hashes(prefix_sums(LOWER[data], powers), starts, ends, powers)
    capitals = np.concatenate([[0], np.cumsum(LOWER[data] != data)])
    loud = np.flatnonzero((kinds == 1) & (ends - starts > 1) & (capitals[ends] - capitals[starts] == ends - starts))
    again = np.flatnonzero((owner[1:] == owner[:-1]) & (words[1:] == words[:-1])) + 1
    slots = (words >> np.uint64(64 - bits)).astype(np.int64)
    at = np.concatenate([loud, again]) + 1
    marks = np.concatenate([np.full(len(loud), CAPITALS), np.full(len(again), AGAIN)])
    return np.insert(slots, at, marks), np.insert(owner, at, owner[at - 1])


def index_vectors(bits: int = SLOT_BITS, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Two places and their signs for each slot: its sparse random index vector."""
    rng = np.random.default_rng(5)
    return rng.integers(0, width, (1 << bits, 2)), rng.choice([-1.0, 1.0], (1 << bits, 2))


def word_vectors(texts: DataFrame, text_column: str = "text", bits: int = SLOT_BITS, width: int = WIDTH) -> np.ndarray:
    """One unit vector per slot, from all ``texts``, weighted down for very frequent words.

    Each task sends its sums once, as one row per slot.
    """
    def run(batches):
        import pyarrow as pa
        powers, (places, signs) = Powers(), index_vectors(bits, width)
        sums, count = np.zeros((1 << bits) * width), np.zeros(1 << bits, np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                slots, owner = word_slots(data, offsets, powers, bits)
                count += np.bincount(slots, minlength=1 << bits)
                for step in range(1, REACH + 1):
                    near = owner[step:] == owner[:-step]
                    left, right = slots[:-step][near], slots[step:][near]
                    for word, other in ((left, right), (right, left)):
                        for i in (0, 1):
                            sums += np.bincount(word * width + places[other, i], signs[other, i], len(sums))
        there = np.flatnonzero(count)
        vectors = pa.FixedSizeListArray.from_arrays(pa.array(sums.reshape(-1, width)[there].ravel()), width)
        yield pa.record_batch([pa.array(there), pa.array(count[there]), vectors.cast(pa.list_(pa.float64()))],
                              ["slot", "n", "vector"])

    parts = texts.select(text_column).mapInArrow(run, "slot long, n long, vector array<double>")
    rows = parts.groupBy("slot").agg(F.sum("n").alias("n"), F.array(
        *[F.sum(F.get("vector", F.lit(i))) for i in range(width)]).alias("vector")).toPandas()
    vectors, count = np.zeros((1 << bits, width)), np.zeros(1 << bits)
    if len(rows):
        vectors[rows["slot"]], count[rows["slot"]] = np.stack(rows["vector"]), rows["n"]
    length = np.sqrt((vectors ** 2).sum(1, keepdims=True))
    share = count / max(1.0, count.sum())
    return (vectors / np.maximum(length, 1e-9) * (1e-2 / (1e-2 + share))[:, None]).astype(np.float32)


def pooled(vectors: np.ndarray, slots: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Per text the mean vector, the spread in each direction, and how many words were pooled."""
    counts = np.bincount(owner, minlength=n)
    out = np.zeros((n, 2 * vectors.shape[1] + 1), np.float32)
    present = np.flatnonzero(counts)
    if len(present):
        first = np.searchsorted(owner, present)
        rows = vectors[slots]
        mean = np.add.reduceat(rows, first) / counts[present, None]
        out[present, :vectors.shape[1]] = mean
        out[present, vectors.shape[1]:-1] = np.sqrt(np.maximum(
            np.add.reduceat(rows * rows, first) / counts[present, None] - mean ** 2, 0))
    out[:, -1] = np.log1p(counts)
    return out


@dataclass
class QualityModel:
    """Word vectors, the scaling of pooled vectors, the network's weights and its temperature."""

    vectors: np.ndarray
    middle: np.ndarray
    scale: np.ndarray
    layers: tuple
    temperature: float

    def score(self, pools: np.ndarray) -> np.ndarray:
        x = (pools - self.middle) / self.scale
        return 1 / (1 + np.exp(-np.clip(_forward(self.layers, x)[1] / self.temperature, -30, 30)))


def _forward(layers: tuple, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    a, b, c, d = layers
    hidden = np.tanh(x @ a + b)
    return hidden, hidden @ c + d[0]


def fit_network(vectors: np.ndarray, pools: np.ndarray, label: np.ndarray, hidden: int = 32, epochs: int = 60,
                rate: float = 3e-3, decay: float = 1e-4) -> QualityModel:
    """Fit on four fifths of the rows by Adam, and the temperature on the rest."""
    middle, scale = pools.mean(0), pools.std(0) + 1e-3
    x, y = (pools - middle) / scale, label.astype(np.float64)
    rng = np.random.default_rng(3)
    order = rng.permutation(len(x))
    aside, used = order[::5], np.setdiff1d(order, order[::5])
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
              rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    mean, square, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(epochs):
        rng.shuffle(used)
        for at in range(0, len(used), 128):
            rows = used[at:at + 128]
            inner, logit = _forward(tuple(layers), x[rows])
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[rows]) / len(rows)
            back = error[:, None] * layers[2] * (1 - inner ** 2)
            step += 1
            for i, grad in enumerate((x[rows].T @ back, back.sum(0), inner.T @ error, error.sum(keepdims=True))):
                grad = grad + decay * layers[i]
                mean[i] = 0.9 * mean[i] + 0.1 * grad
                square[i] = 0.999 * square[i] + 0.001 * grad ** 2
                layers[i] = layers[i] - rate * (mean[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    logit = _forward(tuple(layers), x[aside])[1]

    def loss(temperature: float) -> float:
        return float(np.logaddexp(0, np.where(y[aside] == 1, -logit, logit) / temperature).mean())

    return QualityModel(vectors, middle, scale, tuple(layers), min(np.geomspace(0.25, 8, 61), key=loss))


def _pools(vectors: np.ndarray, batch_column, bits: int):
    powers = Powers()
    for first, data, offsets in text_blocks(batch_column):
        slots, owner = word_slots(data, offsets, powers, bits)
        yield first, pooled(vectors, slots, owner, len(offsets) - 1)


def fit_quality(docs: DataFrame, labelled: DataFrame, text_column: str = "text", bits: int = SLOT_BITS,
                width: int = WIDTH) -> QualityModel:
    """Word vectors from all ``docs``; the network from ``labelled`` rows of ``(text, label)``.

    The labelled rows are gathered as vectors, so their number must be bounded (see
    ``labelled_texts``). With fewer than ten of them, or one kind only, every score is the
    share of label 1, or one half without any.
    """
    vectors = word_vectors(docs, text_column, bits, width)

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            for first, pools in _pools(vectors, batch.column("text"), bits):
                values = pa.FixedSizeListArray.from_arrays(pa.array(pools.ravel()), pools.shape[1])
                yield pa.record_batch([batch.column("label").slice(first, len(pools)),
                                       values.cast(pa.list_(pa.float32()))], ["label", "pool"])

    rows = labelled.select("text", "label").mapInArrow(run, "label int, pool array<float>").toArrow()
    label = np.asarray(rows.column("label"))
    if len(label) < 10 or label.min() == label.max():
        share = np.clip(label.mean() if len(label) else 0.5, 1e-3, 1 - 1e-3)
        size = 2 * width + 1
        return QualityModel(vectors, np.zeros(size), np.ones(size), (
            np.zeros((size, 1)), np.zeros(1), np.zeros(1), np.array([np.log(share / (1 - share))])), 1.0)
    pools = np.asarray(rows.column("pool").combine_chunks().flatten()).reshape(len(label), -1)
    order = np.lexsort((*pools.T[:4], label))  # the rows' order depends on the tasks
    return fit_network(vectors, pools[order].astype(np.float64), label[order])


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text",
                  bits: int = SLOT_BITS) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: the probability of label 1.

    NULL and empty texts are scored as texts without words. Ids may be NULL or repeated;
    other columns are ignored.
    """
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            for first, pools in _pools(model.vectors, batch.column(1), bits):
                yield pa.record_batch([batch.column(0).slice(first, len(pools)), pa.array(model.score(pools))],
                                      ["doc_id", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col(text_column)).mapInArrow(run, f"doc_id {kind}, score double")
