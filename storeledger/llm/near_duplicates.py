"""Near-duplicate texts: an n-gram Jaccard join by MinHash bands, checked on full sets.

1. Each text's word n-grams are hashed, and the smallest hashes under many orders are
   cut into bands. Texts that share a band meet in its bucket. Band and row counts follow
   from the wanted recall at the threshold.
2. Equal texts count as one node from here on. A bucket ties its nodes to the smallest
   one, so its edges grow with its size, not with the square; connected nodes form a
   candidate cluster.
3. The n-gram sets of each cluster are compared in full. Clusters are cut into blocks of
   bounded size and every pair of blocks is one group of rows, so no task gets more than
   two blocks, however large the cluster is.
4. A pair of blocks returns each node's number of links and a spanning forest of them,
   never the pairs. The forests, joined up, give the classes.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import smallest_in_component
from ..session import checkpoint_root
from .arrays import (Powers, mix, prefix_sums, random_words, span_hashes, text_blocks, window_hashes,
                     word_spans)

NGRAM_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
BLOCK_NGRAMS = 400_000
BLOCK_TEXTS = 2_000  # a pair of blocks is compared in a matrix of texts by texts


def choose_bands(threshold: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """``(bands, rows)`` with the most rows a band that still reach ``recall`` at ``threshold``."""
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-threshold ** rows))
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def text_ngrams(data: np.ndarray, offsets: np.ndarray, size: int, powers: Powers):
    """Hashes of all word n-grams and the text number of each, in text order.

    A text with fewer than ``size`` words has one n-gram of all its words; one without
    words has none.
    """
    starts, ends, owner = word_spans(data, offsets)
    words = span_hashes(prefix_sums(data, powers), starts, ends, powers)
    grams = window_hashes(words, size)
    whole = owner[:len(grams)] == owner[size - 1:] if len(grams) else np.zeros(0, bool)
    grams, owners = grams[whole], owner[:len(grams)][whole]
    counts = np.bincount(owner, minlength=len(offsets) - 1)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = np.searchsorted(owner, short)
        sums = np.zeros(len(short), np.uint64)
        for i, factor in enumerate(random_words(11, size - 1)):
            there = counts[short] > i
            sums[there] += words[first[there] + i] * factor
        grams, owners = np.concatenate([grams, mix(sums)]), np.concatenate([owners, short])
        order = np.argsort(owners, kind="stable")
        grams, owners = grams[order], owners[order]
    return grams, owners


def _band_rows(bands: int, rows: int, size: int):
    """Per text: its node and one hash per band (none for a text without words)."""
    def run(batches):
        import pyarrow as pa
        powers, factors = Powers(), random_words(3, bands * rows)
        for batch in batches:
            text, node, doc = batch.column("text"), batch.column("node"), batch.column("doc_id")
            for first, data, offsets in text_blocks(text):
                grams, owners = text_ngrams(data, offsets, size, powers)
                present, at = np.unique(owners, return_index=True)
                if not len(present):
                    continue
                hashes = np.zeros((len(present), bands), np.uint64)
                for i, factor in enumerate(factors):
                    least = np.minimum.reduceat(grams * factor, at)
                    hashes[:, i // rows] = mix(hashes[:, i // rows] + least + np.uint64(i))
                hashes = hashes.astype(np.int64).ravel()
                yield pa.record_batch(
                    [node.take(pa.array(first + present)), doc.take(pa.array(first + present)), pa.array(np.diff(np.append(at, len(grams)))),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, len(hashes) + 1, bands, dtype=np.int32)),
                                              pa.array(hashes))], ["node", "doc_id", "n_grams", "bands"])
    return run


def _sets(size: int):
    def run(batches):
        import pyarrow as pa
        powers = Powers()
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                grams, owners = text_ngrams(data, offsets, size, powers)
                limits = np.searchsorted(owners, np.arange(len(offsets)))
                rows = batch.slice(first, len(offsets) - 1)
                grams = [np.unique(grams[a:b]).tobytes() for a, b in zip(limits[:-1], limits[1:], strict=True)]
                yield pa.record_batch([*(rows.column(c) for c in ("cluster", "node", "copies", "block", "blocks")),
                                       pa.array(grams, pa.binary())],
                                      ["cluster", "node", "copies", "block", "blocks", "grams"])
    return run


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common n-grams for every pair of sets."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, gram, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    everywhere = int((held == n).sum())
    useful = (held > 1) & (held < n)
    number = np.cumsum(useful) - 1
    there = useful[gram]
    gram, owner = number[gram[there]], owner[there]
    order = np.argsort(gram, kind="stable")
    gram, owner = gram[order], owner[order]
    shared = np.full((n, n), everywhere, np.float32)
    # Whole numbers below 2^24 are exact in single precision.
    for first in range(0, int(useful.sum()), 4096):
        a, b = np.searchsorted(gram, [first, first + 4096])
        held_by = np.zeros((n, min(4096, int(useful.sum()) - first)), np.float32)
        held_by[owner[a:b], gram[a:b] - first] = 1
        shared += held_by @ held_by.T
    return shared


def _forest(links: np.ndarray) -> list[tuple[int, int]]:
    """Edges that join each connected set of rows of a boolean matrix to one tree."""
    left, edges = np.ones(len(links), bool), []
    for root in range(len(links)):
        if not left[root]:
            continue
        left[root] = False
        front = [root]
        while front:
            at = front.pop()
            new = np.flatnonzero(links[at] & left)
            left[new] = False
            edges += [(at, int(x)) for x in new]
            front += new.tolist()
    return edges


def _compare(threshold: float):
    def run(table):
        import pyarrow as pa
        table = table.sort_by([("side", "ascending"), ("node", "ascending")])
        sets = [np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()]
        node, copies = table.column("node").combine_chunks(), np.asarray(table.column("copies"))
        side = np.asarray(table.column("side"))
        sizes = np.array([len(s) for s in sets], np.float64)
        shared = _shared_counts(sets)
        links = shared >= threshold * (sizes[:, None] + sizes[None] - shared) - 1e-6
        np.fill_diagonal(links, False)
        if table.column("a")[0] != table.column("b")[0]:  # pairs within a block are its own group's
            links &= side[:, None] != side[None]
        n_links = links @ copies
        edges = np.array(_forest(links), np.int64).reshape(-1, 2)
        other = pa.concat_arrays([node.take(pa.array(edges[:, 1])), pa.nulls(len(node), node.type)])
        return pa.table([pa.concat_arrays([node.take(pa.array(edges[:, 0])), node]), other,
                         pa.array(np.concatenate([np.zeros(len(edges), np.int64), n_links.astype(np.int64)]))],
                        ["node", "other", "n_links"])
    return run


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Ids and texts with the keys that name a text (``node``) and one of its documents (``pick``)."""
    return docs.select(F.col(id_column).alias("doc_id"), F.unhex(F.md5(F.col(text_column))).alias("node"),
                       F.xxhash64(F.col(id_column)).alias("pick"), F.col(text_column).alias("text"))


def _linked_nodes(texts: DataFrame, threshold: float, ngram_words: int, recall: float, block_ngrams: int) -> DataFrame:
    """Every distinct text with words: ``(node, doc_id, copies, class, n_links)``."""
    checkpoint_root(texts.sparkSession)
    bands, rows = choose_bands(threshold, recall)
    kind = texts.schema["doc_id"].dataType.simpleString()
    members = (texts.select("node", "doc_id", "text")
               .mapInArrow(_band_rows(bands, rows, ngram_words),
                           f"node binary, doc_id {kind}, n_grams long, bands array<long>")
               .groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("doc_id"),
                                    F.max("n_grams").alias("n_grams"), F.first("bands").alias("bands")).checkpoint())
    buckets = members.select("node", F.posexplode("bands").alias("band", "hash"))
    least = (buckets.groupBy("band", "hash").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("n"))
             .filter("n > 1").drop("n"))
    clusters = smallest_in_component(
        buckets.join(least, ["band", "hash"]).select("node", "least"), "node", "least").checkpoint()

    # A cluster's nodes are dealt to its blocks by hash, so that each holds at most near
    # block_ngrams n-grams and BLOCK_TEXTS texts.
    clusters = clusters.join(members.select("node", "doc_id", "n_grams", "copies"), "node")
    sizes = clusters.groupBy("component").agg(F.ceil(F.greatest(
        F.sum("n_grams") / block_ngrams, F.count(F.lit(1)) / BLOCK_TEXTS)).cast("int").alias("blocks"))
    placed = (clusters.join(sizes, "component")
              .select(F.col("component").alias("cluster"), "node", F.xxhash64("doc_id").alias("pick"), "copies", "blocks",
                      F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")))
    sets = (texts.select("node", "pick", "text").join(placed, ["node", "pick"]).dropDuplicates(["node", "pick"])
            .select("cluster", "node", "copies", "block", "blocks", "text")
            .mapInArrow(_sets(ngram_words), "cluster binary, node binary, copies long, block int, blocks int, grams binary"))
    pairs = (sets.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("cluster", "node", "copies", "grams", F.least("block", "other").alias("a"),
                     F.greatest("block", "other").alias("b"), F.col("block").alias("side")))
    found = (pairs.groupBy("cluster", "a", "b")
             .applyInArrow(_compare(threshold), "node binary, other binary, n_links long").checkpoint())
    classes = smallest_in_component(found.filter("other is not null"), "node", "other")
    linked = found.filter("other is null").groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return (members.select("node", "doc_id", "copies").join(linked, "node", "left").join(classes, "node", "left")
            .select("node", "doc_id", "copies", F.coalesce("component", "node").alias("class"),
                    (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           threshold: float = THRESHOLD, ngram_words: int = NGRAM_WORDS, recall: float = RECALL,
                           block_ngrams: int = BLOCK_NGRAMS) -> DataFrame:
    """``(doc_id, text_key, class_id, class_size, n_links)``, one row per row of ``docs``.

    Two texts are linked when the Jaccard similarity of their word n-gram sets is at least
    ``threshold``; classes are the connected groups, named by their smallest id. ``n_links``
    counts the other rows a row is linked to, equal texts included. Texts of fewer than
    ``ngram_words`` words are one n-gram; NULL texts and texts without words are linked to
    nothing and have a NULL ``text_key`` and their own id as class. A NULL id is allowed; a
    class with NULL ids only has a NULL name. Other columns are ignored.
    """
    texts = _texts(docs, id_column, text_column)
    nodes = _linked_nodes(texts, threshold, ngram_words, recall, block_ngrams)
    named = nodes.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size"))
    # As a table of its own, so that adaptive execution can split the texts that very many rows share.
    nodes = nodes.join(named, "class").select("node", "class_id", "class_size", "n_links").checkpoint()
    return (texts.select("doc_id", "node").join(nodes, "node", "left")
            .select("doc_id", F.when(F.col("n_links").isNotNull(), F.hex("node")).alias("text_key"),
                    F.when(F.col("n_links").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("class_size", F.lit(1)).alias("class_size"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         threshold: float = THRESHOLD, ngram_words: int = NGRAM_WORDS, recall: float = RECALL,
                         block_ngrams: int = BLOCK_NGRAMS) -> DataFrame:
    """``docs`` with one row of each class of near duplicates, the one of the smallest id.

    Classes are those of ``near_duplicate_classes``; texts without words all stay.
    """
    nodes = _linked_nodes(_texts(docs, id_column, text_column), threshold, ngram_words, recall, block_ngrams)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")).alias("first")
    kept = (nodes.groupBy("class").agg(first)
            .select(F.struct(F.col("first")["node"], F.xxhash64("first.doc_id")).alias("__kept")))
    keyed = docs.withColumn("__key", F.struct(F.unhex(F.md5(F.col(text_column))), F.xxhash64(F.col(id_column))))
    wordless = ~F.coalesce(F.col(text_column).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return (keyed.join(kept, F.col("__key") == F.col("__kept")).dropDuplicates(["__key"]).drop("__key", "__kept")
            .union(docs.filter(wordless)))
