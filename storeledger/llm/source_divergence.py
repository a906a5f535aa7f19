"""Compare the words of a corpus's sources, language by language.

Each task counts its texts' terms with Arrow's own functions: texts are put in lower case,
split, dictionary-encoded and grouped by hash. The partial counts are added up and dealt to
shards of terms, each a table of terms by sources, from which the shard's part of the distance
between any two sources follows. Only the parts' sums are brought together.

Shares are whole numbers of a milliardth, so results do not depend on how the work is split.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .arrays import text_blocks

SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"  # all of ASCII but the letters
LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
SCALE = 1_000_000_000
SHARD_ROWS = 500_000
BLOCK_CELLS = 1 << 21


def _count_terms(batches):
    """Occurrences and documents of each (language, source, term); a group without terms has a NULL term."""
    import pyarrow as pa
    import pyarrow.compute as pc
    names = ["lang", "source", "term", "n", "documents"]
    for batch in batches:
        for first, _, offsets in text_blocks(batch.column(2)):
            rows = len(offsets) - 1
            groups = pa.table({name: pc.fill_null(batch.column(i).slice(first, rows), "").cast(pa.string())
                               for i, name in enumerate(names[:2])})
            lower = pc.ascii_lower(pc.fill_null(batch.column(2).slice(first, rows), ""))
            pieces = pc.split_pattern_regex(lower, SEPARATORS)
            terms, text = pieces.flatten(), pc.list_parent_indices(pieces)
            there = pc.not_equal(terms, "")
            terms, text = terms.filter(there).dictionary_encode(), text.filter(there)
            # One row per document and term, then one per group and term.
            found = (pa.table({"text": text, "code": terms.indices}).group_by(["text", "code"])
                     .aggregate([([], "count_all")]))
            found = pa.table({"lang": groups["lang"].take(found["text"]), "source": groups["source"].take(found["text"]),
                              "code": found["code"], "n": found["count_all"]})
            found = found.group_by(["lang", "source", "code"]).aggregate([("n", "sum"), ("n", "count")])
            counts = pa.table([found["lang"], found["source"], terms.dictionary.take(found["code"]), found["n_sum"],
                               found["n_count"]], names)
            seen = groups.group_by(["lang", "source"]).aggregate([])
            none = pa.array(np.zeros(len(seen), np.int64))
            seen = pa.table([seen["lang"], seen["source"], pa.nulls(len(seen), pa.string()), none, none], names)
            yield from pa.concat_tables([counts.select(names).cast(seen.schema), seen]).combine_chunks().to_batches()


def _share(n: Column | str, total: Column | str, terms: Column | str) -> Column:
    """Smoothed share of a term in milliardths, at least 1, in exact arithmetic."""
    def whole(c):
        return (F.col(c) if isinstance(c, str) else c).cast("decimal(20,0)")
    over, under = (whole(n) + SMOOTHING) * SCALE, whole(total) + whole(terms) * SMOOTHING
    return F.when(under > 0, F.call_function("div", over, under)).otherwise(0) + 1


def _distances(key, table):
    """Sum of differences over a shard's terms for every two sources.

    The shard holds each source once with a NULL term and the share of terms it lacks.
    """
    import pyarrow as pa
    term, source, share = (table[c].combine_chunks() for c in ("term", "source", "share"))
    base = term.is_null()
    names = source.filter(base)
    order = np.argsort(np.array(names.to_pylist(), object), kind="stable")
    names, default = names.take(pa.array(order)), np.asarray(share.filter(base))[order]
    there = np.asarray(term.is_valid())
    place = {name: i for i, name in enumerate(names.to_pylist())}
    coded = source.filter(pa.array(there)).dictionary_encode()
    rows = np.array([place[s] for s in coded.dictionary.to_pylist()], np.int64)[np.asarray(coded.indices)]
    columns = np.asarray(term.filter(pa.array(there)).dictionary_encode().indices).astype(np.int64)
    values = np.asarray(share)[there]
    by_term = np.argsort(columns, kind="stable")
    rows, columns, values = rows[by_term], columns[by_term], values[by_term]
    n_terms, total = int(columns[-1]) + 1 if len(columns) else 0, np.zeros((len(names), len(names)), np.int64)
    width = max(1, BLOCK_CELLS // len(names))
    for start in range(0, n_terms, width):
        end = min(start + width, n_terms)
        a, b = np.searchsorted(columns, [start, end])
        shares = np.repeat(default[:, None], end - start, 1)
        shares[rows[a:b], columns[a:b] - start] = values[a:b]
        for i in range(len(names) - 1):
            total[i, i + 1:] += np.abs(shares[i + 1:] - shares[i]).sum(1)
    left, right = np.triu_indices(len(names), 1)
    return pa.table([pa.array([key[0].as_py()] * len(left), pa.string()), names.take(pa.array(left)),
                           names.take(pa.array(right)), pa.array(total[left, right])], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                      source_column: str = "source", least_documents: int = LEAST_DOCUMENTS,
                      top_terms: int = TOP_TERMS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs from the others of its language.

    Terms are runs of letters, A to Z in lower case, found in at least ``least_documents``
    documents of the language. Rows of part ``pair`` name each other source of the language and
    the sum of differences between both sources' shares over all terms. Rows of part ``term``
    name up to ``top_terms`` terms that take a larger share of the source than of its language,
    and by how much. Ranks go by falling value, ties by item.

    NULL texts, languages and sources count as empty ones; a source without terms still takes
    part, and repeated rows count each. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    counts = (docs.select(*[F.col(c).cast("string") for c in (lang_column, source_column, text_column)])
              .toDF("lang", "source", "text")
              .mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
              .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    # One row per term with its sources: terms by sources is all that is left of the texts.
    terms = (counts.groupBy("lang", "term")
             .agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"),
                  F.collect_list(F.struct("source", "n")).alias("sources"))
             .filter(F.col("term").isNull() | (F.col("documents") >= least_documents)).checkpoint())
    cells = terms.select("lang", "term", "lang_n", F.explode("sources").alias("s")).select(
        "lang", "term", "lang_n", "s.source", "s.n")
    langs = terms.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("lang_n").alias("lang_total"),
                                      F.sum(F.size("sources")).alias("cells"))
    groups = cells.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang")
    shards = F.expr(f"cells div {int(shard_rows)} + 1").cast("int")
    groups = groups.select("lang", "source", "total", "terms", "lang_total", shards.alias("shards"),
                           _share(F.lit(0), "total", "terms").alias("default")).checkpoint()
    shares = (cells.filter("term IS NOT NULL").join(groups, ["lang", "source"])
              .select("lang", "source", "term", F.pmod(F.hash("term"), "shards").alias("shard"),
                      _share("n", "total", "terms").alias("share"),
                      _share("lang_n", "lang_total", "terms").alias("lang_share")))
    defaults = groups.select("lang", "source", F.lit(None).cast("string").alias("term"),
                             F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
                             F.col("default").alias("share"))
    halves = (shares.drop("lang_share").unionByName(defaults).groupBy("lang", "shard")
              .applyInArrow(_distances, "lang string, source string, item string, value long")
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = halves.select("lang", F.explode(F.array(F.struct("source", "item"), F.struct(
        F.col("item").alias("source"), F.col("source").alias("item")))).alias("s"), "value").select(
        "lang", "s.source", F.lit("pair").alias("part"), "s.item", "value")
    over = shares.filter("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("share") - F.col("lang_share")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(over.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)))
