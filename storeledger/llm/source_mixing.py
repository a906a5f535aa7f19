"""Mix sources to target shares by repeating or leaving out whole documents.

Sizes are summed per source and turned into target sizes; a source's target over its
size is its repetition rate. Each document is emitted as often as the whole part of the
rate says, and once more with the remaining fraction as probability, drawn from a hash of
the document, so reruns give the same mix. The draws that get a copy are cut off where they
hold the fraction of the source's words, so small sources come near their targets too. All
steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.numbering import number_rows
from ..session import checkpoint_root

BROADCAST_SOURCES = 50_000
DRAW_BINS = 4096  # what the 12 highest bits of a hash tell apart


def word_count(text: Column | str) -> Column:
    """Number of words, i.e. runs of characters other than space and the controls 9 to 13."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1),
                   most: float = 2.0) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources in order of code points, NULL last, take the ``weights`` in turn and share
    ``share`` times the total size by them. A target stops at ``most`` times its source's
    size, and what it leaves is shared among the others again until none is above.
    """
    checkpoint_root(sizes.sparkSession)
    ordered = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .orderBy(F.asc_nulls_last("source")).checkpoint())
    place = F.pmod(F.col("place"), F.lit(len(weights))).cast("int")
    sources = (number_rows(ordered, "place")
               .select("source", "source_size", F.get(F.array(*[F.lit(float(w)) for w in weights]), place).alias("weight"),
                       (F.col("source_size") * F.lit(float(most))).alias("cap")).checkpoint())
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    # The level is what one unit of weight gets. It only rises, so capped sources stay capped.
    level, capped = 0.0, None
    while True:
        full = F.col("cap") <= F.col("weight") * F.lit(level)
        n, spent, open_weight = sources.agg(F.count_if(full), F.sum(F.when(full, F.col("cap"))),
                                            F.sum(F.when(~full, F.col("weight")))).first()
        if n == capped or not open_weight:
            break
        level, capped = (total - (spent or 0)) / open_weight, n
    return sources.select("source", "source_size",
                          F.least("cap", F.col("weight") * F.lit(level)).alias("target"))


def _with_cuts(targets: DataFrame, bins: DataFrame) -> DataFrame:
    """``targets`` with every document's ``whole`` copies, and the ``cut`` below which its draw gets one more.

    The cut is the bin after which the words drawn come nearest to the rest of the target.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole)
    up_to = Window.partitionBy("of").orderBy("bin")  # at most DRAW_BINS rows a source
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    missed = F.struct(F.abs(F.col("drawn") - F.col("rest")).alias("by"), (F.col("bin") + 1).alias("cut"))
    cuts = (targets.join(bins.select(F.col("source").alias("of"), "bin", "size"), F.col("source").eqNullSafe(F.col("of")))
            .select("source", "source_size", "target", "whole", "bin", rest.alias("rest"), F.sum("size").over(up_to).alias("drawn"))
            .groupBy("source", "source_size", "target", "whole", "rest").agg(F.min(missed).alias("best")))
    return cuts.select("source", "source_size", "target", "whole",
                       F.when(F.col("best.by") < F.col("rest"), F.col("best.cut")).otherwise(0).alias("cut"))


def with_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", seed: int = 17, name: str = "mix", **targets) -> DataFrame:
    """``docs`` with a struct column ``name`` of ``size``, ``source_size``, ``target`` and ``copies``.

    A document's size is its word count; NULL and empty texts have size 0. A NULL source is
    a source of its own. Rows that agree in id and text get the same draw. ``targets`` go to
    ``source_targets``. An empty table gives an empty result.
    """
    size = word_count(text_column)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)), 52)
    checkpoint_root(docs.sparkSession)
    bins = (docs.select(F.col(source_column).alias("source"), size.alias("size"), draw.alias("bin"))
            .groupBy("source", "bin").agg(F.sum("size").alias("size")).checkpoint())
    shares = _with_cuts(source_targets(bins, **targets), bins)
    shares = shares.select(F.struct("source", "source_size", "target", "whole", "cut").alias(f"{name}__of"))
    if shares.count() <= BROADCAST_SOURCES:  # beyond that, the join is planned by measured sizes
        shares = F.broadcast(shares)
    of = F.col(f"{name}__of")
    copies = of["whole"] + F.when(draw < of["cut"], 1).otherwise(0)
    return (docs.join(shares, docs[source_column].eqNullSafe(of["source"]))
            .withColumn(name, F.struct(size.alias("size"), of["source_size"].alias("source_size"),
                                       of["target"].alias("target"), copies.cast("int").alias("copies")))
            .drop(f"{name}__of"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as its source's rate asks for."""
    name = options.setdefault("name", "mix__")
    return (with_copies(docs, **options)
            .select(*[F.col(f"`{c}`") for c in docs.columns],
                    F.explode(F.array_repeat(F.lit(True), F.col(name)["copies"])).alias(name)).drop(name))
