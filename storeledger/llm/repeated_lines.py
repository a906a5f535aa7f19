"""Drop lines that many documents share, such as menus, notices and licence texts.

A line is known by its key: the line without white space at its ends, A to Z in lower case.
Lines are exploded and hashed, the documents of each hash are counted, and the lines over
the threshold are taken out of their documents by position. Texts move once, to meet the
positions of their dropped lines; all other steps move hashes. All steps are DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_CHARACTERS = 10
LEAST_DOCUMENTS = 2
WHITE_SPACE = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lines_of(text: Column) -> Column:
    """The lines of a text; NULL and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hash(line: Column, least_characters: int) -> Column:
    """128-bit hash of a line's key, NULL for a key of fewer characters."""
    key = F.btrim(line, F.lit(WHITE_SPACE))
    plain = F.octet_length(key) == F.char_length(key)  # only ASCII, where lower() changes nothing else
    lower = F.when(plain, F.lower(key)).otherwise(F.translate(key, CAPITALS, CAPITALS.lower()))
    return F.when(F.char_length(key) >= least_characters, F.unhex(F.md5(lower.cast("binary"))))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        least_characters: int = LEAST_CHARACTERS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_lines, n_dropped, kept``.

    Keys of at least ``least_characters`` found in at least ``least_documents`` documents lose
    all their lines, except those in the document of smallest id. ``kept`` joins the other
    lines by line feeds; it is empty if none is left. Rows of one id count as one document, and
    so do all rows without an id, which comes last. Other columns are ignored.
    """
    # A text is told from others of its id by a hash, so repeated ids keep their own positions.
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn(
        "mark", F.xxhash64("text"))
    lines = (texts.select("id", "mark", F.posexplode(lines_of(F.col("text"))).alias("place", "line"))
             .select("id", "mark", "place", line_hash(F.col("line"), least_characters).alias("hash"))
             .filter("hash IS NOT NULL"))
    without_id = F.max(F.col("id").isNull().cast("int"))
    repeated = (lines.groupBy("hash").agg(F.min("id").alias("first"), (F.count_distinct("id") + without_id).alias("n"))
                .filter(F.col("n") >= least_documents).select("hash", "first"))
    dropped = (lines.join(repeated, "hash").filter(~F.col("id").eqNullSafe(F.col("first")))
               .groupBy(F.col("id").alias("of"), F.col("mark").alias("of_mark"))
               .agg(F.collect_set("place").alias("places")))
    joined = texts.join(dropped, F.col("id").eqNullSafe(F.col("of")) & (F.col("mark") == F.col("of_mark")), "left")
    line = lines_of(F.col("text"))
    places = F.array_except(F.sequence(F.lit(0), F.size(line) - 1), F.col("places"))
    kept = F.transform(places, lambda i: F.get(F.col("lines"), i))
    return (joined.select("id", "text", "places", line.alias("lines"))
            .select(F.col("id").alias("doc_id"), F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("places").isNull(), F.coalesce("text", F.lit("")))
                    .otherwise(F.array_join(kept, "\n")).alias("kept")))
