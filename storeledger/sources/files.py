"""File sources: CSV extracts and JSON documents on any Hadoop file system path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts that mean "no value" in delivered CSV files.
CSV_NULL_MARKERS = ("", "NULL", "N/A")


def read_csv_text(spark: SparkSession, path: str, null_markers=CSV_NULL_MARKERS,
                  integer_columns=(), multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header row, every column as text.

    Quoted values may hold commas, quotes and newlines. Cells equal to one of
    ``null_markers`` become NULL; all other text is kept byte for byte (no trimming,
    no type inference, so codes with leading zeros stay text). ``integer_columns``
    are then cast to ``bigint``. With ``multi_line`` (needed for quoted newlines)
    each file is read whole by one task, so large extracts should come as many files.
    """
    df = (spark.read.option("header", True).option("multiLine", multi_line)
          .option("quote", '"').option("escape", '"').option("inferSchema", False)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("encoding", "UTF-8").csv(path))
    markers = list(null_markers)
    cols = []
    for c in df.columns:
        value = F.when(~F.col(c).isin(markers), F.col(c))
        if c in integer_columns:
            value = value.cast("bigint")
        cols.append(value.alias(c))
    return df.select(*cols)


_COLUMN_FORM = T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))
_RECORD_FORM = T.ArrayType(T.MapType(T.StringType(), T.StringType()))


def read_json_documents(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read JSON documents, each a whole file, into one row per record.

    A document is either column-oriented, ``{column: {row: value}}`` (the layout a
    data-frame library writes), or a record array ``[{column: value}, ...]``. Values
    come back as text; a JSON null gives NULL. Each file is read by one task and never
    split; a document that is not valid JSON fails the job. Output columns are
    ``columns`` plus ``document`` and ``row`` (the row label, or the array position).
    """
    docs = spark.read.option("wholetext", True).text(path).select(
        F.col("_metadata.file_path").alias("document"), F.col("value").alias("text"))
    is_array = F.ltrim(F.col("text")).startswith("[")
    by_column = F.from_json("text", _COLUMN_FORM)
    records = F.from_json("text", _RECORD_FORM)
    checked = docs.select(
        "document", is_array.alias("is_array"),
        F.when(~is_array, by_column).alias("by_column"),
        F.when(is_array, records).alias("records"),
    ).withColumn("bad", F.when(F.col("by_column").isNull() & F.col("records").isNull(),
                               F.raise_error(F.concat(F.lit("not a valid JSON document: "), F.col("document")))))
    # Column form: every (column, row label, value) entry is exploded once and the
    # entries are regrouped per (document, row label) with the known column list,
    # which is linear in the document size (looking labels up in each column's map
    # would scan the map for every row). Labels missing from a column give NULL.
    entries = (checked.filter(~F.col("is_array") & F.col("bad").isNull())
               .select("document", F.explode("by_column").alias("column", "cells"))
               .select("document", "column", F.explode("cells").alias("row", "value")))
    col_rows = (entries.groupBy("document", "row").pivot("column", list(columns))
                .agg(F.first("value")).select("document", "row", *columns))
    arr_rows = (checked.filter(F.col("is_array") & F.col("bad").isNull())
                .select("document", F.posexplode("records").alias("pos", "rec"))
                .select("document", F.col("pos").cast("string").alias("row"),
                        *[F.col("rec")[c].alias(c) for c in columns]))
    return col_rows.unionByName(arr_rows).select(*columns, "document", "row")
