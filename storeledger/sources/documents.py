"""Tables read off document pages, stacked into one table.

A page extractor turns one document's bytes into its page tables. Documents are
read with the ``binaryFile`` source and extracted on the executors in
``mapInPandas``; each page-table row becomes ``(document, page, row, cells)`` with
``cells`` a map from column header to text. Pages may have different columns;
``stack_page_tables`` matches them by header name, NULL-filling absent columns.

The bundled ``text_page_tables`` extractor reads plain-text documents: pages are
separated by form feeds, the first line of a page holds tab-separated headers and
every further line one tab-separated row; an empty cell is a missing value. Other
formats plug in their own extractor with the same signature.
"""

from __future__ import annotations

import sys

from collections.abc import Callable, Iterable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Code in this module runs inside Python workers; ship it by value so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PageTable = list[dict[str, str | None]]
CELLS_SCHEMA = "document string, page int, row int, cells map<string,string>"


def text_page_tables(content: bytes) -> list[PageTable]:
    """Page tables of a plain-text document (form-feed pages, tab-separated cells)."""
    pages = []
    for page_text in content.decode("utf-8").split("\f"):
        lines = [line for line in page_text.split("\n") if line != ""]
        if not lines:
            continue
        headers = lines[0].split("\t")
        rows = []
        for line in lines[1:]:
            cells = line.split("\t")
            rows.append({h: (cells[i] if i < len(cells) and cells[i] != "" else None)
                         for i, h in enumerate(headers)})
        pages.append(rows)
    return pages


def _extract(extractor: Callable[[bytes], list[PageTable]]):
    def run(batches: Iterable):
        import pandas as pd
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                for p, table in enumerate(extractor(bytes(content))):
                    for r, row in enumerate(table):
                        out.append((path, p, r, dict(row)))
            yield pd.DataFrame(out, columns=["document", "page", "row", "cells"])
    return run


def read_page_cells(spark: SparkSession, path: str,
                    extractor: Callable[[bytes], list[PageTable]] = text_page_tables,
                    glob: str | None = None) -> DataFrame:
    """One row per page-table row of every document under ``path``."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", "content").mapInPandas(_extract(extractor), CELLS_SCHEMA)


def stack_page_tables(cells: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One column per header, matched by name across pages; absent cells are NULL.

    ``columns`` fixes the output columns; otherwise they are the distinct headers
    in first-seen order (a small aggregate: the number of distinct headers).
    """
    if columns is None:
        firsts = (cells.select("document", "page", F.posexplode(F.map_keys("cells")).alias("pos", "header"))
                  .groupBy("header").agg(F.min(F.struct("document", "page", "pos")).alias("first"))
                  .orderBy("first", "header").collect())
        columns = [r["header"] for r in firsts]
    return cells.select(*[F.col("cells")[c].alias(c) for c in columns])


def read_document_tables(spark: SparkSession, path: str,
                         extractor: Callable[[bytes], list[PageTable]] = text_page_tables,
                         columns: list[str] | None = None) -> DataFrame:
    """Extract the tables on every page of every document and stack them by column name."""
    return stack_page_tables(read_page_cells(spark, path, extractor), columns)
