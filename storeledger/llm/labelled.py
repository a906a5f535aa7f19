"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELLED = 20_000


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column | str = "true",
                   id_column: str = "doc_id", text_column: str = "text",
                   max_rows: int = MAX_LABELLED) -> DataFrame:
    """``(text, label)`` of at most ``max_rows`` labelled ids, chosen by a hash of the id.

    ``usable`` is a condition on ``labels``. Rows with a NULL id or label are left out; an id
    labelled more than once counts with its highest label. That bound is what makes it right
    to send the ids to every executor, so the texts are not shuffled.
    """
    chosen = (labels.filter(usable).filter(F.col(id_column).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(id_column).alias("id")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .join(F.broadcast(chosen), "id").select("text", "label"))
