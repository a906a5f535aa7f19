"""Read the raw extracts as delivered, checked against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.rows import require_columns
from ..schemas import RAW_SCHEMAS, REQUIRED_COLUMNS
from ..session import table_path


def conform_raw(df: DataFrame, name: str) -> DataFrame:
    """Check the required columns and cast every declared column to its declared type.

    Declared columns the input lacks become NULL; undeclared columns are kept after
    the declared ones, so that loaders can decide what to do with them.
    """
    require_columns(df, REQUIRED_COLUMNS[name], name)
    schema = RAW_SCHEMAS[name]
    declared = [
        (F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    extra = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*declared, *extra)


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw extract ``name`` stored as Parquet under ``base_dir``."""
    return conform_raw(spark.read.parquet(table_path(base_dir, name)), name)


def read_snapshot(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Load a saved raw extract (Parquet); conform it when its source ``name`` is given."""
    df = spark.read.parquet(path)
    return conform_raw(df, name) if name else df
