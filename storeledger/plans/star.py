"""The typed star schema: one sales fact and five dimensions.

``build_star`` gives six lazy plans over the raw extracts. ``enrich_sales`` joins
every sale to all five dimensions. ``write_star`` writes all six tables into a new
build folder, validates them and records the key checks, and only then publishes
the build, so that a stop part-way never leaves a half-written star in use.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import pack_key, unpack_key
from ..sources.commits import file_system
from ..sources.raw import read_raw
from . import loads


@dataclass
class Star:
    orders_table: DataFrame
    dim_date_times: DataFrame
    dim_users: DataFrame
    dim_card_details: DataFrame
    dim_store_details: DataFrame
    dim_products: DataFrame

    # Per dimension, its keys listed more than once; set for stored builds.
    repeated_keys = None

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def build_star_from_raw(raw: dict[str, DataFrame], on_error: str = "fail") -> Star:
    """Clean the six raw extracts (keyed by source name) into the star."""
    return Star(
        orders_table=loads.clean_orders(raw["raw_orders"], on_error),
        dim_date_times=loads.clean_date_times(raw["raw_date_times"], on_error),
        dim_users=loads.clean_users(raw["raw_users"], on_error),
        dim_card_details=loads.clean_cards(raw["raw_cards"], on_error),
        dim_store_details=loads.clean_stores(raw["store_responses"], on_error),
        dim_products=loads.clean_products(raw["raw_products"], on_error),
    )


class LazyStar:
    """Star whose tables are planned only when first used, from raw extracts in ``base_dir``.

    Reports that need two tables never read the other four sources.
    """

    _builders = {
        "orders_table": ("raw_orders", loads.clean_orders),
        "dim_date_times": ("raw_date_times", loads.clean_date_times),
        "dim_users": ("raw_users", loads.clean_users),
        "dim_card_details": ("raw_cards", loads.clean_cards),
        "dim_store_details": ("store_responses", loads.clean_stores),
        "dim_products": ("raw_products", loads.clean_products),
    }

    def __init__(self, spark: SparkSession, base_dir: str, on_error: str = "fail"):
        self._spark, self._base, self._on_error = spark, base_dir, on_error
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._builders:
            raise AttributeError(name)
        if name not in self._cache:
            source, clean = self._builders[name]
            self._cache[name] = clean(read_raw(self._spark, self._base, source), self._on_error)
        return self._cache[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self._builders}


def build_star(spark: SparkSession, base_dir: str, on_error: str = "fail") -> LazyStar:
    """The star over the raw extracts stored as ``<base_dir>/<source>.parquet``."""
    return LazyStar(spark, base_dir, on_error)


def read_star(spark: SparkSession, star_dir: str) -> Star:
    """A star written by ``write_star``.

    The build knows which keys its dimensions repeat, so reports over it need not look first.
    """
    star = Star(**{f.name: spark.read.parquet(f"{star_dir}/{f.name}") for f in fields(Star)})
    fs, place = file_system(spark, f"{star_dir}/_repeats")
    if fs.exists(place):
        star.repeated_keys = {
            table: spark.read.schema(f"{key} string, __matches int").parquet(f"{star_dir}/_repeats/{table}")
            for table, key in DIMENSION_KEYS.items()}
    return star


def revenue(price="product_price", quantity="product_quantity"):
    """Price times quantity as ``decimal(18,2)``; NULL if either is NULL."""
    return (F.col(price) * F.col(quantity)).cast("decimal(18,2)")


ENRICHED_COLUMNS = ["date_uuid", "datetime", "user_uuid", "user_country_code", "card_number",
                    "card_provider", "store_code", "store_type", "store_country_code", "product_code",
                    "product_price", "weight_class", "product_quantity", "revenue"]


DIMENSION_KEYS = {"dim_date_times": "date_uuid", "dim_users": "user_uuid", "dim_card_details": "card_number",
                  "dim_store_details": "store_code", "dim_products": "product_code"}
# Keys that fill most of a sale's row; they are packed while rows move.
LONG_KEYS = ("date_uuid", "user_uuid", "card_number")
GATHERED_REPEATS = 100_000


def _with_long_keys(df: DataFrame, change) -> DataFrame:
    return df.withColumns({c: change(c) for c in LONG_KEYS if c in df.columns})


def repeated_keys(dimension: DataFrame, key: str) -> DataFrame:
    """Keys listed more than once, with the number of their rows as ``__matches``."""
    return (dimension.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).cast("int").alias("__matches")).filter("__matches > 1"))


def repeat_for_matches(sales: DataFrame, dimension: DataFrame, key: str, repeats: DataFrame | None = None) -> DataFrame:
    """Repeat each sale as often as a left join with ``dimension`` would, without that join.

    Only keys listed more than once matter. Stored ``repeats`` are joined as they are. Without
    them the dimension is looked through now: up to ``GATHERED_REPEATS`` keys become a table of
    known size. Either way the planner sends a table under the session's broadcast threshold to
    the sales, so that these do not move.
    """
    if repeats is None:
        repeats = repeated_keys(dimension, key)
        found = repeats.limit(GATHERED_REPEATS + 1).toArrow()
        if not found.num_rows:
            return sales
        if found.num_rows <= GATHERED_REPEATS:
            repeats = sales.sparkSession.createDataFrame(found)
    times = F.array_repeat(F.lit(True), F.coalesce("__matches", F.lit(1)))
    return sales.join(repeats, key, "left").withColumn("__match", F.explode(times)).drop("__matches", "__match")


def enrich_sales(star, extra: dict[str, list[str]] | None = None, reads: tuple[str, ...] | None = None) -> DataFrame:
    """Every sale joined to its time, customer, card, store and product.

    Left joins on each key by exact text: a sale with no match keeps NULLs and is
    never dropped; a key matching several dimension rows gives one row per match.
    ``extra`` adds more dimension columns, e.g. ``{"dim_products": ["category"]}``.
    ``reads`` names the dimensions whose columns are needed (default: all); the others are not
    joined, and their columns are left out, but the rows stay the same.

    Join strategy is left to the planner with adaptive execution: dimensions whose
    measured size is under the broadcast threshold are broadcast, the others
    (``dim_date_times`` grows with the fact) are sort-merge joined, and a hot key on
    the fact side is split by the skew-join handling. As every such join moves all sales,
    long keys are packed until the last one is done.
    """
    extra = extra or {}

    def dim(table, key, cols):
        cols = [c for c in cols + extra.get(table, []) if c != key]
        return _with_long_keys(getattr(star, table).select(key, *cols), pack_key)

    columns = {
        "dim_date_times": (["datetime"], {}),
        "dim_users": (["country_code"], {"country_code": "user_country_code"}),
        "dim_card_details": (["card_provider"], {}),
        "dim_store_details": (["store_type", "country_code"], {"country_code": "store_country_code"}),
        "dim_products": (["product_price", "weight_class"], {}),
    }
    wide = _with_long_keys(star.orders_table, pack_key)
    for table, (cols, names) in columns.items():
        key = DIMENSION_KEYS[table]
        if reads is None or table in reads:
            wide = wide.join(dim(table, key, cols).withColumnsRenamed(names), key, "left")
        else:
            stored = (getattr(star, "repeated_keys", None) or {}).get(table)
            wide = repeat_for_matches(wide, dim(table, key, []).select(key), key, stored and _with_long_keys(stored, pack_key))
    wide = _with_long_keys(wide, unpack_key)
    if "product_price" in wide.columns:
        wide = wide.withColumn("revenue", revenue())
    extras = [c for cols in extra.values() for c in cols if c not in ENRICHED_COLUMNS]
    return wide.select(*[c for c in ENRICHED_COLUMNS if c in wide.columns], *extras)


def write_enriched_sales(wide: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the wide sales table partitioned by sale year (NULL datetimes in their own folder).

    The ``rebalance`` hint shuffles rows by year once and lets adaptive execution
    size the output: small years are coalesced and a busy year is split over
    several tasks, so files come out near the advisory partition size instead of
    one small file per (task, year).
    """
    moved = _with_long_keys(wide.withColumn("sale_year", F.year("datetime")), pack_key).hint("rebalance", "sale_year")
    (_with_long_keys(moved, unpack_key)
     .write.mode(mode).partitionBy("sale_year").parquet(path))


def read_enriched_sales(spark: SparkSession, path: str, years=None) -> DataFrame:
    """The wide sales table written by ``write_enriched_sales``, optionally for some sale
    years only; the year filter prunes partitions, so other years' files are not listed."""
    wide = spark.read.parquet(path)
    if years is not None:
        wide = wide.filter(F.col("sale_year").isin(list(years)))
    return wide


def write_star(star, out_root: str, build_id: str, checks=None, validate: bool = True) -> str:
    """Write the six tables to ``<out_root>/build=<build_id>`` and publish the build.

    Each table is computed once and written with overwrite into the build's own
    folder; conversion failures (under ``on_error="fail"``) stop the job while it
    writes. The declared text lengths are then checked on the written tables (a
    cheap columnar pass) and only a valid build gets its ``_BUILD_OK`` marker,
    written last: readers use only marked builds, so a stopped or invalid build is
    never seen, and a rerun of a build that was not published rewrites its tables.
    A published build is never written again: its id is refused.
    ``checks`` - a DataFrame, or a function of the written tables returning one -
    is written with the build before it is published (e.g. key-violation counts).
    """
    from ..operators.quality import check_max_length_counts

    target = f"{out_root.rstrip('/')}/build={build_id}"
    tables = star.tables()
    spark = next(iter(tables.values())).sparkSession
    if is_complete_build(spark, target):
        raise FileExistsError(f"build {build_id} is already published; choose a new build id")
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{target}/{name}")
    written = {name: spark.read.parquet(f"{target}/{name}") for name in tables}
    if validate:
        too_long = [r for r in check_max_length_counts(written).collect() if r["too_long"] > 0]
        if too_long:
            raise ValueError("declared text lengths exceeded: " +
                             ", ".join(f"{r['table_name']}.{r['column_name']} ({r['too_long']})" for r in too_long))
    for table, key in DIMENSION_KEYS.items():
        repeated_keys(written[table], key).write.mode("overwrite").parquet(f"{target}/_repeats/{table}")
    if checks is not None:
        (checks(written) if callable(checks) else checks).write.mode("overwrite").parquet(f"{target}/_checks")
    marker = spark.createDataFrame([(build_id, json.dumps(sorted(tables)))], "build_id string, tables string")
    marker.coalesce(1).write.mode("overwrite").json(f"{target}/_BUILD_OK")
    return target


def is_complete_build(spark: SparkSession, build_dir: str) -> bool:
    """True when ``build_dir`` holds a published build (its ``_BUILD_OK`` marker exists)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{build_dir.rstrip('/')}/_BUILD_OK/_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
