"""Business reports over the star.

Each report is a function of the star (or of the wide sales table) returning a
DataFrame. They join only the dimensions they read, aggregate with map-side
combine before the shuffle, and sort only the small aggregated result. Windows
run only over grouped results whose size is bounded by the group keys (store
types, months, stores), never over raw sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cards import expiry_end
from ..functions.dates import whole_years_between
from ..functions.measures import round_money
from ..operators.sequence import mean_gap
from .star import enrich_sales, revenue

WEB_PORTAL = "Web Portal"
MONEY = "decimal(38,2)"


def _sum_money(c="revenue"):
    return F.sum(c).cast(MONEY)


def sales_with(star, date_cols=(), product_cols=("product_price",), store_cols=()) -> DataFrame:
    """The fact left-joined to just the named columns of the time, product and store dimensions."""
    df = star.orders_table
    if date_cols:
        df = df.join(star.dim_date_times.select("date_uuid", *date_cols), "date_uuid", "left")
    if product_cols:
        df = df.join(star.dim_products.select("product_code", *product_cols), "product_code", "left")
    if store_cols:
        df = df.join(star.dim_store_details.select("store_code", *store_cols), "store_code", "left")
    if "product_price" in product_cols:
        df = df.withColumn("revenue", revenue())
    return df


# --- the nine business questions -------------------------------------------------

def stores_by_country(star) -> DataFrame:
    """Stores per country code (web portal included); the NULL group counts 0."""
    return (star.dim_store_details.groupBy("country_code")
            .agg(F.count("country_code").alias("total_no_stores"))
            .orderBy(F.desc("total_no_stores"), F.asc_nulls_last("country_code")))


def stores_by_locality(star) -> DataFrame:
    """Stores per locality; the NULL group (the web portal's) counts 0."""
    return (star.dim_store_details.groupBy("locality")
            .agg(F.count("locality").alias("total_no_stores"))
            .orderBy(F.desc("total_no_stores"), F.asc_nulls_last("locality")))


def sales_by_month(star, sales: DataFrame | None = None) -> DataFrame:
    """Rounded revenue per calendar month, all years pooled, largest first.

    Here and below, ``sales`` may give rows with the columns to group by and their ``revenue``,
    single or summed, in place of the star's.
    """
    sales = sales or sales_with(star, date_cols=("month",))
    return (sales.groupBy("month")
            .agg(F.sum("revenue").alias("_total"))
            .select(round_money("_total").alias("total_sales"), "month", "_total")
            .orderBy(F.desc_nulls_first("_total"), F.asc_nulls_last("month")).drop("_total"))


def channel_of(store_type="store_type"):
    return F.when(F.col(store_type) == WEB_PORTAL, F.lit("Web")).otherwise(F.lit("Offline"))


def sales_by_channel(star) -> DataFrame:
    """Sales and units online (web portal) versus offline (everything else, unknown stores too)."""
    return (sales_with(star, product_cols=(), store_cols=("store_type",))
            .groupBy(channel_of().alias("location"))
            .agg(F.count(F.lit(1)).alias("numbers_of_sales"),
                 F.sum("product_quantity").cast("bigint").alias("product_quantity_count"))
            .select("numbers_of_sales", "product_quantity_count", "location")
            .orderBy("numbers_of_sales", "location"))


def sales_share_by_store_type(star, sales: DataFrame | None = None) -> DataFrame:
    """Rounded revenue per store type and its percentage of all revenue."""
    sales = sales or sales_with(star, store_cols=("store_type",))
    grouped = (sales.groupBy("store_type")
               .agg(F.sum("revenue").cast("decimal(20,2)").alias("_total")))
    # The window runs over one row per store type, not over sales. At this precision the
    # quotient keeps 15 places, so rounding it to two is the only rounding.
    share = F.try_divide(F.col("_total") * 100, F.sum("_total").over(Window.partitionBy()))
    return (grouped.select("store_type", round_money("_total").alias("total_sales"),
                           round_money(share).alias("percentage_total"), "_total")
            .orderBy(F.desc_nulls_first("_total"), F.asc_nulls_last("store_type")).drop("_total"))


def sales_by_year_month(star, sales: DataFrame | None = None) -> DataFrame:
    """Unrounded revenue for every year and month, largest first."""
    sales = sales or sales_with(star, date_cols=("year", "month"))
    return (sales.groupBy("year", "month")
            .agg(_sum_money().alias("total_sales"))
            .select("total_sales", "year", "month")
            .orderBy(F.desc_nulls_first("total_sales"), "year", "month"))


def staff_by_country(star) -> DataFrame:
    """Total staff per country code, largest first."""
    return (star.dim_store_details.groupBy("country_code")
            .agg(F.sum("staff_numbers").cast("bigint").alias("total_staff_numbers"))
            .select("total_staff_numbers", "country_code")
            .orderBy(F.desc_nulls_first("total_staff_numbers"), F.asc_nulls_last("country_code")))


def country_sales_by_store_type(star, country: str = "DE", sales: DataFrame | None = None) -> DataFrame:
    """Rounded revenue per store type within one country, smallest first."""
    if sales is None:
        stores = star.dim_store_details.filter(F.col("country_code") == country).select("store_code", "store_type")
        sales = (star.orders_table.join(stores, "store_code", "inner")
                 .join(star.dim_products.select("product_code", "product_price"), "product_code", "left")
                 .withColumn("revenue", revenue()))
    return (sales.groupBy("store_type").agg(F.sum("revenue").alias("_total"))
            .select(round_money("_total").alias("total_sales"), "store_type",
                    F.lit(country).alias("country_code"), "_total")
            .orderBy(F.asc_nulls_last("_total"), "store_type").drop("_total"))


def sale_interval_by_year(star) -> DataFrame:
    """Mean time between consecutive sales within each year, slowest first.

    Consecutive gaps within a year add up to (latest - earliest), and n sales have
    n - 1 gaps, so the mean gap is an aggregate: no sort of the year's sales and no
    single task holding a whole year.
    """
    df = star.orders_table.join(star.dim_date_times.select("date_uuid", "year", "datetime"), "date_uuid", "left")
    return (df.groupBy("year").agg(mean_gap("datetime").alias("actual_time_taken"))
            .orderBy(F.desc_nulls_first("actual_time_taken"), F.asc_nulls_last("year")))


BUSINESS_QUESTIONS = {
    "stores_by_country": stores_by_country,
    "stores_by_locality": stores_by_locality,
    "sales_by_month": sales_by_month,
    "sales_by_channel": sales_by_channel,
    "sales_share_by_store_type": sales_share_by_store_type,
    "sales_by_year_month": sales_by_year_month,
    "staff_by_country": staff_by_country,
    "country_sales_by_store_type": country_sales_by_store_type,
    "sale_interval_by_year": sale_interval_by_year,
}


# --- reports over the wide sales table --------------------------------------------

def _measures():
    return [F.count(F.lit(1)).alias("sales"),
            F.sum("product_quantity").cast("bigint").alias("units"),
            _sum_money().alias("total_sales")]


def sales_by_time_period(star) -> DataFrame:
    """Sales, units and revenue per part of the day."""
    return (sales_with(star, date_cols=("time_period",)).groupBy("time_period").agg(*_measures())
            .orderBy(F.desc_nulls_first("total_sales")))


def sales_by_weight_class(star) -> DataFrame:
    """Sales, units and revenue per delivery weight class."""
    return enrich_sales(star, reads=("dim_products",)).groupBy("weight_class").agg(*_measures()).orderBy(F.desc_nulls_first("total_sales"))


def sales_by_category(star) -> DataFrame:
    """Sales, units and revenue per product category and store country."""
    wide = enrich_sales(star, extra={"dim_products": ["category"]}, reads=("dim_store_details", "dim_products"))
    return (wide.groupBy("category", "store_country_code").agg(*_measures())
            .orderBy(F.desc_nulls_first("total_sales")))


def sales_by_card_provider(star) -> DataFrame:
    """Sales, distinct cards and revenue per card provider."""
    return (enrich_sales(star, reads=("dim_card_details", "dim_products")).groupBy("card_provider")
            .agg(F.count(F.lit(1)).alias("sales"), F.count_distinct("card_number").alias("cards"),
                 _sum_money().alias("total_sales"))
            .orderBy(F.desc_nulls_first("total_sales")))


def sales_by_country_year_month(star) -> DataFrame:
    """Sales, units and revenue per store country, year and month."""
    wide = enrich_sales(star, extra={"dim_date_times": ["year", "month"]}, reads=("dim_date_times", "dim_store_details", "dim_products"))
    return (wide.groupBy("store_country_code", "year", "month").agg(*_measures())
            .orderBy("store_country_code", "year", "month"))


def sales_by_weekday_hour(star) -> DataFrame:
    """Sales and revenue per ISO weekday (1 = Monday) and hour of day."""
    wide = enrich_sales(star, reads=("dim_date_times", "dim_products")).filter(F.col("datetime").isNotNull())
    weekday = ((F.dayofweek("datetime") + 5) % 7 + 1).cast("int")
    return (wide.groupBy(weekday.alias("weekday"), F.hour("datetime").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("sales"), _sum_money().alias("total_sales"))
            .orderBy("weekday", "hour"))


AGE_BANDS = ((25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64"))


def sales_by_customer_age_band(star) -> DataFrame:
    """Sales, units and revenue by the customer's age at the time of sale."""
    wide = enrich_sales(star, extra={"dim_users": ["date_of_birth"]}, reads=("dim_date_times", "dim_users", "dim_products"))
    age = whole_years_between("date_of_birth", F.to_date("datetime"))
    band = F.when(F.col("date_of_birth").isNull() | F.col("datetime").isNull(), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        band = band.when(age < upper, F.lit(label))
    band = band.otherwise(F.lit("65 and over"))
    return wide.groupBy(band.alias("age_band")).agg(*_measures()).orderBy("age_band")


def basket_size_by_channel(star) -> DataFrame:
    """Distribution of units per sale, online versus offline, with each size's share."""
    grouped = (sales_with(star, product_cols=(), store_cols=("store_type",))
               .groupBy(channel_of().alias("location"), "product_quantity")
               .agg(F.count(F.lit(1)).alias("sales")))
    # Window over (location, quantity) groups only: a few hundred rows at most.
    total = F.sum("sales").over(Window.partitionBy("location"))
    return (grouped.select("location", "product_quantity", "sales", (F.col("sales") / total).cast("double").alias("share"))
            .orderBy("location", "product_quantity"))


def sales_of_removed_products(star) -> DataFrame:
    """Sales of products flagged as no longer available."""
    wide = enrich_sales(star, reads=("dim_date_times", "dim_products"))
    removed = star.dim_products.filter(F.col("still_available") == F.lit(False)).select("product_code").distinct()
    return (wide.join(removed, "product_code", "left_semi").groupBy("product_code")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("product_quantity").cast("bigint").alias("units"),
                 _sum_money().alias("total_sales"), F.max("datetime").alias("last_sale"))
            .orderBy(F.desc_nulls_first("total_sales"), "product_code"))


def cards_expired_before_sale(star) -> DataFrame:
    """Sales whose card's expiry month had passed by the sale date.

    Each wide-table row carries the expiry of the card row it matched, so a card
    listed twice (reissued) is judged by each of its rows once.
    """
    wide = enrich_sales(star, extra={"dim_card_details": ["expiry_date"]}, reads=("dim_date_times", "dim_card_details"))
    valid_through = expiry_end("expiry_date")
    return (wide.filter(F.col("datetime").isNotNull() & valid_through.isNotNull()
                        & (F.to_date("datetime") > valid_through))
            .select("card_number", "expiry_date", "datetime", "date_uuid"))


def store_revenue_per_staff(star) -> DataFrame:
    """Revenue per store and per member of staff, stores without sales included."""
    per_store = (enrich_sales(star, reads=("dim_products",)).filter(F.col("store_code").isNotNull()).groupBy("store_code")
                 .agg(_sum_money().alias("_total")))
    stores = star.dim_store_details.select("store_code", "store_type", "country_code", "staff_numbers")
    total = F.coalesce(F.col("_total"), F.lit(0).cast(MONEY))
    return (stores.join(per_store, "store_code", "left")
            .select("store_code", "store_type", "country_code", "staff_numbers",
                    total.alias("total_sales"),
                    F.when(F.col("staff_numbers") != 0, total.cast("double") / F.col("staff_numbers"))
                    .alias("revenue_per_staff"))
            .orderBy(F.desc("total_sales"), "store_code"))


def store_rank_in_country(star) -> DataFrame:
    """Stores ranked by revenue within their country (ties share a rank), with their share."""
    per_store = store_revenue_per_staff(star).select("store_code", "country_code", "total_sales")
    # Window over one row per store, partitioned by country.
    w = Window.partitionBy("country_code")
    country_total = F.sum("total_sales").over(w)
    return (per_store.select(
        "country_code", "store_code", "total_sales",
        F.rank().over(w.orderBy(F.desc("total_sales"))).cast("int").alias("rank_in_country"),
        F.when(country_total != 0, F.col("total_sales").cast("double") / country_total.cast("double"))
        .alias("share_of_country"))
        .orderBy("country_code", "rank_in_country", "store_code"))


def stores_opened_by_year(star) -> DataFrame:
    """Stores opened per year and store type, with their staff."""
    return (star.dim_store_details
            .groupBy(F.year("opening_date").cast("int").alias("opening_year"), "store_type")
            .agg(F.count(F.lit(1)).alias("stores"), F.sum("staff_numbers").cast("bigint").alias("staff"))
            .orderBy("opening_year", "store_type"))


def sale_interval_by_store(star) -> DataFrame:
    """Mean time between consecutive sales at each store, with first and last sale."""
    wide = enrich_sales(star, reads=("dim_date_times",)).filter(F.col("datetime").isNotNull() & F.col("store_code").isNotNull())
    return (wide.groupBy("store_code")
            .agg(F.count(F.lit(1)).alias("sales"), mean_gap("datetime").alias("mean_gap"),
                 F.min("datetime").alias("first_sale"), F.max("datetime").alias("last_sale"))
            .orderBy("store_code"))


def monthly_running_total(star) -> DataFrame:
    """Monthly revenue with the running total for the year to date."""
    monthly = (sales_by_year_month(star)
               .filter(F.col("year").isNotNull() & F.col("month").isNotNull())
               .select(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                       F.coalesce("total_sales", F.lit(0).cast(MONEY)).alias("total_sales"))
               .groupBy("year", "month").agg(F.sum("total_sales").cast(MONEY).alias("total_sales")))
    # One row per (year, month): the window holds at most twelve rows per year.
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly.withColumn("year_to_date", F.sum("total_sales").over(w).cast(MONEY))
            .orderBy("year", "month"))


def revenue_year_over_year(star) -> DataFrame:
    """Yearly revenue with the change against the year before."""
    yearly = (sales_by_year_month(star).filter(F.col("year").isNotNull())
              .groupBy(F.col("year").cast("int").alias("year"))
              .agg(F.sum(F.coalesce("total_sales", F.lit(0).cast(MONEY))).cast(MONEY).alias("total_sales")))
    previous = yearly.select((F.col("year") + 1).alias("year"), F.col("total_sales").alias("previous_sales"))
    growth = F.when(F.col("previous_sales") != 0,
                    (F.col("total_sales") - F.col("previous_sales")).cast("double") * 100
                    / F.col("previous_sales").cast("double"))
    return (yearly.join(previous, "year", "left")
            .select("year", "total_sales", "previous_sales", growth.alias("growth_pct"))
            .orderBy("year"))


def top_products_by_revenue(star, k: int = 10) -> DataFrame:
    """The ``k`` products with the most revenue (ties by product code)."""
    per_product = (enrich_sales(star, reads=("dim_products",)).filter(F.col("product_price").isNotNull()).groupBy("product_code")
                   .agg(_sum_money().alias("total_sales"), F.sum("product_quantity").cast("bigint").alias("units")))
    top = per_product.orderBy(F.desc("total_sales"), F.asc("product_code")).limit(k)
    # Numbering runs over the k rows kept by the top-k step, in one small partition.
    return top.select(F.row_number().over(Window.orderBy(F.desc("total_sales"), F.asc("product_code")))
                      .cast("int").alias("rank"), "product_code", "total_sales", "units")


def top_customers_by_revenue(star, k: int = 100) -> DataFrame:
    """The ``k`` customers who spend the most (ties by user id)."""
    per_user = (enrich_sales(star, reads=("dim_products",)).filter(F.col("user_uuid").isNotNull()).groupBy("user_uuid")
                .agg(F.coalesce(_sum_money(), F.lit(0).cast(MONEY)).alias("total_sales"),
                     F.count(F.lit(1)).alias("sales")))
    top = per_user.orderBy(F.desc("total_sales"), F.asc("user_uuid")).limit(k)
    # Numbering runs over the k rows kept by the top-k step, in one small partition.
    return top.select(F.row_number().over(Window.orderBy(F.desc("total_sales"), F.asc("user_uuid")))
                      .cast("int").alias("rank"), "user_uuid", "total_sales", "sales")
