"""The small tables with NULLs, repeated rows and repeated keys."""

from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from storeledger import jobs
from storeledger.plans import loads
from storeledger.plans.star import build_star
from storeledger.sources.raw import read_raw

from .conftest import data_dir

# Jobs whose inputs hold no value that the load rules declare fatal.
CLEAN_ON_ODD = ["basket_size_by_channel", "column_fill_profile", "conform_failures",
                "duplicate_order_rows", "load_dim_products", "load_dim_store_details", "load_orders_table",
                "new_customers_by_join_month", "normalize_phone", "product_weight_classes", "quarantine_bad_rows",
                "source_rest_records", "staff_by_country",
                "stores_by_country", "stores_by_locality", "stores_opened_by_year", "users_without_orders",
                "stream_orders_to_fact", "stream_store_records"]


def test_channels_and_country_sales_on_odd_tables(spark):
    """Counted row by row in plain Python; a store or product listed twice counts twice."""
    base, star = data_dir("odd"), build_star(spark, data_dir("odd"))
    stores, prices = defaultdict(list), defaultdict(list)
    for r in star.dim_store_details.collect():
        stores[r.store_code].append(r)
    for r in star.dim_products.collect():
        prices[r.product_code].append(r.product_price)
    channels, german = defaultdict(lambda: [0, 0]), defaultdict(int)
    for sale in star.orders_table.collect():
        for store in (stores[sale.store_code] if sale.store_code else None) or [None]:
            count = channels["Web" if store and store.store_type == "Web Portal" else "Offline"]
            count[0] += 1
            count[1] += sale.product_quantity or 0
            if store and store.country_code == "DE":
                german[store.store_type] += sum((p or 0) * (sale.product_quantity or 0)
                                                for p in (prices[sale.product_code] if sale.product_code else []))
    expected = {(n, units, channel) for channel, (n, units) in channels.items()}
    assert {tuple(r) for r in jobs.sales_by_channel(spark, base).collect()} == expected
    assert {tuple(r) for r in jobs.stream_sales_by_channel(spark, base).collect()} == expected
    assert {r.store_type: r.total_sales for r in jobs.country_sales_by_store_type(spark, base).collect()} == german


def test_card_load_stops_on_non_digit_numbers_but_can_count_them(spark):
    raw = read_raw(spark, data_dir("odd"), "raw_cards")
    with pytest.raises(PySparkException, match="characters other than digits"):
        loads.clean_cards(raw).collect()
    kept = loads.clean_cards(raw, on_error="null")
    assert kept.count() > 0
    failures = {r.column_name: r.failures for r in jobs.conform_failures(spark, data_dir("odd")).collect()
                if r.table_name == "dim_card_details"}
    assert failures["card_number"] > 0
