"""The star load that sets bad rows aside, on rows worked out by hand.

All names, numbers and identifiers below are made up for the tests.
"""

import datetime as dt
import json

import pytest

from storeledger import jobs
from storeledger.schemas import RAW_SCHEMAS

from .conftest import data_dir

ID = "a1b2c3d4-e5f6-4a1b-8c9d-0123456789ab"
JUNK = ["AB12CD34EF"] * 4
AT = dt.datetime(2020, 1, 1)


def store(**fields):
    return json.dumps({"address": "1 Road", "longitude": "1.5", "latitude": "51", "locality": "Ash", "store_code": "A-1",
                       "staff_numbers": "3", "store_type": "Local", "country_code": "GB", "continent": "Europe", **fields})


ROWS = {
    "raw_orders": [
        (0, 0, ID, None, None, ID, "42", "A-1", "P-1", None, 2), (0, 0, ID, None, None, ID, "42", "A-1", "P-1", None, 2),
        (1, 1, ID.replace("-", "").upper(), None, None, None, "42", "A-1", "P-1", None, None),
        (2, 2, "no id", None, None, ID, "42", "A-1", "P-1", None, 40_000),
        (3, 3, ID, None, None, ID, "42", "A-1", "P-1 and much more", None, 1)],
    "raw_date_times": [
        ("10:00:00", "01", "2020", "5", "Morning", ID), ("10:00:00", "1", "2020", "5", "Morning", ID),
        ("10:00:00", "2", "2020", "30", "Morning", ID), (None, "2", "2020", "30", "Morning", ID),
        ("10:00:00", "NULL", "2020", "5", "Morning", ID), (*JUNK, None, None), ("NULL", "NULL", None, None, None, None)],
    "raw_users": [
        (0, "Ann", "Lee", "nobody knows", None, None, None, "United Kingdom", "GGB", None, None, ID),
        (1, "Bob", "Lee", None, None, None, None, "Germany", "GGB", None, None, ID)],
    "raw_cards": [
        ("?042", "01/25", "Maestro", None, None, None), (None, None, "Maestro", None, "42 01/25", None),
        ("4x2", "01/2025", "Maestro", None, None, None), (*JUNK, None, None)],
    "raw_products": [
        (0, "Cup", "£2.50", "300g", "home", "1", None, ID, "Removed", "P-1"),
        (1, "Mug", "cheap", "a lot", "home", "1", None, "x", "Removed", "P-2"), (2, *[None] * 9)],
    "store_responses": [
        (0, 200, AT, store()), (0, 500, AT, None), (1, 500, AT, None), (2, 200, AT, store(longitude="west")),
        (3, 200, AT, store(longitude="N/A", store_type="Web Portal")), (4, 200, AT, store(staff_numbers="many"))],
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("rejects"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    counts = jobs.load_star_with_rejects(spark, folder, f"{folder}/star", "first").collect()
    return f"{folder}/star/build=first", counts


def test_every_source_row_is_accounted_for(loaded):
    assert {tuple(r) for r in loaded[1]} == {  # source_rows, filtered, rejected, merged, loaded
        ("orders_table", 5, 0, 2, 0, 3), ("dim_date_times", 7, 2, 2, 1, 2), ("dim_users", 2, 0, 1, 0, 1),
        ("dim_card_details", 4, 1, 1, 1, 1), ("dim_store_details", 4, 0, 2, 0, 2), ("dim_products", 3, 1, 1, 0, 1)}


def test_rejected_rows_name_their_columns(spark, loaded):
    rows = spark.read.parquet(f"{loaded[0]}/rejected_rows").collect()
    assert sorted((r.table_name, *sorted(f.column for f in r.faults)) for r in rows) == [
        ("dim_card_details", "card_number", "expiry_date"), ("dim_date_times", "month"), ("dim_date_times", "timestamp"),
        ("dim_products", "product_price", "uuid", "weight"), ("dim_store_details", "longitude"),
        ("dim_store_details", "staff_numbers"), ("dim_users", "country_code"),
        ("orders_table", "date_uuid", "product_quantity"), ("orders_table", "product_code")]
    assert all(json.loads(r.row) for r in rows)


def test_a_star_without_bad_rows_is_that_of_the_plain_build(spark, tmp_path):
    base = data_dir("sf0.001")
    counts = jobs.load_star_with_rejects(spark, base, str(tmp_path), "b").collect()
    assert all(r.rejected == 0 for r in counts)
    for name, load in (("dim_users", jobs.load_dim_users), ("dim_products", jobs.load_dim_products)):
        built, plain = spark.read.parquet(f"{tmp_path}/build=b/{name}"), load(spark, base, str(tmp_path / "plain"))
        assert built.exceptAll(plain).isEmpty() and built.count() == plain.count()
