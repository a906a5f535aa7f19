"""Loaders on small raw tables built here, with junk rows of every kind.

All names, numbers and identifiers below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from storeledger.plans import loads
from storeledger.sources.raw import conform_raw

U1 = "a1b2c3d4-e5f6-4a1b-8c9d-0123456789ab"
U2 = "b1b2c3d4-e5f6-4a1b-8c9d-0123456789ab"


def raw(spark, name, rows, columns):
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    return conform_raw(df, name)


def test_users_drop_junk_and_keep_identical_rows_once(spark):
    cols = ["index", "first_name", "last_name", "date_of_birth", "company", "email_address", "address",
            "country", "country_code", "phone_number", "join_date", "user_uuid"]
    rows = [
        ("1", "Ann", "Lee", "1980-01-02", "Acme", "a@x.test", "1 Road\nTown", "United Kingdom", "GGB",
         "020 7946 0958", "2001 March 05", U1.upper()),
        ("1", "Ann", "Lee", "1980-01-02", "Acme", "a@x.test", "1 Road\nTown", "United Kingdom", "GGB",
         "020 7946 0958", "2001 March 05", U1.upper()),
        ("2", "ABCDEFGHIJ", "0123456789", "ZZZZZZZZZZ", "AAAAAAAAAA", "x", "x", "x", "x", "x", "x", "x"),
        ("3", "ABCDEFGHIJ", "0123456789", "ZZZZZZZZZZ", None, "x", "x", "x", "XX", "x", "x", U2),
        ("4", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL"),
        ("5", "NULL", None, None, None, None, None, "Germany", "DE", "(030) 123 456", "2020-02-30", U2),
    ]
    out = loads.clean_users(raw(spark, "raw_users", rows, cols)).orderBy("first_name").collect()
    assert len(out) == 3
    ann = [r for r in out if r.first_name == "Ann"][0]
    assert ann.country_code == "GB" and ann.phone_number == "+4420 7946 0958"
    assert ann.join_date == dt.date(2001, 3, 5) and ann.date_of_birth == dt.date(1980, 1, 2)
    assert ann.user_uuid == U1 and ann.address == "1 Road\nTown"
    partial_null = [r for r in out if r.first_name == "NULL"][0]
    assert partial_null.join_date is None and partial_null.phone_number == "+4930123456"


def test_cards_split_merged_cells_and_strip_marks(spark):
    cols = ["card_number", "expiry_date", "card_provider", "date_payment_confirmed", "card_number_expiry_date",
            "unnamed_0"]
    rows = [
        (None, None, "VISA 16 digit", "2015-06-01", "4000000000000001 09/30", None),
        ("??0042", "01/25", "Maestro", "2015/06/01", None, None),
        ("AB12CD34EF", "AB12CD34EF", "AB12CD34EF", "AB12CD34EF", None, None),
        ("NULL", "NULL", "NULL", "NULL", None, None),
        ("4000000000000001", "09/30", "VISA 16 digit", "2015-06-01", None, None),
    ]
    out = loads.clean_cards(raw(spark, "raw_cards", rows, cols)).orderBy("card_number").collect()
    assert [tuple(r) for r in out] == [
        ("4000000000000001", "09/30", "VISA 16 digit", dt.date(2015, 6, 1)),
        ("42", "01/25", "Maestro", dt.date(2015, 6, 1)),
    ]


def test_cards_fail_on_non_digits_without_printing_the_number(spark):
    cols = ["card_number", "expiry_date", "card_provider", "date_payment_confirmed"]
    bad = raw(spark, "raw_cards", [("4000x0001", "09/30", "Maestro", "2015-06-01")], cols)
    with pytest.raises(PySparkException) as err:
        loads.clean_cards(bad).collect()
    assert "4000x0001" not in str(err.value)
    assert loads.clean_cards(bad, on_error="null").first().card_number is None


def test_cards_require_columns(spark):
    df = spark.createDataFrame([("1",)], "card_number string")
    with pytest.raises(ValueError):
        loads.clean_cards(df)


def store_log(spark, rows):
    return spark.createDataFrame(
        [(i, s, dt.datetime(2026, 1, 1, 0, 0, t), b) for i, s, t, b in rows],
        "store_index bigint, status int, fetched_at timestamp_ntz, body string")


def body(**fields):
    import json
    base = {"index": 0, "address": "1 High St\nTown", "longitude": "1.5", "lat": None, "locality": "Town",
            "store_code": "AB-1", "staff_numbers": "12", "opening_date": "2001-02-03", "store_type": "Local",
            "latitude": "50.1", "country_code": "GB", "continent": "Europe"}
    base.update(fields)
    return json.dumps(base)


def test_stores_take_latest_success_and_clean(spark):
    log = store_log(spark, [
        (0, 200, 1, body(address="N/A", longitude="N/A", latitude=None, locality=None, store_code="WEB-1",
                         store_type="Web Portal", staff_numbers="30")),
        (1, 500, 1, '{"message": "busy"}'),
        (1, 200, 2, body(store_code="OLD-1", staff_numbers="G84", continent="eeEurope")),
        (1, 200, 5, body(store_code="NEW-1", staff_numbers="G84", continent="eeEurope")),
        (1, 429, 9, '{"message": "slow down"}'),
        (2, 200, 1, body(address="NULL", longitude="NULL", lat="NULL", locality="NULL")),
        (3, 200, 1, body(address="ABCDEFGHIJ", longitude="ABCDEFGHIJ", lat="ABCDEFGHIJ", locality="ABCDEFGHIJ")),
    ])
    out = {r.store_code: r for r in loads.clean_stores(log).collect()}
    assert sorted(out) == ["NEW-1", "WEB-1"]
    web, shop = out["WEB-1"], out["NEW-1"]
    assert web.address is None and web.longitude is None and web.latitude is None and web.staff_numbers == 30
    assert shop.staff_numbers == 84 and shop.continent == "Europe" and shop.address == "1 High St, Town"
    assert shop.opening_date == dt.date(2001, 2, 3) and shop.longitude == 1.5


def test_stores_fail_when_a_store_never_succeeds(spark):
    log = store_log(spark, [(0, 200, 1, body()), (1, 503, 1, '{"message": "down"}')])
    with pytest.raises(PySparkException):
        loads.clean_stores(log).collect()


def test_products(spark):
    cols = ["unnamed_0", "product_name", "product_price", "weight", "category", "ean", "date_added", "uuid",
            "removed", "product_code"]
    rows = [
        ("0", "Kettle", "£12.99", "1.25kg", "homeware", "0012345678905", "2020-01-02", U1.upper(),
         "Still_avaliable", "A1-1234567b"),
        ("1", "ABCDEFGHIJ", "0123456789", "ABCDEFGHIJ", "ABCDEFGHIJ", "x", "x", "x", "x", "x"),
        ("2", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL"),
        ("3", None, None, None, None, None, None, None, None, None),
        ("4", "Lamp", "7.50", "12 x 100g", "diy", "0000000000001", "2019 May 04", U2, "Removed", "B2-7654321c"),
    ]
    out = {r.product_code: r for r in loads.clean_products(raw(spark, "raw_products", rows, cols)).collect()}
    assert sorted(out) == ["A1-1234567b", "B2-7654321c"]
    kettle, lamp = out["A1-1234567b"], out["B2-7654321c"]
    assert str(kettle.product_price) == "12.99" and kettle.weight == 1.25 and kettle.weight_class == "Light"
    assert kettle.still_available is True and kettle.uuid == U1 and kettle.EAN == "0012345678905"
    assert lamp.weight == pytest.approx(1.2) and lamp.still_available is False


def test_products_fail_on_unknown_weight_unit(spark):
    cols = ["unnamed_0", "product_name", "product_price", "weight", "category", "ean", "date_added", "uuid",
            "removed", "product_code"]
    df = raw(spark, "raw_products", [("0", "Kettle", "£1.00", "5lb", "c", "1", "2020-01-01", U1, "Removed", "A")], cols)
    with pytest.raises(PySparkException):
        loads.clean_products(df).collect()


def test_date_times(spark):
    cols = ["timestamp", "month", "year", "day", "time_period", "date_uuid"]
    rows = [
        ("01:01:59", "02", "2020", "03", "Morning", U1.upper()),
        ("01:01:59", "2", "2020", "3", "Morning", U1.upper()),
        ("ABCDEFGHIJ", "ABCDEFGHIJ", "ABCDEFGHIJ", "ABCDEFGHIJ", "ABCDEFGHIJ", "ABCDEFGHIJ"),
        ("NULL", "NULL", "NULL", "NULL", "NULL", "NULL"),
        ("10:00:00", "5", "2021", None, "Morning", U2),
    ]
    out = loads.clean_date_times(raw(spark, "raw_date_times", rows, cols)).orderBy("year").collect()
    assert [tuple(r) for r in out] == [
        ("01:01:59", "2", "2020", "3", "Morning", U1, dt.datetime(2020, 2, 3, 1, 1, 59)),
        ("10:00:00", "5", "2021", None, "Morning", U2, None),
    ]
    impossible = raw(spark, "raw_date_times", [("01:01:59", "2", "2020", "30", "Morning", U1)], cols)
    with pytest.raises(PySparkException):
        loads.clean_date_times(impossible).collect()


def test_orders_keep_every_row(spark):
    df = spark.createDataFrame(
        [(1, 1, U1.upper(), "Ann", "Lee", U2, "4000", "AB-1", "P-1", None, 3),
         (1, 1, U1.upper(), "Ann", "Lee", U2, "4000", "AB-1", "P-1", None, 3),
         (2, 2, "bad", None, None, None, "4001", "AB-2", "P-2", 1.0, None)],
        "level_0 bigint, index bigint, date_uuid string, first_name string, last_name string, user_uuid string, "
        "card_number string, store_code string, product_code string, col_1 double, product_quantity bigint")
    out = loads.clean_orders(df).collect()
    assert out[0].asDict() == {"date_uuid": U1, "user_uuid": U2, "card_number": "4000", "store_code": "AB-1",
                               "product_code": "P-1", "product_quantity": 3}
    assert len(out) == 3 and out[2].date_uuid is None and out[2].product_quantity is None
    too_big = df.withColumn("product_quantity", F.lit(40000).cast("bigint"))
    with pytest.raises(PySparkException):
        loads.clean_orders(too_big).collect()


def test_star_from_any_raw_frames_equals_the_folder_star(spark):
    from storeledger.plans.star import build_star, build_star_from_raw
    from storeledger.schemas import RAW_SOURCES
    from storeledger.sources.raw import read_raw
    from .conftest import data_dir
    base = data_dir("sf0.001")
    from_frames = build_star_from_raw({n: read_raw(spark, base, n) for n in RAW_SOURCES}).tables()
    from_folder = build_star(spark, base).tables()
    for name in from_folder:
        assert from_frames[name].exceptAll(from_folder[name]).count() == 0
        assert from_frames[name].count() == from_folder[name].count()


def test_table_sink_modes_and_snapshots(spark, tmp_path):
    from storeledger.sources.raw import read_snapshot
    from storeledger.sources.sink import write_table
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    write_table(df, path)
    write_table(df, path, "append")
    assert read_snapshot(spark, path).count() == 4
    write_table(df, path, "replace")
    assert read_snapshot(spark, path).count() == 2
    with pytest.raises(Exception):
        write_table(df, path, "fail")
    with pytest.raises(ValueError):
        write_table(df, path, "merge")
