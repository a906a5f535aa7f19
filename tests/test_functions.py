"""Value rules on small hand-built inputs, including awkward rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeledger.functions import dates
from storeledger.functions import (assemble_timestamp, availability, canonical_uuid, classify_weight,
                                   clean_card_number, expiry_end, fix_country_code, flatten_lines,
                                   full_match, is_null_text, normalize_phone, nullify, parse_mixed_dates,
                                   parse_price, round_money, strip_prefix, weight_to_kg, whole_number,
                                   whole_years_between)
from storeledger.functions.text import pack_key, unpack_key


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def evaluate(spark, values, expr, type_name="string"):
    return [r[0] for r in one_column(spark, values, type_name).select(expr(F.col("v"))).collect()]


PHONE_CASES = [
    ("US", "(212)555-0147", "+1 212 555 0147"),
    ("US", "(212) 555-0147", "+1 212  555 0147"),
    ("US", "212.555.0147", "+1 212 555 0147"),
    ("US", "001-212-555-0147x89", "+1 212 555 0147 ext 89"),
    ("US", "+1-212-555-0147", "+1 212 555 0147"),
    ("GB", "+44(0)20 7946 0958", "+4420 7946 0958"),
    ("GB", "(020) 7946 0958", "+4420 7946 0958"),
    ("GB", "44 20 7946 0958", "+44 20 7946 0958"),
    ("GB", "0044 20 7946 0958", "+44044 20 7946 0958"),
    ("DE", "+49(0)30 123456", "+4930 123456"),
    ("DE", "(030) 123 456", "+4930123456"),
    ("DE", "4930 123456", "+4930 123456"),
    ("FR", "01 99 00 12 34", "01 99 00 12 34"),
    ("GB", None, None),
    ("US", None, None),
    (None, "020 7946", "020 7946"),
]


def test_normalize_phone(spark):
    df = spark.createDataFrame(PHONE_CASES, "code string, phone string, expected string")
    got = df.select(normalize_phone("phone", "code").alias("p"), "expected").collect()
    assert [r.p for r in got] == [r.expected for r in got]


def test_country_code_only_fixed_for_united_kingdom(spark):
    df = spark.createDataFrame([("United Kingdom", "GGB"), ("Germany", "GGB"), ("United Kingdom", "GB"),
                                (None, "GGB")], "country string, code string")
    assert [r[0] for r in df.select(fix_country_code("country", "code")).collect()] == ["GB", "GGB", "GB", "GGB"]


WEIGHT_CASES = [
    ("10kg", 10.0, "Mid_Sized"), ("10000ml", 10.0, "Mid_Sized"), ("1000g", 1.0, "Light"),
    ("2000g", 2.0, "Mid_Sized"), ("2", 2.0, "Mid_Sized"), ("40kg", 40.0, "Heavy"),
    ("140kg", 140.0, "Truck_Required"), ("16oz", 16 * 0.0283, "Light"), ("8 x 125g", 1.0, "Light"),
    ("2 x 3 x 4kg", 6.0, "Mid_Sized"), ("55g .", 0.055, "Light"), ("12 x 100g", 1.2, "Light"),
    (None, None, None), ("5lb", None, None), ("5KG", None, None), ("8x125g", None, None),
    ("NULL", None, None), ("abc", None, None),
]


def test_weight_to_kg_and_class(spark):
    df = spark.createDataFrame([(w,) for w, _, _ in WEIGHT_CASES], "w string")
    got = df.select(weight_to_kg("w").alias("kg")).select("kg", classify_weight("kg").alias("c")).collect()
    for (text, kg, cls), row in zip(WEIGHT_CASES, got):
        if kg is None:
            assert row.kg is None, text
        else:
            assert row.kg == pytest.approx(kg, rel=1e-12), text
        assert row.c == cls, text


def test_weight_arithmetic_order_is_exact(spark):
    # multiply the factors first, then divide by 1000, all in doubles
    got = evaluate(spark, ["3 x 0.1g", "16oz"], weight_to_kg)
    assert got == [(3 * 0.1) / 1000.0, 16.0 * 0.0283]


def test_weight_class_keeps_nan_null(spark):
    got = evaluate(spark, [float("nan"), 1.99, 139.999, 140.0], classify_weight, "double")
    assert got == [None, "Light", "Heavy", "Truck_Required"]


def test_parse_mixed_dates(spark):
    values = ["2004/03/09", "2004 March 09", "March 2004 09", "2004-3-9", "2004-03-09", "1999 December 31",
              "2021-02-30", "NULL", None, "13/09/2004", "2004-03-09 extra", ""]
    got = evaluate(spark, values, parse_mixed_dates)
    d = dt.date(2004, 3, 9)
    assert got == [d, d, d, d, d, dt.date(1999, 12, 31), None, None, None, None, None, None]


def test_assemble_timestamp(spark):
    df = spark.createDataFrame([(2020, 2, 3, "01:01:59"), (2020, 2, 30, "01:01:59"), (2020, 2, 3, "24:00:00"),
                                (2020, 2, 3, "01:01:60"), (2020, 2, 3, None), (2020, 12, 31, "23:59:59")],
                               "y int, m int, d int, t string")
    got = [r[0] for r in df.select(assemble_timestamp("y", "m", "d", "t")).collect()]
    assert got == [dt.datetime(2020, 2, 3, 1, 1, 59), None, None, None, None, dt.datetime(2020, 12, 31, 23, 59, 59)]


def test_card_numbers(spark):
    values = ["??4000000000000001?", "0042", "40?01", "9999999999999999999", "???", None, "0000", "12 34"]
    assert evaluate(spark, values, clean_card_number) == [
        "4000000000000001", "42", None, "9999999999999999999", None, None, "0", None]


def test_expiry_end(spark):
    got = evaluate(spark, ["02/24", "12/99", "13/24", "2/24", "NULL", None], expiry_end)
    assert got == [dt.date(2024, 2, 29), dt.date(2099, 12, 31), None, None, None, None]


def test_canonical_uuid(spark):
    values = ["A1B2C3D4-E5F6-4A1B-8C9D-0123456789AB", "{a1b2c3d4-e5f6-4a1b-8c9d-0123456789ab}",
              "a1b2c3d4e5f64a1b8c9d0123456789ab", "not-a-uuid", None, "a1b2c3d4-e5f6-4a1b-8c9d-0123456789ab\n"]
    canon = "a1b2c3d4-e5f6-4a1b-8c9d-0123456789ab"
    assert evaluate(spark, values, canonical_uuid) == [canon, canon, canon, None, None, None]


def test_packed_keys_are_short_and_keep_their_text(spark):
    uuid = "a1b2c3d4-e5f6-4a1b-8c9d-0123456789ab"
    values = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), "0123", "123", "4000123412341234", "123f", "7" * 30, "7" * 31,
              "7" * 32, "12\n", "\u0661\u0662", "\u00e9", "", " ", None]
    packed = evaluate(spark, values, pack_key)
    assert evaluate(spark, values, lambda c: unpack_key(pack_key(c))) == values
    assert len({None if p is None else bytes(p) for p in packed}) == len(values)
    assert len(packed[0]) == 16 and len(packed[6]) == 8


def test_strip_prefix_and_lines(spark):
    assert evaluate(spark, ["eeEurope", "eeeeX", "ee", "Europe", None], strip_prefix) == [
        "Europe", "eeX", "ee", "Europe", None]
    assert evaluate(spark, ["1 Road\nTown\nAB1", "N/A", None], flatten_lines) == ["1 Road, Town, AB1", "N/A", None]
    assert evaluate(spark, ["N/A", "n/a", None, "x"], nullify) == [None, "n/a", None, "x"]


def test_whole_number(spark):
    assert evaluate(spark, ["A4b2", "-3.5", "abc", "", None, "99999"], whole_number) == [42, 35, None, None, None, None]


def test_price_and_availability(spark):
    got = evaluate(spark, ["£9.99", "9.99", "9.99£", "£1,000", "££5", None, "NULL"], parse_price)
    assert [None if v is None else str(v) for v in got] == ["9.99", "9.99", None, None, "5.00", None, None]
    assert evaluate(spark, ["Still_avaliable", "Removed", "Still_available", None], availability) == [
        True, False, None, None]


def test_round_money_halves_away_from_zero(spark):
    got = evaluate(spark, ["2.345", "-2.345", "1.005"], lambda c: round_money(c.cast("decimal(20,3)")))
    assert [str(v) for v in got] == ["2.35", "-2.35", "1.01"]


def test_junk_markers(spark):
    df = spark.createDataFrame([("AB12CD34EF",), ("ab12cd34ef",), ("AB12CD34EF\n",), (None,), ("NULL",)], "v string")
    got = df.select(full_match("v", "[0-9A-Z]{10}"), is_null_text("v")).collect()
    assert [tuple(r) for r in got] == [(True, False), (False, False), (False, False), (False, False), (False, True)]


def test_age_in_whole_years(spark):
    df = spark.createDataFrame([(dt.date(2000, 3, 9), dt.date(2020, 3, 9)), (dt.date(2000, 3, 9), dt.date(2020, 3, 8)),
                                (dt.date(2000, 2, 29), dt.date(2021, 2, 28))], "b date, s date")
    assert [r[0] for r in df.select(whole_years_between("b", "s")).collect()] == [20, 19, 20]


@pytest.mark.parametrize(("values", "first", "read"), [
    (["31/12/2020", "03/04/2020", None, "x"], "day", ["2020-12-31", "2020-04-03", None, None]),
    (["12/31/2020", "03/04/2020", "31/12/2020", "31/31/2020"], "month", ["2020-12-31", "2020-03-04", "2020-12-31", None]),
    (["03/04/2020", "2020-05-06", "07 Jan 2020", "20200809"], "month", ["2020-03-04", "2020-05-06", "2020-01-07", "2020-08-09"])])
def test_date_order_is_found_from_the_values(spark, values, first, read):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, d string").repartition(3)
    layouts, report = dates.infer_date_layouts(df, ["d"])
    found = df.select("i", dates.parse_mixed_dates("d", layouts["d"]).cast("string").alias("d")).orderBy("i").collect()
    assert [r.d for r in found] == read
    rows = report.collect()
    assert {r["first"] for r in rows} == {first} and sum(r.found for r in rows) == sum(v is not None for v in values)
