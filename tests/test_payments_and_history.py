"""Late payments, record histories, named tables and other date forms on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeledger.functions.dates import DATE_LAYOUTS, OTHER_DATE_LAYOUTS, parse_mixed_dates
from storeledger.operators.sequence import with_previous
from storeledger.plans.history import apply_snapshot, read_history
from storeledger.plans.payments import repair_miskeyed_cards
from storeledger.schemas import CARD_PAYMENTS
from storeledger.sources.named_tables import read_table, save_table
from storeledger.streaming.orders import read_stream
from storeledger.streaming.payments import double_charges, read_double_charges

NOON = dt.datetime(2022, 3, 1, 12, 0)


def payment(number, minutes, card="4000 0000", status="approved", amount=500):
    # Card numbers are made up for the test.
    return number, NOON + dt.timedelta(minutes=minutes), NOON, card, "X", "S1", amount, status


def test_late_payments_correct_earlier_findings(spark, tmp_path):
    deliveries = [
        [payment(1, 0), payment(4, 9), payment(7, 719), payment(9, 30, amount=None)],
        [payment(2, 5, "40000000"), payment(2, 5, "40000000"), payment(3, 6, status="declined")],  # late, and a copy
        [payment(8, 725), payment(10, 726, "?")]]  # past midnight, to a payment of the day before
    inbox, out, progress = (str(tmp_path / n) for n in ("inbox", "out", "progress"))
    seen = []
    for rows in deliveries:
        spark.createDataFrame(rows, CARD_PAYMENTS).write.mode("append").parquet(inbox)
        double_charges(read_stream(spark, inbox, CARD_PAYMENTS), out, progress)
        seen.append({(r.payment_id, r.previous_payment_id, r.gap.seconds // 60)
                     for r in read_double_charges(spark, out).collect()})
    assert seen == [{(4, 1, 9)}, {(2, 1, 5), (4, 2, 4)}, {(2, 1, 5), (4, 2, 4), (8, 7, 6)}]


def test_previous_row_is_found_across_slices(spark):
    rows = [(g, t, i) for g in "ab" for i, t in enumerate([1, 2, 2, 15, 47, 48])]
    df = spark.createDataFrame(rows, "g string, t int, i int")
    found = with_previous(df, ["g"], ["t", "i"], ["i"], F.floor(F.col("t") / 10)).collect()
    assert {(r.g, r.i, r.previous.i if r.previous else None) for r in found} == {
        (g, i, i - 1 if i else None) for g in "ab" for i in range(6)}


def test_history_keeps_every_version_once(spark, tmp_path):
    schema = "id string, town string"
    snapshots = {dt.date(2023, 1, 1): [("a", "Orbury"), ("b", None), (None, "x")],
                 dt.date(2023, 2, 1): [("a", "Tanford"), ("b", None)],
                 dt.date(2023, 3, 1): [("a", "Tanford"), ("c", "Orbury")]}
    root = str(tmp_path / "history")
    for date, rows in snapshots.items():
        for _ in range(2):  # the second call changes nothing
            apply_snapshot(spark.createDataFrame(rows, schema), root, date, "id", ["town"])
    first, second, third = snapshots
    kept = read_history(spark, root, spark.createDataFrame([], schema).schema)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [("a", "Orbury", first, second), ("a", "Tanford", second, None), ("b", None, first, third),
         ("c", "Orbury", third, None)], key=str)
    with pytest.raises(ValueError, match="later snapshot"):
        apply_snapshot(spark.createDataFrame([], schema), root, dt.date(2022, 1, 1), "id", ["town"])


def test_named_tables_change_at_once_or_not_at_all(spark, tmp_path):
    root = str(tmp_path)

    def ids(name):
        return sorted(r.id for r in read_table(spark, name, root).collect())

    def refuse(written):
        raise RuntimeError("refused")

    save_table(spark.range(3), "numbers", root=root)
    with pytest.raises(RuntimeError, match="refused"):
        save_table(spark.range(9), "numbers", root=root, check=refuse)
    with pytest.raises(FileExistsError, match="numbers"):
        save_table(spark.range(9), "numbers", "fail", root)
    assert ids("numbers") == [0, 1, 2]
    save_table(spark.range(3, 5), "numbers", "append", root)
    assert ids("numbers") == [0, 1, 2, 3, 4]
    save_table(spark.range(7, 8), "numbers", root=root)
    assert ids("numbers") == [7]
    with pytest.raises(FileNotFoundError):
        read_table(spark, "letters", root)


def test_other_date_forms_are_read_when_named(spark):
    texts = {"03/04/2020": (2020, 3, 4), "31/12/2020": (2020, 12, 31), "31/02/2020": None, "31 Dec 2020": (2020, 12, 31),
             "December 31, 2020": (2020, 12, 31), "20201231": (2020, 12, 31), "2020-12-31T00:00:00": (2020, 12, 31),
             "2020/1/5": (2020, 1, 5), "soon": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parse_mixed_dates("t", DATE_LAYOUTS + OTHER_DATE_LAYOUTS).alias("d")).collect()
    assert {r.t: r.d for r in got} == {t: dt.date(*d) if d else None for t, d in texts.items()}


def test_miskeyed_cards_match_every_single_slip(spark):
    """Short numbers of few digits, so that many lie one slip apart."""
    def slips(number):
        cut = [(number[:i], number[i:]) for i in range(len(number) + 1)]
        return ({a + b[1:] for a, b in cut if b} | {a + d + b[1:] for a, b in cut if b for d in "0123456789"}
                | {a + d + b for a, b in cut for d in "0123456789"}
                | {a + b[1] + b[0] + b[2:] for a, b in cut if len(b) > 1})

    known = ["0121", "121", "1122", "20", "7", "01-2 1"]
    typed = ["0112", "211", "12", "1", "", None, "02", "0121", "1212", "11-22", "99999", "0 1 2 2"]
    cards = spark.createDataFrame([(n, None, None) for n in known] + [(None, None, "2 09/22"), (None, None, None)],
                                  "card_number string, expiry_date string, card_number_expiry_date string")
    paid = spark.createDataFrame([*enumerate(typed), (0, typed[0])], "payment_id long, card_number string")
    digits = {"".join(c for c in n if c.isdigit()) for n in known} | {"2"}
    want = set()
    for i, number in enumerate(typed):
        number = "".join(c for c in number or "" if c.isdigit())
        if number and number not in digits:
            found = slips(number) & digits
            want.add((i, len(found), min(found) if len(found) == 1 else None))
    assert {n for _, n, _ in want} >= {0, 1, 2}
    found = repair_miskeyed_cards(cards, paid).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_the_keys_of_card_numbers_are_not_gathered(spark, tmp_folder):
    card = "card_number string, expiry_date string, card_number_expiry_date string"
    spark.createDataFrame([("4000", None, None)], card).write.parquet(f"{tmp_folder}/cards")  # made up for the test
    spark.createDataFrame([(1, "4001")], "payment_id long, card_number string").write.parquet(f"{tmp_folder}/paid")
    found = repair_miskeyed_cards(spark.read.parquet(f"{tmp_folder}/cards"), spark.read.parquet(f"{tmp_folder}/paid"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and ("key#" in line or "LeftAnti" in line)]
    assert joins and all("SortMergeJoin" in line for line in joins)
