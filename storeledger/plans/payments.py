"""Checks of card payments against cards, stores and each other. Card numbers never reach
logs or error texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import digits_only
from ..operators.rows import split_merged_column
from ..operators.sequence import with_previous
from ..operators.spatial import haversine_km
from .loads import MERGED_CARD_COLUMN


def card_provider_mismatch(raw_cards: DataFrame, payments: DataFrame) -> DataFrame:
    """Card numbers whose digits are not as many as their provider label states.

    One row per number and label, with the card rows (``listed``) and the payments that carry
    them. Labels look like ``VISA 16 digit``; others state no length and are skipped.
    """
    cards = split_merged_column(raw_cards, MERGED_CARD_COLUMN, ("card_number", "expiry_date"))
    seen = (cards.select("card_number", "card_provider", F.lit(1).alias("card"), F.lit(None).cast("long").alias("payment_id"))
            .union(payments.select("card_number", "card_provider", F.lit(None).cast("int"), "payment_id")))
    stated = F.regexp_extract("card_provider", r"(?i)([0-9]+) digit\z", 1).try_cast("int")
    return (seen.select(digits_only("card_number").alias("card_number"), "card_provider", stated.alias("stated_digits"),
                        "card", "payment_id")
            .withColumn("actual_digits", F.length("card_number"))
            .filter(F.col("stated_digits") != F.col("actual_digits"))
            .groupBy("card_number", "card_provider", "stated_digits", "actual_digits")
            .agg(F.count("card").alias("listed"), F.count_distinct("payment_id").alias("payments")))


def cards_in_two_places(payments: DataFrame, stores: DataFrame, max_kmh: float = 900.0) -> DataFrame:
    """Payments farther from their card's payment before than one can travel in the time.

    Payments at stores without coordinates, or whose code is listed more than once, are left out.
    """
    places = (stores.groupBy("store_code").agg(F.count(F.lit(1)).alias("rows"), F.first("latitude").alias("latitude"),
                                               F.first("longitude").alias("longitude"))
              .filter("rows = 1 and latitude is not null and longitude is not null").drop("rows"))
    paid = (payments.dropDuplicates(["payment_id"]).withColumn("card", digits_only("card_number")).filter("card <> ''")
            .select("payment_id", "paid_at", "card", "store_code").join(places, "store_code"))
    pairs = with_previous(paid, ["card"], ["paid_at", "payment_id"], ["payment_id", "paid_at", "latitude", "longitude"],
                          F.date_trunc("hour", "paid_at")).filter("previous is not null")
    hours = F.expr("timestampdiff(MICROSECOND, previous.paid_at, paid_at)") / 3.6e9
    distance = haversine_km("previous.latitude", "previous.longitude", "latitude", "longitude")
    return (pairs.withColumns({"distance_km": distance, "hours": hours})
            .filter(F.col("distance_km") > F.lit(float(max_kmh)) * F.col("hours"))
            .select("payment_id", F.col("previous.payment_id").alias("previous_payment_id"), "distance_km",
                    (F.col("paid_at") - F.col("previous.paid_at")).alias("gap")))


def repair_miskeyed_cards(raw_cards: DataFrame, payments: DataFrame) -> DataFrame:
    """For each payment with an unknown card number, the known card it was meant for.

    A known number is a candidate if one slip makes it the payment's: a digit left out, added,
    wrong, or swapped with its neighbour. ``card_number`` is filled where there is just one.
    Both sides are joined on what a slip leaves unchanged, so the work is a few dozen keys a
    number and no pair is compared that doesn't match. The planner doesn't count those keys and
    would gather them to send them to every task, so the joins are told to shuffle.
    """
    cards = split_merged_column(raw_cards, MERGED_CARD_COLUMN, ("card_number", "expiry_date"))
    known = cards.select(digits_only("card_number").alias("known")).filter("known <> ''").distinct()
    paid = (payments.dropDuplicates(["payment_id"]).select("payment_id", digits_only("card_number").alias("typed"))
            .filter("typed <> ''").join(known.hint("merge"), F.col("typed") == F.col("known"), "left_anti"))

    def without(number, place):
        return F.concat(F.substring(number, F.lit(1), place - 1), F.substr(number, place + 1))

    def swapped(number, place):
        return F.concat(F.substring(number, F.lit(1), place - 1), F.substring(number, place + 1, F.lit(1)),
                        F.substring(number, place, F.lit(1)), F.substr(number, place + 2))

    def each(number, places, key):
        return F.transform(places, lambda place: key(F.col(number), place))

    def keys(number, *more):
        places = F.sequence(F.lit(1), F.length(number))
        wrong = each(number, places, lambda n, p: F.concat(p.cast("string"), F.lit(":"), without(n, p)))
        return F.explode(F.array_distinct(F.concat(wrong, *more))).alias("key")

    def marked(mark, number, key=without, last=0):
        places = F.filter(F.sequence(F.lit(1), F.length(number)), lambda p: p <= F.length(number) - last)
        return each(number, places, lambda n, p: F.concat(F.lit(mark), key(n, p)))

    # "-" marks known numbers short of a digit, "=" whole ones.
    typed = paid.select("typed").distinct().select("typed", keys(
        "typed", F.array(F.concat(F.lit("-"), "typed")), marked("=", "typed"), marked("=", "typed", swapped, 1)))
    meant = known.select("known", keys("known", F.array(F.concat(F.lit("="), "known")), marked("-", "known")))
    found = (typed.join(meant.hint("merge"), "key").groupBy("typed")
             .agg(F.count_distinct("known").alias("candidates"), F.max("known").alias("known")))
    return (paid.join(found, "typed", "left")
            .select("payment_id", F.coalesce("candidates", F.lit(0).cast("long")).alias("candidates"),
                    F.when(F.col("candidates") == 1, F.col("known")).alias("card_number")))
