"""Weights, prices, money rounding and the product availability flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# Weight units, tested as case-sensitive suffixes in this order, with the factor
# that turns a value in that unit into kilograms (None: multiply by 1). Grams and
# millilitres divide by 1000; ounces multiply by 0.0283.
WEIGHT_UNITS = (("kg", None), ("g", 1000.0), ("ml", 1000.0), ("oz", 0.0283))

# Delivery weight bands in kilograms: under 2, under 40, under 140, and the rest.
WEIGHT_CLASSES = (("Light", 2.0), ("Mid_Sized", 40.0), ("Heavy", 140.0), ("Truck_Required", None))

# Availability labels as the product source spells them.
AVAILABLE_LABEL = "Still_avaliable"
REMOVED_LABEL = "Removed"

CURRENCY_SIGN = "£"
PRICE_TYPE = "decimal(12,2)"
_NUMBER = r"^[ ]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ ]*\z"


def _number(c: Column) -> Column:
    """A plain decimal number as a double; NULL for anything else (no NaN or Infinity)."""
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def weight_to_kg(c) -> Column:
    """Convert a weight text to kilograms; NULL when the text cannot be read.

    Trailing spaces and full stops are removed; the first matching unit suffix is
    removed; ``a x b`` multiplies the first two factors; a bare number is kilograms.
    """
    text = F.regexp_replace(col_of(c), r"[ .]+\z", "")
    unit = F.lit(None).cast("string")
    for name, _ in reversed(WEIGHT_UNITS):
        unit = F.when(text.endswith(name), F.lit(name)).otherwise(unit)
    rest = F.when(unit.isNull(), text).otherwise(
        F.substring(text, F.lit(1), F.length(text) - F.length(unit)))
    factors = F.split(rest, " x ")
    multipack = F.when(rest.contains(" x "), _number(F.get(factors, 0)) * _number(F.get(factors, 1)))
    value = F.when(rest.contains(" x "), multipack).otherwise(_number(rest))
    result = value
    for name, factor in WEIGHT_UNITS:
        if factor is None:
            continue
        scaled = value / F.lit(factor) if name in ("g", "ml") else value * F.lit(factor)
        result = F.when(unit == name, scaled).otherwise(result)
    return result


def classify_weight(kg) -> Column:
    """Delivery weight class of a weight in kilograms; NULL stays NULL (NaN too)."""
    w = F.nanvl(col_of(kg), F.lit(None).cast("double"))
    out = None
    for label, upper in WEIGHT_CLASSES:
        cond = (w < upper) if upper is not None else w.isNotNull()
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def parse_price(c) -> Column:
    """Price text to ``decimal(12,2)``: a leading currency sign removes every sign."""
    c = col_of(c)
    text = F.when(c.startswith(CURRENCY_SIGN), F.replace(c, F.lit(CURRENCY_SIGN), F.lit(""))).otherwise(c)
    return F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"), text.try_cast(PRICE_TYPE))


def availability(c) -> Column:
    """True for the available label, False for the removed label, else NULL."""
    c = col_of(c)
    return F.when(c == AVAILABLE_LABEL, F.lit(True)).when(c == REMOVED_LABEL, F.lit(False))


def round_money(c, places: int = 2) -> Column:
    """Round a decimal sum to ``places`` with halves away from zero, as ``decimal(38,2)``."""
    return F.round(col_of(c), places).cast(f"decimal(38,{places})")
