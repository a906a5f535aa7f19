"""Phone number rules: rewrite US, UK and German numbers with their international prefix.

Each country's steps run in order, each on the previous step's result. The result
is not E.164: spacing from the source is largely kept. The US steps are not
idempotent (``ext`` contains an ``x``), so they are meant for raw numbers only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def _replace(c: Column, old: str, new: str) -> Column:
    return F.replace(c, F.lit(old), F.lit(new))


def us_phone(p: Column) -> Column:
    p = F.when(p.startswith("(") & p.contains(")"), _replace(_replace(p, "(", ""), ")", " ")).otherwise(p)
    p = _replace(_replace(_replace(p, ".", " "), "-", " "), "x", " ext ")
    p = F.when(p.startswith("001"), F.trim(F.substring(p, 4, 1 << 30))).otherwise(p)
    return F.when(p.startswith("+1"), p).otherwise(F.concat(F.lit("+1 "), p))


def european_phone(p: Column, country_digits: str, drop_spaces_on_trunk: bool) -> Column:
    plus = "+" + country_digits
    p = F.when(p.startswith(plus) & p.contains("(0)"), _replace(p, "(0)", "")).otherwise(p)
    p = F.when(p.startswith("("), F.translate(p, "()", "")).otherwise(p)
    trunk = F.concat(F.lit(plus), F.substring(p, 2, 1 << 30))
    if drop_spaces_on_trunk:
        trunk = _replace(trunk, " ", "")
    p = F.when(p.startswith("0"), trunk).otherwise(p)
    return F.when(p.startswith(country_digits), F.concat(F.lit("+"), p)).otherwise(p)


def normalize_phone(phone, country_code) -> Column:
    """Rewrite ``phone`` by ``country_code`` (``US``, ``GB``, ``DE``); others pass unchanged.

    ``country_code`` should already be corrected (see ``fix_country_code``).
    """
    p, code = col_of(phone), col_of(country_code)
    return (F.when(code == "US", us_phone(p))
            .when(code == "GB", european_phone(p, "44", False))
            .when(code == "DE", european_phone(p, "49", True))
            .otherwise(p))
