"""Payment card rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# The mark a document reader leaves around unreadable card digits.
CARD_MARK = "?"


def strip_card_marks(c) -> Column:
    """Remove every leading and trailing ``?``."""
    return F.regexp_replace(col_of(c), r"^\?+|\?+\z", "")


def clean_card_number(c) -> Column:
    """Card number without marks and without leading zeros; NULL unless only digits remain."""
    digits = strip_card_marks(c)
    return F.when(digits.rlike(r"^[0-9]+\z"), F.regexp_replace(digits, r"^0+(?=[0-9])", ""))


def expiry_end(expiry) -> Column:
    """Last day of the month an ``MM/YY`` expiry names (year 2000 + YY); NULL for other text."""
    e = col_of(expiry)
    ok = e.rlike(r"^(0[1-9]|1[0-2])/[0-9]{2}\z")
    month = F.substring(e, 1, 2).cast("int")
    year = F.substring(e, 4, 2).cast("int") + 2000
    return F.when(ok, F.last_day(F.make_date(year, month, F.lit(1))))
