"""Date and time rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import col_of

# The date layouts the sources deliver, each with the shape of text it applies to:
# ISO with dashes, with slashes, year then full English month name then day, and
# month name then year then day. Day and month may have one or two digits.
DATE_LAYOUTS = (
    ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"),
    ("yyyy/M/d", r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"),
    ("yyyy MMMM d", r"^[0-9]{4} [A-Za-z]+ [0-9]{1,2}\z"),
    ("MMMM yyyy d", r"^[A-Za-z]+ [0-9]{4} [0-9]{1,2}\z"),
)
DATE_FORMATS = tuple(fmt for fmt, _ in DATE_LAYOUTS)
# Further layouts that a load can be told to accept. Of two numbers before a year, the first
# is the month; only where that is no real date, it is the day.
OTHER_DATE_LAYOUTS = (
    ("MM/dd/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
    ("dd/MM/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
    ("dd MMM yyyy", r"^[0-9]{2} [A-Za-z]{3} [0-9]{4}\z"),
    ("MMMM dd, yyyy", r"^[A-Za-z]+ [0-9]{2}, [0-9]{4}\z"),
    ("yyyyMMdd", r"^[0-9]{8}\z"),
    ("yyyy-MM-dd'T'HH:mm:ss", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
)

MONTH_FIRST, DAY_FIRST = OTHER_DATE_LAYOUTS[:2]

_TIME = r"^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


def parse_mixed_dates(c, layouts=DATE_LAYOUTS) -> Column:
    """Parse text written in any of the layouts; other text or an impossible date gives NULL.

    Each value is parsed with the layout whose shape it has (a cheap pattern test), so no
    value pays for failed parse attempts. ``layouts`` holds ``(format, shape)`` pairs; layouts
    of one shape are tried in turn, and a bare format is tried on every value left.
    """
    text = col_of(c).cast("string")
    by_shape, bare = {}, []
    for layout in layouts:
        fmt, shape = (layout, None) if isinstance(layout, str) else layout
        (bare if shape is None else by_shape.setdefault(shape, [])).append(F.try_to_date(text, fmt))
    out = F
    for shape, parsed in by_shape.items():
        out = out.when(text.rlike(shape), parsed[0] if len(parsed) == 1 else F.coalesce(*parsed))
    return F.coalesce(*([out] if by_shape else []), *bare) if bare else out


def infer_date_layouts(df: DataFrame, columns: list[str],
                       layouts=DATE_LAYOUTS + OTHER_DATE_LAYOUTS) -> tuple[dict[str, tuple], DataFrame]:
    """Find out whether day or month comes first in columns whose form nobody has stated.

    Of two numbers before a year, the day is first if some value is a real date only that way
    and none only the other way, else the month. One pass over ``df`` tells for all columns.
    Returns the layouts to read each column with, and a report ``(column_name, first, form,
    found)`` of the order chosen and the values in each form; a form of NULL counts the texts
    that are no date in any form.
    """
    spark, counts = df.sparkSession, []
    for i, c in enumerate(columns):
        month, day = (F.when(F.col(c).rlike(shape), F.try_to_date(F.col(c), form)) for form, shape in (MONTH_FIRST, DAY_FIRST))
        counts += [F.count_if(month.isNull() & day.isNotNull()).alias(f"day{i}"),
                   F.count_if(month.isNotNull() & day.isNull()).alias(f"month{i}")]
        form = F.coalesce(*[F.when(F.col(c).rlike(shape) & F.try_to_date(F.col(c), form).isNotNull(), form)
                            for form, shape in layouts])
        counts += [F.count_if(form == name).alias(f"form{i}_{k}") for k, (name, _) in enumerate(layouts)]
        counts.append(F.count_if(F.col(c).isNotNull() & form.isNull()).alias(f"none{i}"))
    found = df.agg(*counts).first()
    others = tuple(x for x in layouts if x not in (MONTH_FIRST, DAY_FIRST))
    chosen, report = {}, []
    for i, c in enumerate(columns):
        day_first = found[f"day{i}"] > 0 and not found[f"month{i}"]
        chosen[c] = (*others, *((DAY_FIRST, MONTH_FIRST) if day_first else (MONTH_FIRST, DAY_FIRST)))
        by_form = {name: found[f"form{i}_{k}"] for k, (name, _) in enumerate(layouts)}
        if day_first:  # all values between slashes are read in the order chosen
            by_form[DAY_FIRST[0]] += by_form.pop(MONTH_FIRST[0])
        by_form[None] = found[f"none{i}"]
        report += [(c, "day" if day_first else "month", form, n) for form, n in by_form.items() if n]
    return chosen, spark.createDataFrame(report, "column_name string, first string, form string, found long")


def parse_time_of_day(c) -> tuple[Column, Column, Column]:
    """Hours, minutes and seconds of an ``H:M:S`` text, each NULL when out of range."""
    c = col_of(c)
    ok = c.rlike(_TIME)
    parts = F.split(c, ":")
    out = []
    for i, top in ((0, 23), (1, 59), (2, 59)):
        n = F.get(parts, i).cast("int")
        out.append(F.when(ok & (n <= top), n))
    return out[0], out[1], out[2]


def assemble_timestamp(year, month, day, time_text) -> Column:
    """Timestamp without zone from whole-number date parts and an ``HH:MM:SS`` text.

    NULL when any part is missing or the date or time is impossible.
    """
    h, m, s = parse_time_of_day(time_text)
    return F.try_make_timestamp_ntz(col_of(year), col_of(month), col_of(day), h, m, s)


def whole_years_between(start, end) -> Column:
    """Completed years from date ``start`` to date ``end`` (a birthday on ``end`` counts)."""
    start, end = col_of(start), col_of(end)
    years = F.year(end) - F.year(start)
    before_birthday = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start)))
    return years - F.when(before_birthday, 1).otherwise(0)
