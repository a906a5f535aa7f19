"""How a value rule reacts to input it cannot convert.

``on_error="fail"`` stops the job with a message naming the column (never the
value, so card numbers and personal data stay out of logs); ``on_error="null"``
turns the value into NULL so that a profiling pass can count it instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ON_ERROR_MODES = ("fail", "null")


def guard(value: Column, bad: Column, message: str, on_error: str = "fail") -> Column:
    """Return ``value``, or fail / give NULL where ``bad`` holds."""
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}")
    if on_error == "null":
        return F.when(bad, F.lit(None)).otherwise(value)
    return F.when(bad, F.raise_error(F.lit(message))).otherwise(value)


def converted(source: Column, result: Column, message: str, on_error: str = "fail") -> Column:
    """``result``, checked to be non-NULL wherever ``source`` is non-NULL."""
    return guard(result, source.isNotNull() & result.isNull(), message, on_error)


def with_checked(df, specs: dict, on_error: str = "fail"):
    """Add converted columns, each evaluated once and then checked.

    ``specs`` maps an output column to ``(source, converted, message)``. The converted
    values are computed in one projection and checked in the next (the planner keeps
    the two apart because the check reads each value twice), so an expensive
    conversion runs once per row.
    """
    from pyspark.sql import functions as F
    staged = df.withColumns({**{f"__src_{n}": s for n, (s, _, _) in specs.items()},
                             **{f"__val_{n}": v for n, (_, v, _) in specs.items()}})
    checked = staged.withColumns({
        n: converted(F.col(f"__src_{n}"), F.col(f"__val_{n}"), msg, on_error) for n, (_, _, msg) in specs.items()})
    return checked.drop(*[f"__src_{n}" for n in specs], *[f"__val_{n}" for n in specs])
