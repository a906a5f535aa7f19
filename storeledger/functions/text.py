"""Text rules: junk markers, identifiers, and the small store and user repairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A scrambled value: exactly ten digits or capital letters.
SCRAMBLED_PATTERN = "[0-9A-Z]{10}"
# The text a source writes for a missing value.
NULL_TEXT = "NULL"
# The text the store API writes for "not applicable".
NOT_APPLICABLE = "N/A"

_UUID_CANONICAL = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_INPUT = r"^\{?(?:-*[0-9a-f]){32}-*\}?\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(c, pattern: str) -> Column:
    """True when the whole text matches ``pattern``; NULL never matches.

    The pattern is anchored at both ends with ``\\z`` so that a trailing newline
    does not sneak past the end anchor.
    """
    return F.coalesce(col_of(c).cast("string").rlike(f"^(?:{pattern})\\z"), F.lit(False))


def is_null_text(c) -> Column:
    """True when the value is exactly the text ``NULL`` (a real NULL is not)."""
    return col_of(c).cast("string").eqNullSafe(F.lit(NULL_TEXT))


def canonical_uuid(c) -> Column:
    """Lower-case, hyphenated 8-4-4-4-12 form of a UUID; NULL if the text is not one.

    Accepts upper case, surrounding braces and any placing of hyphens.
    """
    low = F.lower(col_of(c))
    hexes = F.regexp_replace(low, r"[{}\-]", "")
    rebuilt = F.regexp_replace(hexes, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    # Most identifiers already have the canonical layout and only need lower case.
    return F.when(low.rlike(_UUID_CANONICAL), low).when(low.rlike(_UUID_INPUT), rebuilt)


def pack_key(c) -> Column:
    """A key's text in few bytes, for joins and shuffles; ``unpack_key`` gives the text back.

    Equal texts, and only these, have equal bytes. Canonical UUIDs take 16 bytes and digits half a
    byte each, which leaves them under 16; any other text follows 17 zero bytes.
    """
    c = col_of(c)
    return (F.when(c.rlike(_UUID_CANONICAL), F.unhex(F.replace(c, F.lit("-"), F.lit(""))))
            .when(c.rlike(r"^[0-9]{1,30}\z"), F.unhex(F.when(F.length(c) % 2 == 1, F.concat(c, F.lit("F"))).otherwise(c)))
            .otherwise(F.concat(F.lit(bytes(17)), c.cast("binary"))))


def unpack_key(c) -> Column:
    """The text that ``pack_key`` packed."""
    c = col_of(c)
    digits, size = F.lower(F.hex(c)), F.octet_length(c)
    limits = [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]
    return (F.when(size == 16, F.concat_ws("-", *[F.substring(digits, at, n) for at, n in limits]))
            .when(size < 16, F.rtrim(digits, F.lit("f")))
            .when(size > 16, F.substring(c, 18, 1 << 30).cast("string")))


def fix_country_code(country, code) -> Column:
    """``GGB`` becomes ``GB`` where the country is exactly ``United Kingdom``."""
    code = col_of(code)
    return F.when((col_of(country) == "United Kingdom") & (code == "GGB"), F.lit("GB")).otherwise(code)


def strip_prefix(c, prefix: str = "ee") -> Column:
    """Remove one leading ``prefix`` unless it is the whole value."""
    c = col_of(c)
    return F.when(c.startswith(prefix) & (F.length(c) > len(prefix)),
                  F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def flatten_lines(c, separator: str = ", ") -> Column:
    """Every newline becomes ``separator``."""
    return F.replace(col_of(c), F.lit("\n"), F.lit(separator))


def nullify(c, marker: str = NOT_APPLICABLE) -> Column:
    """NULL where the value is exactly ``marker``."""
    return F.nullif(col_of(c), F.lit(marker))


def digits_only(c) -> Column:
    """Delete every character that is not a digit (signs and points too)."""
    return F.regexp_replace(col_of(c), "[^0-9]", "")


def whole_number(c, type_name: str = "smallint") -> Column:
    """Digits of the text as a whole number; NULL when no digit is left or it overflows."""
    d = digits_only(c)
    return F.when(d != "", d.try_cast(type_name))
