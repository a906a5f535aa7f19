"""Value rules as native Column expressions (no Python evaluation per row)."""

from .cards import clean_card_number, expiry_end, strip_card_marks
from .dates import DATE_FORMATS, assemble_timestamp, parse_mixed_dates, whole_years_between
from .errors import converted, guard
from .measures import (availability, classify_weight, parse_price, round_money,
                       weight_to_kg)
from .phones import normalize_phone
from .text import (canonical_uuid, digits_only, fix_country_code, flatten_lines,
                   full_match, is_null_text, nullify, strip_prefix, whole_number)

__all__ = [
    "DATE_FORMATS", "assemble_timestamp", "availability", "canonical_uuid", "classify_weight",
    "clean_card_number", "converted", "digits_only", "expiry_end", "fix_country_code",
    "flatten_lines", "full_match", "guard", "is_null_text", "normalize_phone", "nullify",
    "parse_mixed_dates", "parse_price", "round_money", "strip_card_marks", "strip_prefix",
    "weight_to_kg", "whole_number", "whole_years_between",
]
