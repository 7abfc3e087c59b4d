"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space in the Unicode sense (tabs and newlines included).
OUTER_SPACE = r"(?U)\A\s+|\s+\z"
# A phone number made of an optional '+' and exactly 12 ASCII digits,
# split as country code, area code and two local groups.
PHONE_12_DIGITS = r"\A\+?([0-9]{2})([0-9]{3})([0-9]{3})([0-9]{4})\z"
PHONE_LAYOUT = "+$1 ($2) $3 $4"
# Runs of Unicode letters, and runs of everything else.
LETTER_RUNS = r"(\p{L}+|\P{L}+)"
ASCII_DIGITS = r"\A[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c) -> Column:
    """Remove leading and trailing white space, Unicode-aware."""
    return F.regexp_replace(_col(c), OUTER_SPACE, "")


def normalize_text(c, case: str | None = None, strip: bool = False) -> Column:
    """Optionally strip outer white space, then upper- or lower-case."""
    c = _col(c)
    if strip:
        c = strip_outer(c)
    if case == "upper":
        c = F.upper(c)
    elif case == "lower":
        c = F.lower(c)
    return c


def capitalize(c) -> Column:
    """First character upper case, the rest lower case ('mary ANN' -> 'Mary ann')."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def title_case(c) -> Column:
    """Capitalise every maximal run of letters; other characters stay as they are."""
    c = _col(c)
    runs = F.regexp_extract_all(c, F.lit(LETTER_RUNS), 1)
    titled = F.transform(runs, lambda r: F.when(r.rlike(r"\A\p{L}"), capitalize(r)).otherwise(r))
    return F.when(c.isNotNull(), F.array_join(titled, ""))


def format_phone(c) -> Column:
    """Lay out '+441234567890' as '+44 (123) 456 7890'; anything else is kept."""
    return F.regexp_replace(_col(c), PHONE_12_DIGITS, PHONE_LAYOUT)


def is_ascii_digits(c) -> Column:
    """True for non-empty text of ASCII digits only; False otherwise, NULL included."""
    return F.coalesce(_col(c).rlike(ASCII_DIGITS), F.lit(False))


def digits_only(c) -> Column:
    """Keep only the ASCII digits of a text."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")
