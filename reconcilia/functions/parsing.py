"""Lenient cell parsing and key expressions, all as built-in Column expressions.

Spreadsheet cells arrive as text.  Every parser here returns null for text it
does not accept instead of failing the job, so it behaves the same whether or
not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date text after trimming: Y, Y-M or Y-M-D with a four to seven digit
# year and one or two digit month and day; a full date may be followed by a
# space or 'T' and anything (a time part).
DATE_TEXT = r"(?s)^[0-9]{4,7}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?$"

# Accepted count text after trimming: optional sign, digits, optional fraction.
COUNT_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Record-state words, compared trimmed and lower-cased.
TRUE_WORDS = ("t", "true", "y", "yes", "1")
FALSE_WORDS = ("f", "false", "n", "no", "0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ASCII white space trimmed from cells: space, tab, line feed, carriage return,
# form feed and vertical tab.
ASCII_WHITE = " \t\n\r\f\u000b"


def trim_white(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(ASCII_WHITE))


def parse_date(c: Column | str) -> Column:
    """Text to date without a format; impossible dates and other text give null.

    '2024-1-5' is 2024-01-05, '2024' is 2024-01-01, '45296' is year 45296,
    '05/01/2024' and '-2024-01-01' are null.
    """
    t = trim_white(c)
    return F.when(t.rlike(DATE_TEXT), t.try_cast("date"))


def parse_int(c: Column | str) -> Column:
    """Text to int: the integer part of a decimal, truncated toward zero.

    Null outside 32 bits and for anything that is not a plain decimal
    ('1e2', 'x', '').
    """
    t = trim_white(c)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(COUNT_TEXT), whole.try_cast("int"))


def parse_flag(c: Column | str) -> Column:
    """Text to boolean: t/true/y/yes/1 and f/false/n/no/0, case ignored; else null."""
    t = F.lower(trim_white(c))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay.

    This is the lookup key of stored employee emails.
    """
    return F.trim(_col(c))


def fold_text(c: Column | str) -> Column:
    """Lower-case after removing all leading and trailing Unicode white space."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)^[\s\x1c-\x1f\x85]+|[\s\x1c-\x1f\x85]+$", ""))


def period_key(start: Column | str, end: Column | str) -> Column:
    """Both ISO dates joined by a vertical bar, e.g. '2024-01-01|2024-12-31'."""
    return F.concat_ws("|", F.date_format(_col(start), "yyyy-MM-dd"), F.date_format(_col(end), "yyyy-MM-dd"))


def flag_as_int(c: Column | str) -> Column:
    """Boolean state stored as 1, 0 or null."""
    return _col(c).cast("int")


def path_encode(c: Column | str) -> Column:
    """Percent-encode UTF-8 text for a URL path segment.

    Keeps A-Z, a-z, 0-9 and '-', '.', '_', '~'; every other byte becomes '%XX'
    with upper-case hex.  Built on ``url_encode`` (form encoding), whose
    differences are fixed up: '+' for a space, '*' kept and '~' encoded.
    """
    form = F.url_encode(_col(c))
    return F.replace(
        F.replace(F.replace(form, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")),
        F.lit("%7E"),
        F.lit("~"),
    )


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the whole UTC hour holding an instant."""
    micros_per_hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / micros_per_hour) * micros_per_hour)
