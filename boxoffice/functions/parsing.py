"""Parsing of form text into typed values, with failures as nulls.

The create-event form sends its date, price and ticket count as text.
Each parser returns null for text it does not accept, so one bad row
never fails a job running under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxoffice.functions.money import dollars_to_cents

# Every character that counts as whitespace, also outside ASCII.
_BLANK = r"[\s\x1C-\x1F\x85\p{Z}]"
# Possessive repeats keep the matcher's stack flat, however many digits there are.
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
# Accepted start-time shapes: 2024-03-05T18:30 and 2024-03-05 18:30:00,
# fields may be unpadded and the space may be any whitespace run.
_T_FORM = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2})\z"
_SPACE_FORM = rf"^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}}){_BLANK}+([0-9]{{1,2}}):([0-9]{{1,2}}):([0-9]{{1,2}})\z"
# A decimal number with optional sign, fraction and exponent; single
# underscores may separate digits; surrounding whitespace is allowed.
_NUMBER = (
    rf"^{_BLANK}*[+-]?(?:(?:{_DIGITS})?\.{_DIGITS}|{_DIGITS}\.?)(?:[eE][+-]?{_DIGITS})?{_BLANK}*\z"
)
# A whole number with optional sign and underscores between digits.
_INTEGER = rf"^{_BLANK}*[+-]?{_DIGITS}{_BLANK}*\z"


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).try_cast("int")


def _timestamp(text: Column, pattern: str, with_seconds: bool) -> Column:
    sec = _group(text, pattern, 6) if with_seconds else F.lit(0)
    ts = F.try_make_timestamp_ntz(
        _group(text, pattern, 1),
        _group(text, pattern, 2),
        _group(text, pattern, 3),
        _group(text, pattern, 4),
        _group(text, pattern, 5),
        sec.cast("decimal(8,6)"),
    )
    # A seconds field of 60 would roll over into the next minute; reject it.
    ok = text.rlike(pattern) & (sec < 60) & (_group(text, pattern, 1) > 0)
    return F.when(ok, ts)


def parse_event_time(text: Column) -> Column:
    """Start time: ``YYYY-MM-DDTHH:MM``, else ``YYYY-MM-DD HH:MM:SS``."""
    return F.coalesce(_timestamp(text, _T_FORM, False), _timestamp(text, _SPACE_FORM, True))


def parse_dollars(text: Column) -> Column:
    """A price in dollars as a double, null when the text is not a number."""
    cleaned = F.regexp_replace(F.regexp_replace(text, _BLANK, ""), "_", "")
    return F.when(text.rlike(_NUMBER), cleaned.try_cast("double"))


def parse_price_cents(text: Column) -> Column:
    """Price text to cents, truncated after a floating-point multiply."""
    return dollars_to_cents(parse_dollars(text))


def parse_quantity(text: Column) -> Column:
    """A ticket count: optional sign and digits, no fraction."""
    cleaned = F.regexp_replace(F.regexp_replace(text, _BLANK, ""), "_", "")
    return F.when(text.rlike(_INTEGER), cleaned.try_cast("bigint"))


def shift_hours(ts: Column, hours: int) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours))
