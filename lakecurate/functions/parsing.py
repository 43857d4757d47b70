"""Tolerant parsers for the text fields of the raw exports.

Every parser returns NULL for text it cannot read instead of failing the job, and none depends on
the session time zone: wall-clock times are read as UTC explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, surrounded by optional white space.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# The one non-numeric spelling that reads as a number: not-a-number.
NAN_TEXT = r"^\s*NaN\s*$"
# A whole number, for declared counts.
WHOLE_NUMBER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# A payment time in its one accepted layout.
PAYMENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(text: Column | str) -> Column:
    """Text as a double: signs, decimals and exponents, spaces around; 'NaN' is NaN; else NULL."""
    text = _col(text)
    return F.when(text.rlike(NUMBER_TEXT) | text.rlike(NAN_TEXT), text.try_cast("double"))


def parse_whole_number(text: Column | str) -> Column:
    """Text as a BIGINT when it is a whole number, else NULL."""
    text = _col(text)
    return F.when(text.rlike(WHOLE_NUMBER_TEXT), text.try_cast("bigint"))


def reading_date_key(reading_time: Column | str) -> Column:
    """The reading-day key: the first eight characters of the reading time, not validated."""
    return F.substring(_col(reading_time), 1, 8)


def parse_reading_timestamp(reading_time: Column | str) -> Column:
    """Leading digits of the reading time as a UTC timestamp when they are a valid
    ``yyyyMMddHHmmss`` time of exactly 14 digits; trailing text such as a zone name is ignored."""
    digits = F.regexp_extract(_col(reading_time), r"^[0-9]+", 0)
    return F.when(
        F.length(digits) == 14,
        F.try_to_timestamp(F.concat(digits, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ")),
    )


def parse_reading_date(day_key: Column | str) -> Column:
    """The eight-character day key as a date when it is a valid ``yyyyMMdd`` date, else NULL."""
    day_key = _col(day_key)
    return F.when(day_key.rlike(r"^[0-9]{8}$"), F.try_to_date(day_key, "yyyyMMdd"))


def parse_payment_time(paid_at: Column | str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` payment time read as UTC, NULL for any other layout."""
    paid_at = _col(paid_at)
    return F.when(
        paid_at.rlike(PAYMENT_TIME_TEXT),
        F.try_to_timestamp(F.concat(paid_at, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")),
    )


def parse_payment_day(paid_at: Column | str) -> Column:
    """The calendar day of a valid payment time, without any time-zone shift."""
    paid_at = _col(paid_at)
    return F.when(parse_payment_time(paid_at).isNotNull(), F.to_date(F.substring(paid_at, 1, 10)))


def strip_white_space(text: Column | str) -> Column:
    """Text with leading and trailing white space removed."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def account_key(account_number: Column | str) -> Column:
    """Account number without surrounding white space or leading zeros; all zeros give '0'."""
    stripped = strip_white_space(account_number)
    return F.when(stripped.rlike(r"^0+$"), F.lit("0")).otherwise(
        F.regexp_replace(stripped, r"^0+", ""))


def country_key(country: Column | str) -> Column:
    """Country text trimmed of white space and upper-cased, so case and padding do not matter."""
    return F.upper(strip_white_space(country))
