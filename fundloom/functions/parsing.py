"""Strict string parsers that return null for invalid input.

Spark's built-in casts are lenient: they accept ``NaN`` and ``5d`` as numbers, ``2024-03`` as a date
and ``7.5`` as the integer 7. These functions validate the format before casting.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"[0-9]+"
PLAIN_NUMBER = r"[+-]?([0-9]++(\.[0-9]*)?|\.[0-9]+)"
NUMBER = PLAIN_NUMBER + r"([eE][+-]?[0-9]+)?"
ISO_DATETIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"
DAY_FIRST_DATE = r"[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_double(text: Column) -> Column:
    """Parse an ASCII number with optional sign, fraction and exponent as a double."""
    return F.when(matches_fully(text, NUMBER), text.try_cast("double"))


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a number as the given decimal type, rounding half away from zero; null on overflow."""
    decimal_value = text.try_cast(data_type)
    # Even try_cast throws on a very large exponent, so estimate the magnitude as a double first.
    magnitude = F.abs(parse_double(text))
    return (
        F.when(matches_fully(text, PLAIN_NUMBER), decimal_value)
        .when(magnitude == 0, F.lit(0).cast(data_type))
        .when(magnitude < 1e38, decimal_value)
    )


def parse_digits(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint; null on overflow."""
    return F.when(matches_fully(text, DIGITS), text.try_cast("bigint"))


def parse_whole_number(text: Column) -> Column:
    """Parse an integer value such as ``7``, ``7.0`` or ``7e3`` as a bigint; null on overflow."""
    # Inspect the digits directly, because any cast would round away a tiny fractional part.
    digits = F.regexp_replace(text, r"[eE].*|[^0-9]", "")
    n_significant = F.length(F.rtrim(digits, F.lit("0")))
    n_trailing_zeros = F.length(digits) - n_significant
    scale = F.length(F.regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = F.coalesce(
        F.regexp_extract(text, r"[eE](.*)", 1).try_cast("double"), F.lit(0)
    )
    is_integer = (n_significant == 0) | (scale - n_trailing_zeros <= exponent)
    return F.coalesce(
        parse_digits(text),
        F.when(is_integer, parse_decimal(text, "decimal(20,0)").try_cast("bigint")),
    )


def parse_moment(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp from ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``.

    Falls back to the datetime patterns in ``other_formats``, in order.
    """
    iso_timestamp = F.when(
        matches_fully(text, ISO_DATETIME), text.try_cast("timestamp_ntz")
    )
    fallbacks = [
        F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")
        for fmt in other_formats
    ]
    return F.coalesce(iso_timestamp, *fallbacks)


def parse_day_first_date(text: Column) -> Column:
    """Parse a date in ``dd-MM-yyyy`` format."""
    iso_text = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(matches_fully(text, DAY_FIRST_DATE), iso_text.try_cast("date"))
