"""Quote-aware predicates for raw CSV lines and records."""

from pyspark.sql import Column

from fundloom.functions.parsing import matches_fully

# A field is quoted only if it starts with a quote; inside it, a doubled quote is an escaped quote.
_REST_OF_QUOTED_FIELD = r'(?:[^"]++|"")*+"[^,]*+'
_FIELD = rf'(?:"{_REST_OF_QUOTED_FIELD}|(?!")[^,]*+)'
_REMAINING_FIELDS = rf"(?:,{_FIELD})*+"


def has_more_fields(record: Column, n_fields: int) -> Column:
    """Check whether a raw record has more than ``n_fields`` fields."""
    return record.rlike(rf"\A(?:{_FIELD},){{{n_fields}}}+")


def opens_quotes(line: Column) -> Column:
    """Check whether a line that starts outside a quoted field ends inside one."""
    return line.contains('"') & ~matches_fully(line, _FIELD + _REMAINING_FIELDS)


def closes_quotes(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field ends outside one."""
    return line.contains('"') & matches_fully(
        line, _REST_OF_QUOTED_FIELD + _REMAINING_FIELDS
    )
