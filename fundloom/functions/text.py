"""Text normalisation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. By default, Spark's trim removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches strings that start and end with a visible ASCII character.
_UNPADDED = r"(?s)\A[!-~].*+(?<=[!-~])"


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    # Trimming with a character set is slow, so skip it in the common case of an unpadded value.
    trimmed = empty_to_null(F.btrim(text, F.lit(WHITE_SPACE)))
    return F.when(text.rlike(_UNPADDED), text).otherwise(trimmed)


def capitalise(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest, unlike ``initcap``, which works per word."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def standardise_enum(text: Column | str, canonical_values: Sequence[str]) -> Column:
    """Map a string to its canonical value, ignoring case. Unmatched strings are left unchanged."""
    lookup = F.map_from_arrays(
        F.lit([value.lower() for value in canonical_values]),
        F.lit(list(canonical_values)),
    )
    return F.coalesce(F.try_element_at(lookup, F.lower(text)), text)
