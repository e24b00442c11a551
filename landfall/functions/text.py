"""String normalization for names and manually entered codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Uppercase a name or code and trim surrounding spaces."""
    return F.trim(F.upper(text))


def strip_leading_zeros(text: Column) -> Column:
    """Strip leading zeros, so "00042" becomes "42" and "000" becomes "0"."""
    stripped = F.ltrim(text, F.lit("0"))
    return F.when(stripped != "", stripped).otherwise(F.substring(text, 1, 1))


def starts_with_any(text: Column, prefixes: tuple[str, ...]) -> Column:
    """Check whether the text starts with any of the prefixes (case-sensitive)."""
    has_prefix = F.lit(False)
    for prefix in prefixes:
        has_prefix |= text.startswith(prefix)
    return has_prefix
