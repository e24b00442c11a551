"""Numeric conversions that return null instead of raising on invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1

# Stricter than Spark's casts, which also accept padding, "NaN", "Infinity", "1d" and hexadecimals.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_ZERO_FRACTION_PATTERN = r"\A[+-]?[0-9]+(?:\.0*)?\z"
_SCIENTIFIC_PATTERN = r"\A[+-]?[0-9]*\.?[0-9]*[eE](?:\+?[0-9]{1,3}|-0?[0-9])\z"
_NON_FINITE_PATTERN = r"\A(?i:nan|[+-]?inf(?:inity)?)\z"
_NUMBER_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "float": _DECIMAL_PATTERN,
    "double": _DECIMAL_PATTERN,
}


def truncate_to_int(value: Column) -> Column:
    """Truncate a double toward zero, returning null for NaN, infinity or 32-bit overflow.

    Checks the range first because `try_cast` incurs exception overhead for every invalid value.
    """
    return F.when((value > _INT_MIN - 1) & (value < _INT_MAX + 1), value.cast("int"))


def parse_number(text: Column, data_type: str) -> Column:
    """Parse decimal notation as an int, bigint, float or double, returning null if invalid."""
    return F.when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))


def parse_exported_number(text: Column, data_type: str) -> Column:
    """Parse a number in common export formats, returning null if invalid or out of range.

    Integers may be written as `7.0` or `7E2`, and doubles may be NaN or infinite.
    """
    if data_type not in ("int", "bigint"):
        return F.when(
            text.rlike(f"{_DECIMAL_PATTERN}|{_NON_FINITE_PATTERN}"),
            text.try_cast(data_type),
        )
    integer_part = F.substring_index(text, ".", 1)
    decimal_value = text.try_cast("decimal(38, 19)")
    return F.when(
        text.rlike(_ZERO_FRACTION_PATTERN), integer_part.try_cast(data_type)
    ).when(
        text.rlike(_SCIENTIFIC_PATTERN) & (decimal_value == F.floor(decimal_value)),
        decimal_value.try_cast(data_type),
    )


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above every number."""
    return F.abs(value) < float("inf")
