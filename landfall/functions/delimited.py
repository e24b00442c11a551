"""Parse delimited text. Fields may be double-quoted, with embedded quotes escaped by doubling."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.frames import to_ddl_schema
from landfall.functions.dates import parse_iso_date
from landfall.functions.numbers import parse_exported_number, parse_number

# Spark CSV options for this dialect. Leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_QUOTED_SEGMENT = '"[^"]*"?'


def field_count(line: Column, separator: Column) -> Column:
    """Count a line's fields: 0 if empty, otherwise the number of unquoted separators plus 1."""
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_SEGMENT, "")
    ).otherwise(line)
    separator_bytes = F.octet_length(unquoted) - F.octet_length(
        F.replace(unquoted, separator)
    )
    return F.when(line == "", 0).otherwise(
        (separator_bytes / F.octet_length(separator)).cast("int") + 1
    )


def split_fields(line: Column, separator: str, field_names: Iterable[str]) -> Column:
    """Split a line into a struct of unquoted string fields. Empty fields are null."""
    schema = to_ddl_schema(dict.fromkeys(field_names, "string"))
    return F.from_csv(line, schema, {**CSV_DIALECT, "sep": separator})


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a string field as `data_type`, returning null if it is invalid."""
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_iso_date(text)
    return parse_number(text, data_type)


def parse_exported_field(text: Column, data_type: str) -> Column:
    """Like `parse_field`, but accept any numeric format supported by `parse_exported_number`."""
    if data_type in ("string", "date"):
        return parse_field(text, data_type)
    return parse_exported_number(text, data_type)
