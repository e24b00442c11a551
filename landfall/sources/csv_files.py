"""CSV reader that matches columns by header name and never silently casts bad values to null.

Each record has its typed values, its raw text in `record`, and any parse error in `fault`:
`wrong_width` if its field count differs from the header's, otherwise `bad_value` if a field cannot
be parsed as its column's type. An empty field is read as null and is not an error.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.frames import Columns, to_ddl_schema
from landfall.functions.delimited import CSV_DIALECT, field_count, parse_exported_field

PARSE_ERROR_TYPES = ("wrong_width", "bad_value")

# A batch or streaming reader's `load` with its paths bound. Takes a format, schema and options.
type Load = Callable[..., DataFrame]


def read_csv(
    spark: SparkSession,
    load: Load,
    paths: list[str],
    columns: Columns,
    options: Mapping[str, str],
) -> DataFrame:
    """Read the declared columns of each record, plus `record`, `fault` and `file_path`."""
    options = {**CSV_DIALECT, "header": "true", **options}
    header = read_header(spark, paths, options) if options["header"] == "true" else None
    column_mapping = match_header(header or list(columns), columns)
    read = (
        _read_records_by_line
        if _is_line_delimited(options)
        else _read_records_with_parser
    )
    records_df = read(load, header or list(columns), options)

    raw_values = {
        name: F.col("fields")[heading] for name, heading in column_mapping.items()
    }
    parsed_values = {
        name: parse_exported_field(raw_values[name], dtype)
        for name, dtype in columns.items()
    }
    cast_failures = (
        (raw_values[name] != "") & F.isnull(f"`{name}`") for name in columns
    )
    error_type = F.when(~F.col("is_whole"), PARSE_ERROR_TYPES[0]).when(
        reduce(Column.__or__, cast_failures), PARSE_ERROR_TYPES[1]
    )
    return (
        records_df.withColumns(parsed_values)
        .withColumn("fault", error_type)
        .drop("fields", "is_whole")
    )


def read_header(
    spark: SparkSession, paths: Sequence[str], options: Mapping[str, str]
) -> list[str] | None:
    """Read the header from one of the files, or return None if the input is empty or missing."""
    try:
        return spark.read.options(**options).csv(list(paths)).columns or None
    except AnalysisException as error:
        if error.getCondition() in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            return None
        raise


def match_header(header: Sequence[str], names: Iterable[str]) -> dict[str, str]:
    """Map each column to its header name, ignoring case and punctuation: "Foreign-born" matches
    `foreign_born`. Raise if a column is missing, since it would otherwise be read as all nulls.
    """
    header_lookup = {_normalise_name(heading): heading for heading in header}
    missing = [name for name in names if _normalise_name(name) not in header_lookup]
    if missing:
        raise ValueError(
            f"no column {', '.join(missing)} in the CSV header {list(header)}"
        )
    return {name: header_lookup[_normalise_name(name)] for name in names}


def _is_line_delimited(options: Mapping[str, str]) -> bool:
    defaults = {**CSV_DIALECT, "multiLine": "false", "encoding": "utf-8", "comment": ""}
    return all(
        options.get(name, value).lower() == value for name, value in defaults.items()
    )


def _read_records_by_line(
    load: Load, header: list[str], options: Mapping[str, str]
) -> DataFrame:
    """Read files as splittable text, one record per line, preserving each raw line."""
    line, fields = F.col("record"), F.col("fields")
    schema = to_ddl_schema(dict.fromkeys(header, "string"))
    records_df = (
        load("text", "record string", **options)
        .where(line != "")
        .select(
            line,
            "_metadata.file_path",
            F.from_csv(line, schema, options).alias("fields"),
            (field_count(line, F.lit(options["sep"])) == len(header)).alias("is_whole"),
        )
    )
    if options["header"] != "true":
        return records_df

    # Check for the longest header name first, so that few lines need a field-by-field comparison.
    expected = [
        heading.lower() for heading in header if not _is_generated_name(heading)
    ]
    actual = F.array(
        *(
            F.lower(fields[heading])
            for heading in header
            if not _is_generated_name(heading)
        )
    )
    error_message = F.concat(
        "file_path", F.lit(" has its columns in another order than other files")
    )
    return records_df.where(
        F.when(~F.lower(line).contains(max(expected, key=len)), True)
        .when(actual == F.lit(expected), False)
        .when(
            F.sort_array(actual) == F.lit(sorted(expected)),
            F.raise_error(error_message),
        )
        .otherwise(True)
    )


def _read_records_with_parser(
    load: Load, header: list[str], options: Mapping[str, str]
) -> DataFrame:
    """Read with Spark's CSV parser. Rows with the right field count get a reserialised `record`."""
    # Make Spark reject a file with a mismatched header instead of reading it by position.
    header_options = {
        "enforceSchema": str(any(map(_is_generated_name, header))).lower()
    }
    overrides = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_misfit",
        "columnPruning": "false",
    }
    schema = to_ddl_schema(dict.fromkeys([*header, "_misfit"], "string"))
    fields = F.struct(*(f"`{heading}`" for heading in header))
    csv_text = F.to_csv(fields, {name: options[name] for name in (*CSV_DIALECT, "sep")})
    return load("csv", schema, **header_options | options | overrides).select(
        F.coalesce("_misfit", csv_text).alias("record"),
        "_metadata.file_path",
        fields.alias("fields"),
        F.isnull("_misfit").alias("is_whole"),
    )


def _is_generated_name(heading: str) -> bool:
    """Return whether Spark generated this column name, e.g. for an unnamed pandas index."""
    return re.fullmatch(r"_c[0-9]+", heading) is not None


def _normalise_name(name: str) -> str:
    return re.sub(r"[^a-z0-9]", "", name.lower())
