"""Validate and profile CSV downloads using their headers instead of a declared schema."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.downloads.records import FEEDS, IS_HEADER
from landfall.functions.delimited import field_count, parse_field, split_fields
from landfall.operators.joins import lookup
from landfall.sinks.tables import TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import DOWNLOAD_LINES
from landfall.sources.readers import Sources, read_source

QUARANTINE = TableLayout(
    "quarantine",
    {
        "file_name": "string",
        "line_no": "bigint",
        "reason": "string",
        "expected_fields": "int",
        "found_fields": "int",
        "line": "string",
    },
)

# A column is inferred as the first type that parses all its values, falling back to string.
_CANDIDATE_TYPES = ("int", "bigint", "double", "date")


def _with_feed_separator(build_expr: Callable[[str], Column]) -> Column:
    """Build an expression using each row's feed separator. Unknown feeds default to a comma."""
    expr = build_expr(",")
    for feed, layout in FEEDS.items():
        if layout.separator != ",":
            expr = F.when(
                F.col("feed") == feed, build_expr(layout.separator)
            ).otherwise(expr)
    return expr


def add_field_counts(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into headers and data rows, and add their field counts.

    Both get `expected_fields`, which is null for files without a header. Data rows also get
    `found_fields`.
    """
    num_fields = field_count(F.col("line"), _with_feed_separator(F.lit))
    headers_df = lines_df.filter(IS_HEADER).withColumn("expected_fields", num_fields)
    body_df = lines_df.filter(f"NOT {IS_HEADER}").withColumn("found_fields", num_fields)
    expected_counts_df = headers_df.select("file_name", "expected_fields")
    return headers_df, lookup(body_df, expected_counts_df, "file_name", "left")


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return lines whose field count does not match their file's header, with a `reason`."""
    _, body_df = add_field_counts(lines_df)
    reason_expr = """CASE WHEN expected_fields IS NULL THEN 'no_header'
                     WHEN found_fields = 0 THEN 'empty'
                     WHEN found_fields < expected_fields THEN 'too_few_fields'
                     ELSE 'too_many_fields' END"""
    malformed_df = body_df.filter("found_fields IS DISTINCT FROM expected_fields")
    return malformed_df.withColumn("reason", F.expr(reason_expr)).select(
        *QUARANTINE.columns
    )


def quarantine_csv_lines(
    spark: SparkSession, sources: Sources, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return downloaded lines whose field count does not match the header."""
    table = Warehouse(spark, output_dir).table(QUARANTINE)
    table.overwrite(find_malformed_lines(read_source(spark, sources, DOWNLOAD_LINES)))
    return table.read()


def _fields(width: int, separator: str) -> Column:
    """Split `line` into an array of `width` fields. The lambda makes Spark parse it only once."""
    names = [f"field_{position}" for position in range(width)]
    parsed = F.array(split_fields(F.col("line"), separator, names))
    return F.transform(
        parsed, lambda record: F.array(*(record[name] for name in names))
    )[0]


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer each file's narrowest column types from all lines with the expected field count."""
    headers_df, body_df = add_field_counts(lines_df)
    headers_df = headers_df.filter("expected_fields > 0")
    # Bucket widths by rounding up to a power of two. This limits the number of distinct widths
    # without letting a malformed header with thousands of fields slow down parsing of other files.
    width_bucket = F.expr("shiftleft(1, int(ceil(log2(expected_fields))))")
    fields = F.lit(None).cast("array<string>")
    for (width,) in headers_df.select(width_bucket).distinct().collect():
        fields = F.when(
            width_bucket == width, _with_feed_separator(partial(_fields, width))
        ).otherwise(fields)

    def explode_fields(df: DataFrame) -> DataFrame:
        unpadded_fields = F.slice(fields, 1, F.col("expected_fields"))
        return df.select(
            "file_name", F.posexplode(unpadded_fields).alias("offset", "value")
        )

    values_df = explode_fields(body_df.filter("found_fields = expected_fields")).filter(
        "value IS NOT NULL"
    )
    profiles_df = values_df.groupBy("file_name", "offset").agg(
        F.count("*").alias("filled"),
        *(
            F.count(parse_field(F.col("value"), data_type)).alias(data_type)
            for data_type in _CANDIDATE_TYPES
        ),
    )
    when_clauses = " ".join(
        f"WHEN `{data_type}` THEN '{data_type}'" for data_type in _CANDIDATE_TYPES
    )
    columns_df = explode_fields(headers_df).join(
        profiles_df, ["file_name", "offset"], "left"
    )
    return columns_df.selectExpr(
        "file_name",
        "offset + 1 AS position",
        "coalesce(value, '') AS column_name",
        f"CASE filled {when_clauses} ELSE 'string' END AS inferred_type",
        "coalesce(filled, 0) AS filled",
    )


def infer_csv_schemas(spark: SparkSession, sources: Sources) -> DataFrame:
    """Infer each download's schema to reveal columns that invalid values would widen to string."""
    return infer_column_types(read_source(spark, sources, DOWNLOAD_LINES))
