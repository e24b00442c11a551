"""Parse downloaded lines into typed records. Invalid lines are rejected without failing the job."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import scratch
from landfall.functions.delimited import field_count, parse_field, split_fields
from landfall.sinks.merges import append_distinct, append_missing
from landfall.sinks.tables import TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import (
    AIRPORT_CODES,
    CITY_DEMOGRAPHICS,
    CITY_READINGS,
    DOWNLOAD_LINES,
)
from landfall.sources.readers import Sources, read_source

# Each feed uses the columns, column order and separator of its corresponding source.
FEEDS = {
    "airports": AIRPORT_CODES,
    "demographics": CITY_DEMOGRAPHICS,
    "city_temperatures": CITY_READINGS,
}

IS_HEADER = "line_no = 1"

# Columns identifying a record's origin, ordered so that later downloads compare greater.
PROVENANCE_COLUMNS = ("fetched_on", "file_name", "line_no")

STAGED_READINGS = TableLayout(
    "staged_city_readings",
    {"fetched_on": "date", **CITY_READINGS.columns},
    ("fetched_on",),
)


def rejected_lines_layout(feed: str) -> TableLayout:
    """Return the layout of the table that stores a feed's rejected lines."""
    columns = {
        "file_name": "string",
        "line_no": "bigint",
        "rejection": "string",
        "line": "string",
    }
    return TableLayout(f"rejected_lines/{feed}", columns)


def parse_lines(
    lines_df: DataFrame,
    feed: str,
    required: Sequence[str] = (),
    separator: str | None = None,
) -> DataFrame:
    """Parse a feed's non-header lines using the declared schema of its source.

    Each row has provenance columns, typed fields and a `rejection`: null if valid, otherwise
    "field_count", "bad_<field>" or "missing_<field>". The raw `line` is kept only if rejected.
    """
    layout = FEEDS[feed]
    separator = separator or layout.separator
    field_count_matches = field_count(F.col("line"), F.lit(separator)) == len(
        layout.columns
    )
    lines_df = (
        lines_df.filter(F.col("feed") == feed)
        .filter(f"NOT {IS_HEADER}")
        .withColumn("fits", field_count_matches)
    )

    # Wrap the split in a generator (explode) so it runs once per line. As a plain column, Spark
    # would inline it into every downstream filter predicate.
    raw_fields = F.when(
        F.col("fits"), split_fields(F.col("line"), separator, layout.columns)
    )
    lines_df = lines_df.withColumn("text", F.explode(F.array(raw_fields)))
    typed_df = lines_df.withColumns(
        {
            name: parse_field(F.col(f"text.{name}"), data_type)
            for name, data_type in layout.columns.items()
        }
    )

    rejection_rules = {"field_count": "NOT fits"}
    for name, data_type in layout.columns.items():
        if data_type != "string":
            rejection_rules[f"bad_{name}"] = (
                f"text.`{name}` IS NOT NULL AND `{name}` IS NULL"
            )
    rejection_rules |= {f"missing_{name}": f"`{name}` IS NULL" for name in required}
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in rejection_rules.items()
    )
    return typed_df.withColumn(
        "rejection", F.expr(f"CASE {when_clauses} END")
    ).selectExpr(
        *PROVENANCE_COLUMNS,
        *layout.columns,
        "rejection",
        "if(rejection IS NULL, NULL, line) AS line",
    )


def filter_valid_records(
    warehouse: Warehouse, job: str, parsed_df: DataFrame
) -> DataFrame:
    """Return the valid records and write accepted and rejected line counts to the run log."""
    counts = dict(parsed_df.groupBy("rejection").count().collect())
    accepted_count = counts.pop(None, 0)
    rejection_metrics = {
        f"lines_rejected:{reason}": count for reason, count in sorted(counts.items())
    }
    warehouse.record(
        job,
        lines_accepted=accepted_count,
        lines_rejected=sum(counts.values()),
        **rejection_metrics,
    )
    return parsed_df.filter("rejection IS NULL").drop("rejection", "line")


@contextmanager
def vetted_records(
    warehouse: Warehouse, job: str, sources: Sources, feed: str, since: date
) -> Iterator[DataFrame]:
    """Parse a feed once, store its rejected lines, and yield valid records with non-null keys.

    The yielded DataFrame is only usable inside the `with` block. Downloads fetched before `since`
    are skipped, so scheduled runs can avoid reprocessing them.
    """
    lines_df = read_source(warehouse.spark, sources, DOWNLOAD_LINES)
    lines_df = lines_df.filter(f"fetched_on >= DATE '{since.isoformat()}'")
    with scratch.scope(warehouse.spark):
        parsed_df = scratch.materialize(
            parse_lines(lines_df, feed, required=FEEDS[feed].key)
        )
        rejected_table = warehouse.table(rejected_lines_layout(feed))
        append_missing(
            rejected_table,
            parsed_df.filter("rejection IS NOT NULL"),
            DOWNLOAD_LINES.key,
        )
        yield filter_valid_records(warehouse, job, parsed_df)


def read_airport_csv(
    spark: SparkSession, sources: Sources, output_dir: str | None = None
) -> DataFrame:
    """Read airport downloads into typed rows, keeping duplicates. Codes and "NA" remain strings."""
    parsed_df = parse_lines(read_source(spark, sources, DOWNLOAD_LINES), "airports")
    valid_df = filter_valid_records(
        Warehouse(spark, output_dir), "read_airport_csv", parsed_df
    )
    return valid_df.select("file_name", *AIRPORT_CODES.columns)


def read_demographics_csv(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    separator: str = CITY_DEMOGRAPHICS.separator,
) -> DataFrame:
    """Read census downloads into typed rows with normalized column names, keeping duplicates."""
    lines_df = read_source(spark, sources, DOWNLOAD_LINES)
    parsed_df = parse_lines(lines_df, "demographics", separator=separator)
    valid_df = filter_valid_records(
        Warehouse(spark, output_dir), "read_demographics_csv", parsed_df
    )
    return valid_df.select("file_name", *CITY_DEMOGRAPHICS.columns)


def stage_temperature_csv(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    since: date = date.min,
) -> DataFrame:
    """Stage the temperature downloads in a typed, deduplicated Parquet table and return it.

    Conflicting values for the same city and date are all retained. Staging is idempotent.
    """
    job = "stage_temperature_csv"
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(STAGED_READINGS)
    with vetted_records(
        warehouse, job, sources, "city_temperatures", since
    ) as valid_df:
        append_distinct(table, valid_df)
    return table.read()
