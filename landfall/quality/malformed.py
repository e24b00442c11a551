"""Source extraction that quarantines malformed records instead of silently producing nulls."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall import scratch
from landfall.frames import create_local_df
from landfall.plans.extraction import sound_rows
from landfall.session import run_concurrently
from landfall.sinks.tables import TableLayout
from landfall.sinks.warehouse import Warehouse, recorded_figures
from landfall.sources.csv_files import PARSE_ERROR_TYPES
from landfall.sources.layouts import STAR_SOURCES, SourceLayout
from landfall.sources.readers import Sources

# Output subdirectory for valid rows. Other jobs can use it as their source directory.
EXTRACTED = "extracted"

_JOB = "count_malformed_source_rows"
_COUNT_COLUMNS = ("rows_read", "rows_sound", *PARSE_ERROR_TYPES, "null_fields")


def count_malformed_source_rows(
    spark: SparkSession, sources: Sources, output_dir: str | None = None
) -> DataFrame:
    """Extract the seven sources to typed Parquet, counting and quarantining malformed records.

    A CSV record is classified as `wrong_width` if its field count differs from the header's.
    Otherwise it is a `bad_value` if a field does not parse as its column's type: a valid yyyy-mm-dd
    date, a number or an integer. 7.0 is accepted as an integer; 7.5 and a 7 padded with spaces are
    not. Malformed records are written unchanged to `malformed/<source>`. `null_fields` counts the
    nulls and empty strings in the valid rows. Duplicates are included in all counts.
    """
    warehouse = Warehouse(spark, output_dir)
    actions = (
        partial(_extract_and_count, warehouse, sources, layout)
        for layout in STAR_SOURCES
    )
    schema = {"table_name": "string", **dict.fromkeys(_COUNT_COLUMNS, "bigint")}
    return create_local_df(spark, schema, run_concurrently(spark, actions))


def _extract_and_count(
    warehouse: Warehouse, sources: Sources, layout: SourceLayout
) -> tuple:
    table = warehouse.table(
        TableLayout(f"{EXTRACTED}/{layout.name}.parquet", layout.columns)
    )
    with scratch.scope(warehouse.spark), recorded_figures() as metrics:
        table.overwrite(sound_rows(warehouse, _JOB, sources, layout))
    error_counts = [
        metrics.get(f"{error}:{layout.name}", 0) for error in PARSE_ERROR_TYPES
    ]

    null_count_sql = " + ".join(
        f"count_if(`{name}` IS NULL)" for name in layout.columns
    )
    n_valid, n_nulls = (
        table.read().replace("", None).selectExpr("count(*)", null_count_sql).first()
    )
    warehouse.record(
        _JOB, **{f"rows_sound:{layout.name}": n_valid, f"nulls:{layout.name}": n_nulls}
    )
    return layout.name, n_valid + sum(error_counts), n_valid, *error_counts, n_nulls
