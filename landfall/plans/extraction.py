"""Read sources for build and load jobs, logging row counts and quarantining malformed records."""

import zlib
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall import scratch
from landfall.frames import union_all
from landfall.sinks.tables import TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.csv_files import PARSE_ERROR_TYPES
from landfall.sources.layouts import SourceLayout
from landfall.sources.readers import (
    RECORD_COLUMNS,
    Sources,
    get_source,
    read_records,
    list_source_paths,
)

# The run log metric for a source's valid row count is named `<prefix><source name>`.
ROWS_READ_PREFIX = "rows_read:"


def malformed_layout(layout: SourceLayout) -> TableLayout:
    """Return a source's quarantine table layout. Rereading the same paths overwrites their rows."""
    columns = {"source": "string", **RECORD_COLUMNS, "delivery": "bigint"}
    return TableLayout(f"malformed/{layout.name}", columns, ("delivery",))


def sound_rows(
    warehouse: Warehouse,
    job: str,
    sources: Sources,
    layout: SourceLayout,
    paths: list[str] | None = None,
) -> DataFrame:
    """Read the valid rows of a source, or of the given `paths`, for a job that scans repeatedly.

    Columnar files are cheap to rescan. Other formats are parsed once and materialized as Parquet.
    Malformed CSV records are quarantined, and counted in the run log as `<fault>:<source>`.
    """
    source = get_source(sources, layout)
    paths = list_source_paths(warehouse.spark, source) if paths is None else paths
    records = read_records(warehouse.spark, source, layout, paths)
    if "fault" not in records.columns:
        return (
            records
            if source.format in ("parquet", "orc")
            else scratch.materialize(records)
        )

    is_malformed = F.isnotnull("fault")
    records = scratch.materialize(
        records.withColumns(
            {name: F.when(is_malformed, F.col(name)) for name in RECORD_COLUMNS}
        )
    )
    malformed = records.filter(is_malformed)
    table = warehouse.table(malformed_layout(layout))
    counts = dict(malformed.groupBy("fault").count().collect())
    if counts or table.exists():
        delivery_id = zlib.crc32("\n".join(paths).encode())
        lineage_cols = {"source": F.lit(layout.name), "delivery": F.lit(delivery_id)}
        table.overwrite_partitions(
            malformed.withColumns(lineage_cols), [f"delivery={delivery_id}"]
        )
    warehouse.record(
        job,
        **{
            f"{error}:{layout.name}": counts.get(error, 0)
            for error in PARSE_ERROR_TYPES
        },
    )
    return records.filter(~is_malformed).drop(*RECORD_COLUMNS)


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `row_count` for each table, in a single query."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )


def extract(
    warehouse: Warehouse, job: str, sources: Sources, *layouts: SourceLayout
) -> list[DataFrame]:
    """Read each source's valid rows with `sound_rows` and record the row counts in the run log.

    The counts come from a separate query that reads no columns. An observed metric would
    double-count rows when Spark reruns a task after losing an executor.
    """
    source_dfs = {
        layout.name: sound_rows(warehouse, job, sources, layout) for layout in layouts
    }
    counts = count_rows(source_dfs).collect()
    warehouse.record(job, **{ROWS_READ_PREFIX + name: count for name, count in counts})
    return list(source_dfs.values())


def get_latest_source_counts(warehouse: Warehouse) -> DataFrame:
    """Return each source's latest logged row count as `table_name` and `row_count`."""
    counts = warehouse.run_log().filter(F.col("figure").startswith(ROWS_READ_PREFIX))
    return counts.groupBy(
        F.replace("figure", F.lit(ROWS_READ_PREFIX)).alias("table_name")
    ).agg(F.max_by("value", "recorded_at").cast("bigint").alias("row_count"))
