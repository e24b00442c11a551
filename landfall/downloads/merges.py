"""Upsert downloaded records, keeping the last line of the latest download for each key.

Stored rows track their provenance, so merges are idempotent and order-independent.
Downloads are partial, so a merge never deletes keys that are missing from them.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.downloads.records import PROVENANCE_COLUMNS, vetted_records
from landfall.frames import to_ddl_schema, union_all
from landfall.operators.joins import broadcast_if_small
from landfall.operators.keys import all_not_null
from landfall.sinks.tables import ParquetTable, TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import AIRPORT_CODES, CITY_READINGS
from landfall.sources.readers import Sources, read_source

# `line` holds a row's download provenance, or null for rows from the initial load.
_PROVENANCE_TYPE = "struct<fetched_on date, file_name string, line_no bigint>"
_PROVENANCE_EXPR = f"struct({', '.join(PROVENANCE_COLUMNS)}) AS line"

# Downloads contain recent readings, so partitioning by decade avoids rewriting older files.
READING_HISTORY = TableLayout(
    "city_reading_history",
    {
        **CITY_READINGS.columns,
        "origin": "string",
        "line": _PROVENANCE_TYPE,
        "decade": "int",
    },
    partition_by=("decade",),
)
_DECADE_EXPR = "int(year(dt) DIV 10 * 10) AS decade"

_AIRPORT_ATTRIBUTES = {
    name: data_type
    for name, data_type in AIRPORT_CODES.columns.items()
    if name != "ident"
}

# `first_listed` preserves the original attributes when a download overwrites them.
AIRPORT_LIST = TableLayout(
    "airport_list",
    {
        **AIRPORT_CODES.columns,
        "change": "string",
        "line": _PROVENANCE_TYPE,
        "first_listed": f"struct<{to_ddl_schema(_AIRPORT_ATTRIBUTES)}>",
    },
)


def merge_readings(history_table: ParquetTable, updates_df: DataFrame) -> None:
    """Upsert readings, replacing all rows for each incoming city and date with the latest one."""
    history_table.recover()
    key_cols = list(CITY_READINGS.key)
    updates_df = updates_df.selectExpr(
        *CITY_READINGS.columns, _PROVENANCE_EXPR, _DECADE_EXPR
    )
    affected_partitions = history_table.stored_partitions_of(updates_df)
    existing_df = history_table.read().filter(
        history_table.in_partitions(affected_partitions)
    )
    keys_df = broadcast_if_small(updates_df.select(*key_cols).distinct())

    candidates_df = union_all(
        [existing_df.join(keys_df, key_cols, "left_semi"), updates_df]
    )
    latest_df = candidates_df.groupBy(*key_cols, "decade").agg(
        F.expr(
            "max(struct(line, average_temperature, average_temperature_uncertainty)) AS winner"
        ),
        F.expr("if(bool_or(origin <> 'inserted'), 'replaced', 'inserted') AS origin"),
    )
    latest_df = latest_df.select(*key_cols, "decade", "winner.*", "origin")
    history_table.rewrite(
        existing_df.join(keys_df, key_cols, "left_anti").unionByName(latest_df),
        affected_partitions,
    )


def merge_temperature_downloads(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    since: date = date.min,
) -> DataFrame:
    """Upsert the temperature downloads into the city reading history table and return it.

    `origin` indicates whether a reading was "kept" from the initial load, "replaced" the initial
    rows for its city and date, or was "inserted" for a new key.
    """
    job = "merge_temperature_downloads"
    warehouse = Warehouse(spark, output_dir)
    readings_df = read_source(spark, sources, CITY_READINGS).filter(
        all_not_null(*CITY_READINGS.key)
    )
    seed_df = readings_df.distinct().selectExpr(
        "*", "'kept' origin", "NULL line", _DECADE_EXPR
    )
    history_table = warehouse.seeded_table(READING_HISTORY, seed_df)
    with vetted_records(
        warehouse, job, sources, "city_temperatures", since
    ) as updates_df:
        merge_readings(history_table, updates_df)
    return history_table.read().drop("line", "decade")


def merge_airports(airports_table: ParquetTable, updates_df: DataFrame) -> None:
    """Upsert the latest record per airport, replacing the whole row, and set its change type."""
    airports_table.recover()
    attributes = F.struct(*_AIRPORT_ATTRIBUTES)
    updates_df = updates_df.selectExpr(*AIRPORT_CODES.columns, _PROVENANCE_EXPR)
    original_attributes = F.when(F.isnull("line"), attributes).otherwise(
        F.col("first_listed")
    )
    merged_df = (
        union_all([airports_table.read(), updates_df])
        .groupBy("ident")
        .agg(
            F.max(F.struct("line", attributes.alias("details"))).alias("winner"),
            F.max(original_attributes).alias("first_listed"),
        )
    )
    change_expr = """CASE WHEN first_listed IS NULL THEN 'inserted'
                     WHEN first_listed <> winner.details THEN 'updated'
                     ELSE 'unchanged' END AS change"""
    airports_table.rewrite(
        merged_df.selectExpr("*", "winner.details.*", "winner.line", change_expr)
    )


def merge_airport_downloads(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    since: date = date.min,
) -> DataFrame:
    """Upsert the airport downloads into the airport table and return it.

    `change` indicates whether an airport is "inserted", "updated" or "unchanged" relative to the
    initial load.
    """
    job = "merge_airport_downloads"
    warehouse = Warehouse(spark, output_dir)
    seed_df = read_source(spark, sources, AIRPORT_CODES).distinct()
    seed_df = seed_df.selectExpr(
        "*", "'unchanged' change", "NULL line", "NULL first_listed"
    )
    airports_table = warehouse.seeded_table(AIRPORT_LIST, seed_df)
    with vetted_records(warehouse, job, sources, "airports", since) as updates_df:
        merge_airports(airports_table, updates_df)
    return airports_table.read().drop("line", "first_listed")
