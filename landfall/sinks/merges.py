"""Append and merge operations for existing tables. Loads are idempotent and safe to retry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall import scratch
from landfall.operators.id_sets import (
    estimate_skewed_ids,
    filter_by_id_bitmaps,
    intersect_id_bitmaps,
)
from landfall.operators.joins import is_broadcastable, lookup
from landfall.operators.latest import deduplicate_by_priority, priority_sort_key
from landfall.sinks.tables import ParquetTable, TableLayout


def deduplicate_and_sort(
    df: DataFrame, layout: TableLayout, order_by: Column
) -> DataFrame:
    """Deduplicate on all table columns, keeping the first row by `order_by`. Requires an id column.

    A single range shuffle on partition and id both co-locates duplicates and arranges the rows for
    writing. Skewed ids are deduplicated beforehand so that they do not overload a task.
    """
    sort_cols = list(
        dict.fromkeys([*layout.partition_by, layout.id_column, *layout.columns])
    )
    row_number = F.row_number().over(Window.partitionBy(*sort_cols).orderBy(order_by))

    def deduplicate(input_df: DataFrame) -> DataFrame:
        return (
            input_df.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")
        )

    if skewed_ids := estimate_skewed_ids(df, layout.id_column):
        is_skewed = F.col(layout.id_column).isin(skewed_ids)
        df = df.filter(~is_skewed).union(deduplicate(df.filter(is_skewed)))
    return deduplicate(df.repartitionByRange(*sort_cols))


def overwrite_distinct(table: ParquetTable, df: DataFrame) -> None:
    """Overwrite a table with the distinct rows (null-safe) in one shuffle. Requires an id column."""
    df = deduplicate_and_sort(df.select(*table.layout.columns), table.layout, F.lit(0))
    table.without_rebalance().overwrite(df)


def append_distinct(table: ParquetTable, df: DataFrame) -> None:
    """Append the distinct rows that are not already in the table, using null-safe equality.

    One grouping drops both duplicates and existing rows; an anti join would add a second shuffle.
    """
    table.recover()
    columns = list(table.layout.columns)
    existing_df = table.read_overlapping(df, columns).selectExpr(
        *columns, "false AS is_new"
    )
    combined_df = df.selectExpr(*columns, "true AS is_new").union(existing_df)
    if table.layout.id_column:
        deduped_df = deduplicate_and_sort(combined_df, table.layout, F.col("is_new"))
        table = table.without_rebalance()
    else:
        deduped_df = combined_df.groupBy(*columns).agg(
            F.every("is_new").alias("is_new")
        )
    table.append(deduped_df.filter("is_new"))


def append_missing(table: ParquetTable, df: DataFrame, key: Sequence[str]) -> None:
    """Append the rows whose key is not already in the table. Keys must be unique and non-null."""
    table.append(df.join(table.read_overlapping(df, key), list(key), "left_anti"))


def upsert(table: ParquetTable, df: DataFrame, priority: Column) -> None:
    """Upsert into a partitioned table, keeping the row per id that `deduplicate_by_priority` picks.

    The ordering is total, so the result does not depend on how rows are split into batches. Only
    existing rows whose id appears in the batch are compared, and only partitions that contain a
    superseded row are rewritten.
    """
    table.recover()
    key = [table.layout.id_column]
    df = df.select(*table.layout.columns)
    if not table.exists():
        table.append(deduplicate_by_priority(df, key, priority))
        return

    deduped_df = scratch.materialize(deduplicate_by_priority(df, key, priority))
    sort_key = priority_sort_key(df, key, priority)
    existing_df, incoming_df = table.read_overlapping(deduped_df, key), deduped_df
    # Most ids appear on only one side. Intersecting the ids first keeps those rows out of the join.
    shared_ids = scratch.materialize(
        intersect_id_bitmaps(existing_df, deduped_df, *key)
    )
    if is_broadcastable(shared_ids):
        existing_df, incoming_df = (
            filter_by_id_bitmaps(side, *key, shared_ids)
            for side in (existing_df, deduped_df)
        )
    joined_df = existing_df.join(
        incoming_df.select(*key, sort_key.alias("challenger")), key
    )
    conflicts_df = scratch.materialize(
        joined_df.select(
            *key,
            *table.layout.partition_by,
            (sort_key < F.col("challenger")).alias("loses"),
        )
    )
    inserts_df = lookup(deduped_df, conflicts_df.filter("NOT loses"), key, "left_anti")
    delete_and_insert(table, conflicts_df.filter("loses"), inserts_df)


def delete_and_insert(
    table: ParquetTable, deletes_df: DataFrame, inserts_df: DataFrame
) -> None:
    """Delete the rows that match `deletes_df` on id and partition, and insert `inserts_df`.

    Insert-only partitions keep their existing files. Inserts are applied before deletes, so a
    failure in between loses no data and a retry removes the stale rows. Neither DataFrame may
    still read lazily from the table.
    """
    layout = table.layout
    affected_partitions = table.stored_partitions_of(deletes_df)
    is_affected = table.in_partitions(affected_partitions)
    table.append(inserts_df.filter(~is_affected))
    if affected_partitions:
        row_key = F.struct(layout.id_column, *layout.partition_by)
        delete_keys_df = deletes_df.select(row_key.alias("gone"))
        existing_df = table.read().filter(is_affected)
        inserts_df = inserts_df.filter(is_affected)
        retained_df = lookup(
            existing_df, delete_keys_df, row_key == F.col("gone"), "left_anti"
        )
        # A broadcast join leaves rows clustered by partition, so they need no rebalance. Small
        # tables are shuffled anyway to compact their files.
        if (
            layout.rebalance
            and is_broadcastable(delete_keys_df)
            and not is_broadcastable(existing_df)
        ):
            table = table.without_rebalance()
            inserts_df = inserts_df.hint("rebalance", *layout.partition_by)
        table.rewrite(retained_df.unionByName(inserts_df), affected_partitions)
