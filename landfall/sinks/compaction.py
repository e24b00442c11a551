"""Compaction of the small files left by appends to a partitioned table. Rows are unchanged."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall import scratch
from landfall.operators.joins import lookup
from landfall.sinks.tables import FILE_NUMBER, ParquetTable


def compact(table: ParquetTable, target_bytes: int) -> None:
    """Compact each partition that has at least twice as many files as its size requires.

    Whole files are merged, oldest first, to preserve the narrow id ranges that loads use for data
    skipping. Merging shrinks the data and may allow further compaction, so this repeats until no
    partition qualifies, which makes it idempotent.
    """
    if target_bytes < 1:
        raise ValueError("target_bytes must be at least 1")
    table.recover()
    window = Window.partitionBy(*table.layout.partition_by)
    byte_offset = F.sum("bytes").over(window.orderBy("written_at", "path")) - F.col(
        "bytes"
    )
    target_file_count = F.ceil(F.sum("bytes").over(window) / target_bytes)
    plan = {
        FILE_NUMBER: F.floor(byte_offset / target_bytes),
        "is_due": F.count("*").over(window) >= 2 * target_file_count,
    }
    with scratch.scope(table.spark):
        while True:
            candidates = scratch.materialize(
                table.data_files().withColumns(plan).filter("is_due")
            )
            if not (partitions := table.stored_partitions_of(candidates)):
                return
            _compact_partitions(
                table, candidates.select("path", FILE_NUMBER), partitions
            )


def _compact_partitions(
    table: ParquetTable, file_map: DataFrame, partitions: set[str]
) -> None:
    source_df = table.read().filter(table.in_partitions(partitions))

    def validate_row_counts(staged_df: DataFrame) -> None:
        old, new = (
            df.groupBy(*table.layout.partition_by).count()
            for df in (source_df, staged_df)
        )
        if not old.exceptAll(new).union(new.exceptAll(old)).isEmpty():
            raise RuntimeError(
                f"the merged files of {table.path} do not hold all of its rows"
            )

    output_df = lookup(
        source_df.withColumn("path", F.col("_metadata.file_path")), file_map, "path"
    )
    table.rewrite(output_df, partitions, validate_row_counts)
