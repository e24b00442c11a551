"""Tables stored as plain Parquet directories that any engine can read. Single writer per table."""

import json
import secrets
from collections.abc import Callable, Collection
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import files, scratch
from landfall.frames import Columns, create_empty_df, create_local_df, to_ddl_schema
from landfall.operators.id_sets import build_id_range_filter
from landfall.session import (
    for_unsorted_write,
    cap_scan_partition_size,
    get_scan_limit,
    scale_shuffle_partitions,
)
from landfall.sinks.large_files import repartition_by_file

# Within a partition, rows with the same value in this column are written to the same file.
FILE_NUMBER = "_file_number"

# Numbered files with up to this many rows are shuffled row by row and sorted by the writing task.
SMALL_FILE_ROWS = 200_000

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and physical file layout.

    id_column: a non-null integer id. Each file is sorted by it, so that id lookups can skip most
        Parquet pages.
    rebalance: shuffle rows by partition before writing, which avoids a small file per task and
        partition. Spark splits large partitions again, so a skewed one still gets many writers.
    """

    name: str
    columns: Columns
    partition_by: tuple[str, ...] = ()
    id_column: str | None = None
    rebalance: bool = True


class ParquetTable:
    """A table backed by a directory of Parquet files.

    A partition is named by its relative path, such as `year=2016/month=4`. Methods that accept or
    return partition names support numeric and date partition columns.
    """

    def __init__(self, spark: SparkSession, root: str, layout: TableLayout):
        self.spark = spark
        self.layout = layout
        self.path = f"{root}/{layout.name}"
        self._root = root
        self._staging = f"{root}/_staging/{layout.name}"
        self._pending = f"{self._staging}/pending.json"

    def without_rebalance(self) -> "ParquetTable":
        """Return this table with rebalancing disabled, for rows already clustered by partition."""
        return ParquetTable(
            self.spark, self._root, replace(self.layout, rebalance=False)
        )

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet.

        The explicit schema prevents Spark from inferring partition column types.
        """
        if not self.exists():
            return create_empty_df(self.spark, self.layout.columns)
        cap_scan_partition_size(self.spark)
        columns = self.layout.columns
        df = self.spark.read.schema(to_ddl_schema(columns)).parquet(self.path)
        scale_shuffle_partitions(self.spark, df)
        return df.select(*columns)

    def partitions(self) -> set[str]:
        """Return the names of all partitions that have a directory."""
        partition_cols = self.layout.partition_by
        paths = files.glob(
            self.spark, "/".join([self.path, *(f"{name}=*" for name in partition_cols)])
        )
        return {"/".join(path.split("/")[-len(partition_cols) :]) for path in paths}

    def stored_partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the existing partitions that rows of `df` belong to.

        Uses a semi join on the partition listing, so the collect is bounded by the partition count.
        """
        partitions_df = create_local_df(
            self.spark, {"name": "string"}, list(zip(self.partitions()))
        )
        values_df = df.select(*self.layout.partition_by).distinct()
        matched_df = partitions_df.join(
            values_df.select(self._partition_name().alias("name")), "name", "semi"
        )
        return {name for (name,) in matched_df.collect()}

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Return a predicate matching the given partitions. It supports partition pruning."""
        return self._partition_name().isin(sorted(partitions))

    def read_overlapping(self, df: DataFrame, key: Collection[str]) -> DataFrame:
        """Read the table, pruning partitions and id ranges that cannot contain a key from `df`.

        Both filters are pushed down to the scan, so the amount read scales with the batch.
        """
        layout, existing_df = self.layout, self.read()
        if not self.exists():
            return existing_df
        if layout.partition_by and set(layout.partition_by) <= set(key):
            existing_df = existing_df.filter(
                self.in_partitions(self.stored_partitions_of(df))
            )
        if layout.id_column in key:
            existing_df = existing_df.filter(
                build_id_range_filter(df, layout.id_column)
            )
        return existing_df

    def data_files(self) -> DataFrame:
        """List each file's partition values, `path`, `bytes` and `written_at` without opening it."""
        columns = self.layout.columns
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )

        def extract_partition_value(name: str) -> Column:
            raw_value = F.regexp_extract("path", f".*/{name}=([^/]*)/", 1)
            return raw_value.try_cast(columns[name]).alias(name)

        return files_df.select(
            *map(extract_partition_value, self.layout.partition_by),
            F.col("_metadata.file_path").alias("path"),
            F.col("length").alias("bytes"),
            F.col("modificationTime").alias("written_at"),
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(df, "overwrite", {"partitionOverwriteMode": "static"})

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicates."""
        # With the default attempt id, the commit would also publish any files that a killed run
        # left in the table's `_temporary` directory, duplicating their rows.
        attempt_id = 1 + secrets.randbelow(2**31 - 1)
        self._write(
            df, "append", {"mapreduce.job.application.attempt.id": str(attempt_id)}
        )

    def overwrite_partitions(
        self, df: DataFrame, partitions: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in `df`, leaving other partitions untouched.

        Existing partitions that are listed in `partitions` but have no rows in `df` are truncated.
        """
        targets = self.partitions() & set(partitions) if partitions else set()
        to_truncate = targets - self.stored_partitions_of(df) if targets else ()
        self._write(df, "overwrite", {"partitionOverwriteMode": "dynamic"})
        for partition in to_truncate:
            empty_df = create_empty_df(self.spark, self.layout.columns).drop(
                *self.layout.partition_by
            )
            empty_df.write.parquet(f"{self.path}/{partition}", mode="overwrite")

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite some partitions, or the whole table, with rows derived from the table itself.

        An interrupted overwrite would lose the only copy of those rows, so they are staged first
        and a pending manifest lets `recover` finish the write. `validate` receives the staged rows
        and can raise to abort the rewrite, leaving the table unchanged.
        """
        with files.temporary_folder(self.spark, self._staging) as staging_dir:
            staged_df = scratch.store(self._conform(df), f"{staging_dir}/rows")
            if validate:
                validate(staged_df)
            manifest = {"rows": f"{staging_dir}/rows", "partitions": partitions}
            files.write_text(
                self.spark, self._pending, json.dumps(manifest, default=sorted) + "\n"
            )
            self.recover()

    def recover(self) -> None:
        """Finish a pending `rewrite`, if any. Call this before deriving rows for the next one."""
        if not files.exists(self.spark, self._pending):
            return
        manifest_json = files.read_text(self.spark, self._pending)
        # Without a trailing newline, the manifest write was interrupted before the table changed.
        if not manifest_json.endswith("\n"):
            return
        manifest = json.loads(manifest_json)
        staged_df = self.spark.read.parquet(manifest["rows"])
        if manifest["partitions"] is None:
            self.overwrite(staged_df)
        else:
            self.overwrite_partitions(staged_df, manifest["partitions"])
        files.write_text(self.spark, self._pending, "")

    def _partition_name(self) -> Column:
        segments = ", ".join(
            f"'{name}=' || coalesce(string(`{name}`), '{_NULL_PARTITION}')"
            for name in self.layout.partition_by
        )
        return F.expr(f"concat_ws('/', {segments})")

    def _conform(self, df: DataFrame) -> DataFrame:
        casts = [
            f"CAST(`{name}` AS {dtype}) `{name}`"
            for name, dtype in self.layout.columns.items()
        ]
        return df.selectExpr(*casts, *{FILE_NUMBER}.intersection(df.columns))

    def _write(self, df: DataFrame, mode: str, options: dict[str, str]) -> None:
        with self._arranged(self._conform(df)) as output_df:
            writer = output_df.write.partitionBy(*self.layout.partition_by).options(
                **options
            )
            # A file can be split across tasks only at row group boundaries.
            writer = writer.option("parquet.block.size", get_scan_limit(self.spark))
            writer.parquet(self.path, mode=mode)

    def _arranged(self, df: DataFrame) -> AbstractContextManager[DataFrame]:
        if FILE_NUMBER in df.columns:
            return self._by_file(df)
        if self.layout.partition_by and self.layout.rebalance:
            df = df.hint("rebalance", *self.layout.partition_by)
        return nullcontext(self._in_id_order(df))

    def _in_id_order(self, df: DataFrame) -> DataFrame:
        if not self.layout.id_column:
            return df
        return df.sortWithinPartitions(*self.layout.partition_by, self.layout.id_column)

    def _by_file(self, df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Repartition to one task per numbered file. Collects one row count per file."""
        layout = self.layout
        file_key = [*self.layout.partition_by, FILE_NUMBER]
        file_counts = df.groupBy(*file_key).count().collect()
        columns = {**dict(df.select(*file_key).dtypes), "_task": "int"}
        tasks_df = create_local_df(
            self.spark, columns, [(*row[:-1], i) for i, row in enumerate(file_counts)]
        )
        join_condition = [df[name].eqNullSafe(tasks_df[name]) for name in file_key]
        assigned_df = df.join(F.broadcast(tasks_df), join_condition)
        assigned_df = assigned_df.select(
            *(df[name] for name in layout.columns), "_task"
        )
        if layout.id_column and any(row[-1] > SMALL_FILE_ROWS for row in file_counts):
            return for_unsorted_write(
                repartition_by_file(
                    assigned_df, "_task", len(file_counts), layout.id_column
                )
            )
        assigned_df = assigned_df.repartitionById(len(file_counts) or 1, "_task").drop(
            "_task"
        )
        return nullcontext(self._in_id_order(assigned_df))
