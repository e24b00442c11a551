"""Batch and streaming readers that apply a source's declared schema, for any location or format."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import files
from landfall.frames import Columns, create_empty_df, to_ddl_schema
from landfall.session import cap_scan_partition_size, scale_shuffle_partitions
from landfall.sources.csv_files import Load, read_csv
from landfall.sources.layouts import SourceLayout
from landfall.sources.monthly_files import (
    list_monthly_files,
    extract_file_month,
    monthly_file_glob,
)
from landfall.sources.sas import SAS_FORMAT, read_sas

# Metadata columns that CSV records have in addition to their declared columns.
RECORD_COLUMNS = {"file_path": "string", "fault": "string", "record": "string"}


@dataclass(frozen=True)
class Source:
    """The location and storage format of a source.

    format: "sas7bdat" or any file format that Spark reads.
    options: reader options, such as `sep` for CSV or `maxFilesPerTrigger` for a stream.
    stored_types: physical types of columns that differ from the declared schema, such as
        ids stored as doubles.
    monthly_files: whether `path` holds monthly files, whose names supply each row's `file_month`.
    """

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    stored_types: Columns = field(default_factory=dict)
    monthly_files: bool = False


# Either a directory holding each source as `<name>.parquet`, or a mapping from name to `Source`.
type Sources = str | os.PathLike | Mapping[str, Source]


def get_source(sources: Sources, layout: SourceLayout) -> Source:
    """Resolve the `Source` for a layout from `sources`."""
    if not isinstance(sources, Mapping):
        return Source(f"{os.fspath(sources).rstrip('/')}/{layout.name}.parquet")
    if layout.name not in sources:
        raise ValueError(f"no location is configured for the source {layout.name}")
    return sources[layout.name]


def list_source_paths(spark: SparkSession, source: Source) -> list[str]:
    """List all input paths of a source."""
    if not source.monthly_files:
        return [source.path]
    return [file.path for file in list_monthly_files(spark, source.path, source.format)]


def read_source(
    spark: SparkSession, sources: Sources, layout: SourceLayout
) -> DataFrame:
    """Read all rows of a source with its declared schema."""
    source = get_source(sources, layout)
    return read_files(spark, source, layout, list_source_paths(spark, source))


def read_files(
    spark: SparkSession, source: Source, layout: SourceLayout, paths: list[str]
) -> DataFrame:
    """Read the given source files in a single scan, failing on any malformed CSV record.

    Builds and batch loads quarantine such records instead; see `landfall.plans.extraction`.
    """
    return _fail_on_malformed(read_records(spark, source, layout, paths))


def read_records(
    spark: SparkSession, source: Source, layout: SourceLayout, paths: list[str]
) -> DataFrame:
    """Like `read_files`, but keep malformed records and `RECORD_COLUMNS` for CSV sources."""
    if not paths:
        return create_empty_df(spark, layout.columns)
    if source.format == SAS_FORMAT:
        sas_df = read_sas(
            spark, paths, _stored_columns(source, layout), **source.options
        )
        return _conform(sas_df, source, layout)

    def load(*args, **options) -> DataFrame:
        df = spark.read.load(paths, *args, **options)
        scale_shuffle_partitions(spark, df)
        return df

    return _scan(spark, load, source, layout, paths)


def stream_source(
    spark: SparkSession, sources: Sources, layout: SourceLayout
) -> DataFrame:
    """Like `read_source`, but return a stream that processes each file once."""
    source = get_source(sources, layout)
    if source.format == SAS_FORMAT:
        raise ValueError(
            "SAS files cannot be streamed; land them with ingest_sas_files first"
        )
    path = source.path
    if source.monthly_files:
        # Listing raises on unexpected files that the glob would silently skip.
        list_monthly_files(spark, path, source.format)
        path = monthly_file_glob(path, source.format)
    if files.is_file(spark, path):
        # A streaming file source accepts only a directory or a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    # By default, a stream ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return _fail_on_malformed(
        _scan(spark, partial(reader.load, path), source, layout, [path])
    )


def _stored_columns(source: Source, layout: SourceLayout) -> Columns:
    """Return the declared columns that are stored in the files, with their physical types."""
    return {
        name: source.stored_types.get(name, dtype)
        for name, dtype in layout.columns.items()
        if not (source.monthly_files and name == "file_month")
    }


def _scan(
    spark: SparkSession,
    load: Load,
    source: Source,
    layout: SourceLayout,
    paths: list[str],
) -> DataFrame:
    cap_scan_partition_size(spark)
    columns = _stored_columns(source, layout)
    if source.format == "csv":
        records_df = read_csv(
            spark, load, paths, columns, {"sep": layout.separator, **source.options}
        )
        return _conform(records_df, source, layout, *RECORD_COLUMNS)
    schema = None if source.format == "binaryFile" else to_ddl_schema(columns)
    df = load(source.format, schema, **source.options)
    if source.monthly_files:
        df = df.withColumn("file_path", F.col("_metadata.file_path"))
    return _conform(df, source, layout)


def _conform(
    df: DataFrame, source: Source, layout: SourceLayout, *passthrough_cols: str
) -> DataFrame:
    if source.monthly_files:
        df = df.withColumn("file_month", extract_file_month(F.col("file_path")))
    casts = (
        f"try_cast(`{name}` AS {dtype}) `{name}`"
        for name, dtype in layout.columns.items()
    )
    return df.selectExpr(*casts, *passthrough_cols)


def _fail_on_malformed(df: DataFrame) -> DataFrame:
    if "fault" not in df.columns:
        return df
    error_message = F.format_string(
        "%s has a malformed record (%s): %s", *RECORD_COLUMNS
    )
    # Use a generator: a filter would be pushed below the parsing step and repeat the parsing.
    validated_df = df.select(
        "*", F.explode(F.array(F.assert_true(F.isnull("fault"), error_message)))
    )
    return validated_df.select(*df.drop(*RECORD_COLUMNS).columns)
