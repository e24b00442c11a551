"""Helpers for reading a corpus, building document keys, and joining results back to input rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"
DOCUMENT_KEY_DDL = f"doc {_DOCUMENT_KEY_TYPE}"

_INPUT_PREFIX = "input__"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def document_key() -> Column:
    """Build the `doc` key for joining and sorting documents by id, even with null or duplicate ids.

    The key is cast to the exact type it is read back with. Otherwise a join would add an implicit
    cast and an extra shuffle.
    """
    return (
        F.struct("doc_id", F.xxhash64(text_or_empty()))
        .cast(_DOCUMENT_KEY_TYPE)
        .alias("doc")
    )


def prefix_input_columns(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Prefix all input columns to avoid collisions with operator columns, and add `extra_columns`."""
    renamed = (_quoted_column(name).alias(_INPUT_PREFIX + name) for name in df.columns)
    return df.select(*renamed, *extra_columns)


def input_column(name: str) -> Column:
    """Return a column renamed by `prefix_input_columns`, given its original name."""
    return _quoted_column(_INPUT_PREFIX + name)


def restore_input_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Undo `prefix_input_columns`, and add or replace the columns given in `results`."""
    names = [
        name.removeprefix(_INPUT_PREFIX)
        for name in df.columns
        if name.startswith(_INPUT_PREFIX)
    ]
    existing_names = {name.lower() for name in names}
    return df.select(
        *(results.get(name.lower(), input_column(name)).alias(name) for name in names),
        *(
            column.alias(name)
            for name, column in results.items()
            if name not in existing_names
        ),
    )


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def join_to_texts(
    texts: DataFrame, results: DataFrame, how: str, on: str = "doc"
) -> DataFrame:
    """Join narrow results to text or token rows, using a shuffle hash join to avoid a sort.

    The results grow with the corpus, so they are never broadcast, even when they happen to be small.
    """
    return texts.join(results.hint("shuffle_hash"), on, how)


def merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Aggregate (doc, start, stop) rows into one row per `doc` with a sorted array of `spans`.

    Overlapping and adjacent spans are merged. `stop` is exclusive.
    """
    doc_window = Window.partitionBy("doc").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select("doc", "start", "stop")
        .distinct()
        .withColumn("opens", F.col("start") > prev_max_stop)
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of the spans in an array."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, span: acc + span.stop - span.start
    )
