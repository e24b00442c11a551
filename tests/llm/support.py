"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "doc",
    "spans",
    "count",
    "key",
    "found",
    "first",
    "bytes",
    "a.b",
)


def make_words(seed, num_words: int) -> list[str]:
    """Generate a reproducible sequence of random words, distinct for each seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]


def make_text(seed, num_words: int) -> str:
    """Generate a single line of `num_words` random words."""
    return " ".join(make_words(seed, num_words))


def read_generated_texts(corpus_dir: str) -> list[str]:
    """Read the texts of a generated corpus, ordered by their zero-based `doc_id`."""
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with up to `num_partitions` partitions."""
    rows = list(rows)
    column_names = [field.split()[0] for field in schema.split(", ")]
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(
        pa.table(dict(zip(column_names, zip(*rows)))), schema
    ).coalesce(num_partitions)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return make_df(spark, "doc_id bigint, text string", rows, num_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each of `CLASHING_COLUMNS`, with the column name as its value."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_columns_preserved(rows: list) -> None:
    """Assert that collected rows retain the values added by `with_clashing_columns`."""
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
