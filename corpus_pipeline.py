"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve the `documents` schema. Each result is materialized as Parquet before the
next stage reads it, so executor loss requires recomputing at most one stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.corpus import read_table
from landfall.llm.jaccard_join import drop_near_duplicates
from landfall.llm.jobs import read_trusted_documents
from landfall.llm.line_dedup import remove_duplicate_line_runs
from landfall.llm.mixing import mix_sources
from landfall.llm.packing import pack_documents
from landfall.llm.quality import score_quality
from landfall.llm.steps import materialize_with_cleanup

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive or dissimilar to the trusted corpus."""
    scored_df = score_quality(docs, read_trusted_documents(spark, sf_dir))
    return scored_df.filter("kept").select(*DOCUMENT_COLUMNS)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents left blank as a result."""
    is_unchanged = F.size("removed_runs") == 0
    deduped_df = remove_duplicate_line_runs(docs).filter(
        is_unchanged | F.col("text").rlike(r"\S")
    )
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents so each source's share is proportional to the square root of its size."""
    return mix_sources(docs).select(*DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every copy of each document and pack the chunks into 2048-token sequences."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents.parquet` in a folder, and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
