"""Jobs that run each operator over a full corpus, given a Spark session and the corpus directory.

The directory contains `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet`
(doc_id, quality, toxic; at most one row per document) and `embeddings.parquet` (vec_id,
embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.corpus import read_table, total_span_length
from landfall.llm.jaccard_join import cluster_near_duplicates
from landfall.llm.line_dedup import remove_duplicate_line_runs
from landfall.llm.mixing import mix_sources
from landfall.llm.packing import pack_documents
from landfall.llm.quality import QUALITY_METRICS, score_quality
from landfall.llm.steps import materialize
from landfall.llm.substring_dedup import remove_repeated_substrings
from landfall.llm.top_k_search import build_index, quantize, search
from landfall.llm.toxicity import MAX_EXAMPLES, train_toxicity
from landfall.operators.joins import lookup


def deduplicate_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from all documents, keeping the first occurrence."""
    return remove_duplicate_line_runs(
        read_table(spark, corpus_dir, "documents")
    ).select(
        "doc_id",
        "text",
        "n_lines",
        total_span_length("removed_runs").alias("n_lines_removed"),
        F.size("removed_runs").alias("n_runs_removed"),
    )


def deduplicate_substrings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings, returning per-document counts and an output checksum."""
    return remove_repeated_substrings(
        read_table(spark, corpus_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def find_near_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster id and link count."""
    clusters = cluster_near_duplicates(read_table(spark, corpus_dir, "documents"))
    return clusters.select("doc_id", "class_id", "n_links")


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for each embedding whose id is divisible by 50."""
    vectors = quantize(read_table(spark, corpus_dir, "embeddings"))
    return search(build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def pack_training_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, and return each segment with its checksum."""
    segments = pack_documents(read_table(spark, corpus_dir, "documents"))
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def mix_document_sources(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, corpus_dir, "documents"))


def score_document_toxicity(
    spark: SparkSession, corpus_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Train a toxicity model, excluding the 20% holdout set, and score every document.

    Training uses at most `max_examples` labels. They are sampled by hash before being joined to
    their texts, so no text is shuffled regardless of how many documents are labelled.
    """
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, corpus_dir, "labels").filter(
        ~_is_held_out() & F.isnotnull("toxic")
    )
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = materialize(documents.join(F.broadcast(sampled_labels), "doc_id"))
    model = train_toxicity(examples, max_examples=max_examples)
    return model.score(documents).select("doc_id", _is_held_out(), "score", "predicted")


def judge_document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute quality metrics for each document and score it against the trusted documents."""
    documents = read_table(spark, corpus_dir, "documents")
    scored = score_quality(documents, read_trusted_documents(spark, corpus_dir))
    return scored.select("doc_id", *QUALITY_METRICS, "base_failed", "kept", "score")


def read_trusted_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents whose `quality` label is 1."""
    trusted_ids = (
        read_table(spark, corpus_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )
    return lookup(
        read_table(spark, corpus_dir, "documents"), trusted_ids, "doc_id", "left_semi"
    )


def _is_held_out() -> Column:
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    return fold.eqNullSafe(0).alias("held_out")
