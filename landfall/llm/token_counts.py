"""Count tokens per document in flat, unindexed token files.

Each file is an array of little-endian unsigned ids, with a separator terminating each document.
Files are split into blocks, and each task scans its blocks for the separator. A prefix scan over
one summary row per block then computes the start offset and number of each block's first document,
however many blocks that document spans. Tokens are never shuffled or collected.
"""

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.batches import Batches
from landfall.llm.steps import materialize

# Maps Hadoop URI schemes to their PyArrow equivalents, for the file systems PyArrow supports.
_ARROW_SCHEMES = {"file": "file", "gs": "gs", "hdfs": "hdfs", "s3": "s3", "s3a": "s3"}

_BLOCKS_PER_TASK = 16
_BLOCKS_PER_SECTION = 1024


def count_tokens(
    spark: SparkSession,
    paths: str | list[str],
    separator: int,
    token_bytes: int = 2,
    block_tokens: int = 1 << 22,
    ranged_reads: bool = True,
) -> DataFrame:
    """Index the token files at `paths`, which may be files, directories or glob patterns.

    Returns one row per document: the file `path`, the zero-based `doc_no` within the file, the
    `start` token offset and `n_tokens`, excluding the separator. Consecutive separators produce an
    empty document. Tokens after a file's last separator form a document with `terminated` set to
    false. An empty file has no documents, and a file that ends mid-token raises `ValueError`.

    Tasks read individual blocks through PyArrow, and therefore use its credentials. If
    `ranged_reads` is false or PyArrow does not support the file system, Spark reads each file in
    full, which limits the file size to 2 GB.
    """
    if (
        token_bytes not in (1, 2, 4, 8)
        or block_tokens < 1
        or separator >> 8 * token_bytes
    ):
        raise ValueError(
            "a token has 1, 2, 4 or 8 bytes, which must hold the separator"
        )
    files = spark.read.format("binaryFile").load(paths).filter("length > 0")
    files = files.select(
        F.col("_metadata.file_path").alias("path"), "length", "content"
    )
    n_blocks = F.ceil(F.col("length") / (block_tokens * token_bytes))
    total_blocks, truncated_path, is_arrow_supported = files.agg(
        F.sum(n_blocks),
        F.min(F.when(F.col("length") % token_bytes != 0, F.col("path"))),
        F.every(F.substring_index("path", ":", 1).isin(*_ARROW_SCHEMES)),
    ).first()
    if truncated_path:
        raise ValueError(f"{truncated_path} ends inside a token of {token_bytes} bytes")

    splits = files.withColumn("blocks", F.sequence(F.lit(0), n_blocks - 1))
    if ranged_reads and is_arrow_supported:
        n_partitions = max(
            spark.sparkContext.defaultParallelism, total_blocks // _BLOCKS_PER_TASK
        )
        blocks = splits.select("path", "length", F.explode("blocks").alias("block"))
        splits = blocks.repartition(n_partitions).withColumn("blocks", F.array("block"))
    block_summaries = splits.mapInArrow(
        partial(_scan_blocks, separator, token_bytes, block_tokens),
        "path string, block bigint, ends array<bigint>, n_ends bigint, reach bigint, size bigint",
    )
    return _build_document_index(materialize(block_summaries))


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or local path to a PyArrow file system and the path within it."""
    scheme, _, rest = path.partition(":")
    uri = (
        f"{_ARROW_SCHEMES[scheme]}:{rest}"
        if rest.startswith("/")
        else os.path.abspath(path)
    )
    return fs.FileSystem.from_uri(uri)


def _read(file: dict, start: int, length: int) -> bytes:
    if "content" in file:
        return file["content"][start : start + length]
    filesystem, path = resolve_filesystem(file["path"])
    with filesystem.open_input_file(path) as input_file:
        return input_file.read_at(length, start)


def _scan_blocks(
    separator: int, token_bytes: int, block_tokens: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Find the document end offsets in each block. An unterminated document ends at EOF."""
    files = (file for batch in batches for file in batch.to_pylist())
    for file, block in ((file, block) for file in files for block in file["blocks"]):
        block_start = block * block_tokens
        file_tokens = file["length"] // token_bytes
        n_tokens = min(block_tokens, file_tokens - block_start)
        content = _read(file, block_start * token_bytes, n_tokens * token_bytes)
        tokens = np.frombuffer(content, f"<u{token_bytes}", n_tokens)
        ends = block_start + np.flatnonzero(tokens == separator)
        if block_start + n_tokens == file_tokens and tokens[-1] != separator:
            ends = np.append(ends, file_tokens)
        summary = {
            "path": file["path"],
            "block": block,
            "ends": ends,
            "n_ends": len(ends),
            "reach": ends.max(initial=-1) + 1,
            "size": file_tokens,
        }
        yield pa.record_batch({name: [value] for name, value in summary.items()})


def _build_document_index(blocks: DataFrame) -> DataFrame:
    ends = F.col("ends")
    starts = F.array_prepend(F.transform(ends, lambda end: end + 1), F.col("opened_at"))
    spans = F.arrays_zip(
        F.slice(starts, 1, F.size(ends)).alias("start"), ends.alias("end")
    )
    span = F.col("span")
    return (
        blocks.join(_prefix_scan(blocks.drop("ends")), ["path", "block"])
        .select("path", "size", "first_doc", F.posexplode(spans).alias("index", "span"))
        .select(
            "path",
            (F.col("first_doc") + F.col("index")).alias("doc_no"),
            span.start.alias("start"),
            (span.end - span.start).alias("n_tokens"),
            (span.end < F.col("size")).alias("terminated"),
        )
    )


def _prefix_scan(blocks: DataFrame) -> DataFrame:
    """Compute the number and start offset of each block's first document.

    The scan runs within sections of a file and then across sections, so it scales to any file size.
    """

    def exclusive_scan(
        df: DataFrame, partition_cols: list[str], order_col: str
    ) -> DataFrame:
        preceding_rows = (
            Window.partitionBy(partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.select(
            *partition_cols,
            order_col,
            F.coalesce(F.sum("n_ends").over(preceding_rows), F.lit(0)).alias(
                f"ends_before_{order_col}"
            ),
            F.coalesce(F.max("reach").over(preceding_rows), F.lit(0)).alias(
                f"reach_before_{order_col}"
            ),
        )

    section_keys = ["path", "section"]
    blocks = blocks.withColumn("section", F.floor(F.col("block") / _BLOCKS_PER_SECTION))
    aggregates = F.sum("n_ends").alias("n_ends"), F.max("reach").alias("reach")
    sections = exclusive_scan(
        blocks.groupBy(section_keys).agg(*aggregates), ["path"], "section"
    )
    return (
        exclusive_scan(blocks, section_keys, "block")
        .join(sections, section_keys)
        .select(
            "path",
            "block",
            (F.col("ends_before_section") + F.col("ends_before_block")).alias(
                "first_doc"
            ),
            F.greatest("reach_before_section", "reach_before_block").alias("opened_at"),
        )
    )
