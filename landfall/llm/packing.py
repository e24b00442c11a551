"""Best-fit packing of tokenized documents into training sequences of a fixed capacity.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). A single packing plan for the corpus is built from the histogram of piece lengths.
Each piece is then assigned a slot based on its rank among pieces of the same length.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.frames import create_local_df
from landfall.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from landfall.llm.corpus import (
    DOCUMENT_KEY_DDL,
    document_key,
    join_to_texts,
    text_or_empty,
)
from landfall.llm.packing_plan import SlotRange, plan_best_fit
from landfall.llm.steps import with_global_row_number, materialize
from landfall.llm.tokens import Encoder, coalesce_small_partitions, read_tokenizer


def pack_documents(
    documents: DataFrame,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and assign every piece a sequence and offset.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document),
    `length`, `ids` (little-endian uint32), `sequence_id` (zero-based) and `offset`. The pieces of a
    sequence are contiguous from offset 0. Other input columns are dropped.

    Every row is packed, including duplicates, and a null or empty text yields only `end_id`. Pieces
    of equal length are ranked by a hash, which spreads adjacent documents across sequences and
    makes the result independent of the input partitioning.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenize_batches = partial(
        _tokenize_and_split, read_tokenizer(tokenizer_path), capacity, end_id
    )
    texts = coalesce_small_partitions(documents).select(
        document_key(), text_or_empty().alias("text")
    )
    pieces = texts.mapInArrow(
        tokenize_batches, f"{DOCUMENT_KEY_DDL}, piece int, length bigint, ids binary"
    )
    pieces = materialize(pieces.withColumn("serial", F.monotonically_increasing_id()))

    lengths = pieces.select(
        "length", F.xxhash64("doc", "piece").alias("turn"), "serial"
    )
    return join_to_texts(
        pieces, _assign_slots(lengths, capacity), "inner", "serial"
    ).select(
        "doc.doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        "length",
        "ids",
        "sequence_id",
        "offset",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per `sequence_id`, with `ids`, `doc_ids` and `offsets`.

    The offsets mark boundaries that attention should not cross. Sequences are not padded.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _tokenize_and_split(
    tokenizer: str, capacity: int, end_id: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch, ids, offsets in Encoder(tokenizer).encode(batches):
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        piece_lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        terminated_ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "length": piece_lengths,
                "ids": to_binary_array(
                    terminated_ids, lengths_to_offsets(piece_lengths)
                ),
            }
        )


def _assign_slots(pieces: DataFrame, capacity: int) -> DataFrame:
    """Join pieces to the packing plan. One range sort ranks them, avoiding skew on common lengths."""
    histogram = dict(sorted(pieces.groupBy("length").count().collect()))
    rank_offsets = dict(zip(histogram, accumulate(histogram.values(), initial=0)))
    rows = [
        (*slots, rank_offsets[slots.length])
        for slots in plan_best_fit(histogram, capacity)
    ]
    schema = dict.fromkeys([*SlotRange._fields, "shorter"], "bigint")
    plan = create_local_df(pieces.sparkSession, schema, rows)

    rank = F.col("number") - F.col("shorter")
    return (
        with_global_row_number(pieces, ["length", "turn", "serial"], "number")
        .join(F.broadcast(plan), "length")
        .filter((rank >= F.col("first_rank")) & (rank < F.col("stop_rank")))
        .withColumn("slot", rank - F.col("first_rank"))
        # Assign slots round-robin across sequences to keep the copies of a document apart.
        .withColumn("sequences", F.expr("(stop_rank - first_rank) div per_sequence"))
        .selectExpr(
            "serial",
            "first_sequence + slot % sequences AS sequence_id",
            "`offset` + (slot div sequences) * length AS `offset`",
        )
    )
