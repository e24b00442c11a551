"""Suffix-array deduplication: remove all long substrings that occur more than once in the corpus.

1. Each task splits its texts into shards and builds a suffix array and an LCP array for each. These
   identify duplicates within the shard. One copy of each window is kept for cross-shard matching.
2. Merging every pair of shards would be quadratic. Equal windows have equal anchors (see
   `substring_shards`), so shards are compared only at anchors that occur more than once. Those
   suffixes are partitioned by anchor, and each task merges the sorted runs by binary search.
3. An anchor that is too frequent for one task is salted into subgroups. The distinct contexts of
   each subgroup are merged again with a longer anchor, until no group is skewed.

Hashes only determine which suffixes are compared. Every match is found by comparing bytes.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.frames import union_all
from landfall.llm.corpus import (
    DOCUMENT_KEY_DDL,
    document_key,
    join_to_texts,
    merge_overlapping_spans,
    restore_input_columns,
    prefix_input_columns,
    text_or_empty,
)
from landfall.llm.steps import materialize_with_cleanup, materialize
from landfall.llm.substring_shards import index_shards, merge_shards
from landfall.operators.joins import lookup


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 1 << 18,
    group_rows: int = 1000,
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that occurs more than once.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries, may overlap within a
    document, and are computed on the original input. All occurrences are removed, including the
    first, and duplicate rows count as separate occurrences.

    Adds `n_bytes`, `removed_spans` (maximal removed byte ranges, `start` inclusive and `stop`
    exclusive) and `kept_bytes`. Replaces `text` with the kept bytes, using U+FFFD for partially
    removed characters. Null text becomes empty. `shard_bytes` and `group_rows` limit per-task
    memory use and do not affect the result.
    """
    if min_bytes < 2 or shard_bytes < 1 or group_rows < 2:
        raise ValueError(
            "min_bytes and group_rows must be at least 2, and shard_bytes at least 1"
        )
    texts = prefix_input_columns(
        documents, document_key(), text_or_empty().cast("binary").alias("bytes")
    )
    spans = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _find_repeated_spans(
            texts.select("doc", "bytes"), min_bytes, shard_bytes, group_rows
        ),
    )
    removed_spans = F.coalesce("spans", F.array())
    deduplicated = join_to_texts(texts, spans, "left").withColumn(
        "kept", _remove_spans(F.col("bytes"), removed_spans)
    )
    return restore_input_columns(
        deduplicated,
        text=F.make_valid_utf8("kept"),
        n_bytes=F.length("bytes").cast("bigint"),
        removed_spans=removed_spans,
        kept_bytes=F.col("kept").cast("binary"),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, shard_bytes: int, group_rows: int
) -> DataFrame:
    anchor_bytes = max(1, window // 3)
    index_partition = partial(index_shards, window, anchor_bytes, shard_bytes)
    schema = f"{DOCUMENT_KEY_DDL}, start bigint, stop bigint, anchor bigint, key bigint"
    indexed = materialize(
        _with_unique_id(texts.mapInArrow(index_partition, schema), "serial")
    )
    spans = [indexed.filter(F.isnull("key"))]

    contexts = _fetch_shared_anchor_contexts(indexed.filter(F.isnotnull("key")), texts)
    while True:
        merged = materialize(
            _merge_contexts(contexts, window, anchor_bytes, group_rows)
        )
        start = F.col("anchor") - F.col("before")
        stop = F.col("anchor") + F.col("after")
        spans.append(
            merged.filter(F.col("after") > 0).withColumns(
                {"start": start, "stop": stop}
            )
        )
        pending = merged.filter(F.isnotnull("context"))
        if pending.isEmpty():
            return merge_overlapping_spans(union_all(spans))
        extension_bytes = (window - anchor_bytes + 1) // 2
        contexts = _with_unique_id(
            _extend_anchors(pending, window, extension_bytes), "serial"
        )
        anchor_bytes += extension_bytes


def _with_unique_id(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(name, F.monotonically_increasing_id())


def _slice(data: Column | str, start: Column, stop: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), (stop - start).cast("int"))


def _with_slices(data: Column, spans: Column, name: str) -> Column:
    """Add each span's bytes as a field. The outer lambda binds `data` to avoid a copy per read."""

    def add_slices(bound_data: Column) -> Column:
        return F.transform(
            spans,
            lambda span: span.withField(
                name, _slice(bound_data, span.start, span.stop)
            ),
        )

    return F.transform(F.array(data), add_slices)[0]


def _fetch_shared_anchor_contexts(anchors: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the text around the anchors that occur more than once."""
    duplicate_keys = materialize(
        anchors.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    spans_by_doc = (
        anchors.join(duplicate_keys, "key", "left_semi")
        .groupBy("doc", "start", "stop", "anchor")
        .agg(F.min("serial").alias("serial"))
        .groupBy("doc")
        .agg(
            F.collect_list(F.struct("start", "stop", "anchor", "serial")).alias(
                "places"
            )
        )
    )
    contexts = _with_slices(F.col("bytes"), F.col("places"), "context")
    return (
        join_to_texts(texts, spans_by_doc, "inner")
        .select("doc", F.inline(contexts))
        .drop("stop")
    )


def _merge_contexts(
    contexts: DataFrame, window: int, anchor_bytes: int, group_rows: int
) -> DataFrame:
    anchor_offset = F.col("anchor") - F.col("start")
    key = F.xxhash64(_slice("context", anchor_offset, anchor_offset + anchor_bytes))
    contexts = materialize(_with_unique_id(contexts.withColumn("key", key), "salt"))
    subgroup_counts = contexts.groupBy("key").agg(
        F.ceil(F.count("*") / group_rows).alias("parts")
    )
    salted_key = F.xxhash64("key", F.pmod(F.xxhash64("salt"), "parts"))
    return (
        lookup(
            contexts,
            materialize(subgroup_counts.filter(F.col("parts") > 1)),
            "key",
            "left",
        )
        .withColumns({"group": salted_key, "crowded": F.isnotnull("parts")})
        .drop("key", "salt", "parts")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(
            partial(merge_shards, window, anchor_bytes),
            f"{DOCUMENT_KEY_DDL}, start long, anchor long, before long, after long, context binary",
        )
    )


def _extend_anchors(
    contexts: DataFrame, window: int, extension_bytes: int
) -> DataFrame:
    """Split each context's windows by whether their anchor can be extended left or right."""
    start, anchor = F.col("start"), F.col("anchor")
    last_window_start = start + F.length("context") - window

    def build_subcontext(
        first_start: Column, last_start: Column, new_anchor: Column
    ) -> Column:
        text = _slice("context", first_start - start, last_start + window - start)
        fields = (
            first_start.alias("start"),
            new_anchor.alias("anchor"),
            text.alias("context"),
        )
        return F.when(first_start <= last_start, F.struct(*fields))

    left = build_subcontext(
        start,
        F.least(last_window_start, anchor - extension_bytes),
        anchor - extension_bytes,
    )
    right = build_subcontext(
        F.greatest(start, anchor - extension_bytes + 1), last_window_start, anchor
    )
    return contexts.select("doc", F.inline(F.array_compact(F.array(left, right))))


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans.stop, F.lit(0).cast("bigint"))
    stops = F.array_append(spans.start, F.length(data).cast("bigint"))
    gaps = F.arrays_zip(starts.alias("start"), stops.alias("stop"))
    return F.array_join(_with_slices(data, gaps, "kept").kept.cast("array<string>"), "")
