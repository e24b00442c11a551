"""Mix sources to target weights using Poisson sampling.

A source's sampling rate is its target size divided by its actual size. Each document's copy count
is drawn from a Poisson distribution with that mean, by inverse transform sampling on a hash of the
document. This handles both downsampling and upsampling, needs no coordination between tasks, and
is deterministic across task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.frames import create_local_df
from landfall.llm.corpus import (
    document_key,
    restore_input_columns,
    prefix_input_columns,
    text_or_empty,
)
from landfall.llm.steps import get_shuffle_partitions, materialize
from landfall.operators.joins import lookup

# A document's copies are generated in chunks of this size.
_COPIES_PER_CHUNK = 64


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample documents so that each `source` gets its target share, then shuffle them globally.

    See `compute_sampling_rates` for the shares. Returns one row per copy, sorted by the added
    `shuffle_key`, with a zero-based `copy` index per document. The result depends on the rows and
    the seed, not on partitioning. Rows with the same id and text draw the same number of copies.
    """
    rates = materialize(
        compute_sampling_rates(documents, weights, temperature, epochs, size)
    )
    sample_hash = F.xxhash64(F.lit(seed), document_key())
    df = prefix_input_columns(
        documents,
        F.col("source").cast("string").alias("origin"),
        sample_hash.alias("draw"),
    )
    df = lookup(
        df,
        materialize(_build_poisson_cdf_tables(rates)),
        F.col("origin").eqNullSafe(F.col("source")),
    )

    uniform = F.shiftrightunsigned("draw", 11) / float(1 << 53)
    n_copies = F.col("fewest") + F.size(
        F.filter("cumulative", lambda cdf_value: cdf_value <= uniform)
    )
    chunk_starts = F.when(
        F.col("last") >= 0, F.sequence(F.lit(0), "last", F.lit(_COPIES_PER_CHUNK))
    )
    chunks = df.withColumn("last", n_copies - 1).drop("cumulative")
    chunks = chunks.withColumn("first", F.explode(chunk_starts))
    if not rates.filter(F.col("rate") > _COPIES_PER_CHUNK).isEmpty():
        # Avoid skew: otherwise the few tasks that read a tiny source would write all of its copies.
        chunks = chunks.repartition(get_shuffle_partitions(documents), "draw", "first")

    copy_indices = F.sequence(
        "first", F.least("last", F.col("first") + _COPIES_PER_CHUNK - 1)
    )
    copies = chunks.withColumn("copy", F.explode(copy_indices))
    shuffled = copies.withColumn("key", F.xxhash64("draw", "copy")).orderBy(
        "key", "draw"
    )
    return restore_input_columns(shuffled, copy=F.col("copy"), shuffle_key=F.col("key"))


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the `size`, `target_share` and `rate` (mean copies per document) of each `source`.

    Shares are `weights` normalized over the sources present; a source without a weight gets a zero
    share. Without `weights`, shares are proportional to size ** (1 / temperature), which upweights
    small sources. The expected size of the mixture is `epochs` times the corpus size.

    A document's `size` defaults to its byte length plus one for a terminator, so empty texts count
    too. A null source is treated as a separate source, with the key None.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, temperature positive"
        )
    size = F.octet_length(text_or_empty()) + 1 if size is None else size
    by_source = documents.groupBy(F.col("source").cast("string").alias("source"))
    sources = materialize(
        by_source.agg(F.sum(size).alias("size")).filter(F.col("size") > 0)
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = create_local_df(
            documents.sparkSession, {"name": "string", "weight": "double"}, rows
        )
        sources = lookup(
            sources, weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        )

    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.coalesce(F.col("weight") / (total_weight or 1.0), F.lit(0.0))
    rate = share * (epochs * float(total_size or 0)) / F.col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Build a Poisson CDF lookup table for each source, starting at the count `fewest`.

    Each table covers all counts reachable with 53 random bits. It is built from the ratios of
    consecutive probabilities, since exp(-rate) underflows for large rates.
    """
    rate, count = F.col("rate"), F.col("count")
    half_width = 9 * F.sqrt(rate) + 16
    counts = F.sequence(
        F.greatest(F.floor(rate - half_width), F.lit(0)), F.ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    return (
        rates.filter(rate > 0)
        .select("source", "rate", F.explode(counts).alias("count"))
        .withColumn(
            "mass",
            F.exp(
                F.sum(F.log(rate / F.greatest(count, F.lit(1)))).over(cumulative_window)
            ),
        )
        .withColumn(
            "share",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source")
        .agg(F.min(count).alias("fewest"), F.collect_list("share").alias("cumulative"))
    )
