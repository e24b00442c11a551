"""Distributed suffix array and longest common prefix (LCP) lengths, using only DataFrame functions.

The input is a collection of integer symbol sequences, with one row per symbol:

- `address`: the symbol's global position, numbered consecutively across all sequences;
- `symbol` and `previous`: the symbol and its predecessor, which is null at the start of a sequence;
- `remaining`: the length of the suffix from this symbol to the end of its sequence.

Ranks are assigned to distinct keys after a partial aggregation, and everything else is joined on
address or rank. Only one join can be skewed by a hot key, and adaptive query execution splits it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall import scratch
from landfall.llm.steps import with_global_row_number, materialize


def with_sort_key(
    distinct_keys: DataFrame, order_by: list[str], output_col: str
) -> DataFrame:
    """Assign order-preserving integer ids, with gaps, to distinct keys. Stable across task retries."""
    return distinct_keys.orderBy(*order_by).withColumn(
        output_col, F.monotonically_increasing_id()
    )


def suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort all suffixes and assign each `address` a zero-based `rank`, breaking ties by address.

    Uses prefix doubling: `names[k]` is a sort key for the first 2**k symbols of a suffix. Each pass
    derives a new key from the suffix's key and that of the suffix 2**k positions later. A suffix is
    refined only while it is tied with a non-identical one, detected by hashing each full suffix.
    The passes therefore shrink, and their number is log2 of the longest repeat length. They all
    share one query plan, which Spark compiles once.
    """
    spark = symbols.sparkSession
    columns = ["address", "previous", "remaining"]
    suffix_window = Window.partitionBy(F.col("address") + F.col("remaining")).orderBy(
        "remaining"
    )
    suffix_hash = F.bit_xor(F.xxhash64("symbol", "remaining")).over(suffix_window)
    unresolved = symbols.select(
        *columns, suffix_hash.alias("whole"), F.array("symbol").alias("names")
    )
    suffixes, pass_paths = unresolved, []
    prefix_length = F.expr("shiftleft(1L, size(names) - 1)")
    has_tail = F.col("remaining") > prefix_length
    while not unresolved.isEmpty():
        tails = suffixes.select(
            F.col("address").alias("next"), F.col("names").alias("tail")
        )
        pairs = (
            unresolved.withColumns(
                {
                    "head": F.element_at("names", -1),
                    "next": F.col("address") + prefix_length,
                }
            )
            .join(tails, "next", "left")
            .withColumn("tail", F.when(has_tail, F.col("tail")).otherwise(F.array()))
        )
        hashes_differ = (F.min("whole") != F.max("whole")).alias("tied")
        sort_keys = with_sort_key(
            pairs.groupBy("head", "tail").agg(hashes_differ), ["head", "tail"], "name"
        )
        extended_keys = F.array_append("names", F.col("name")).alias("names")
        refined = pairs.join(sort_keys, ["head", "tail"]).select(
            *columns, "whole", extended_keys, "tied"
        )

        pass_paths.append(scratch.temporary_path(spark))
        unresolved = materialize(refined, pass_paths[-1]).filter("tied").drop("tied")
        resolved = (
            spark.read.schema(refined.schema).parquet(*pass_paths).filter("NOT tied")
        )
        suffixes = resolved.drop("tied").union(unresolved)
    return with_global_row_number(suffixes.drop("whole"), ["names", "address"], "rank")


def compute_adjacent_lcp(symbols: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Compute each suffix's LCP with its predecessor by rank, as (address, rank, neighbour, lcp).

    `neighbour` is the predecessor's address. Suffixes with an LCP of 0 are omitted.

    The sort keys in `names` bound each LCP to within a factor of two. Symbols are compared only when
    the two suffixes have different preceding symbols, for O(n log n) comparisons in total (Kärkkäinen,
    Manzini and Puglisi, 2009). Every other LCP equals the LCP at the previous address minus one.
    """
    predecessors = suffixes.select(
        (F.col("rank") + 1).alias("rank"), F.struct("*").alias("other")
    )
    other = F.col("other")
    n_equal_keys = (
        F.array_position(F.zip_with("names", other.names, Column.eqNullSafe), False) - 1
    )
    lower_bound = F.when(n_equal_keys < 0, F.col("remaining")).otherwise(
        F.pow(2, n_equal_keys - 1).cast("int")
    )
    bounds = materialize(
        suffixes.join(predecessors, "rank")
        .filter(F.col("names")[0] == other.names[0])
        .select(
            "address",
            "rank",
            "remaining",
            other.address.alias("neighbour"),
            lower_bound.alias("at_least"),
            F.least(2 * lower_bound - 1, "remaining", other.remaining).alias("at_most"),
            F.coalesce(F.col("previous") == other.previous, F.lit(False)).alias(
                "inherits"
            ),
        )
    )
    unresolved = bounds.filter(
        ~F.col("inherits") & (F.col("at_least") < F.col("at_most"))
    )
    sequence_window = Window.partitionBy(F.col("address") + F.col("remaining")).orderBy(
        "address"
    )
    match_end = F.max(F.col("address") + F.coalesce("compared", "at_least")).over(
        sequence_window
    )
    return bounds.join(
        _compare_suffix_pairs(symbols, unresolved), "address", "left"
    ).select(
        "address", "rank", "neighbour", (match_end - F.col("address")).alias("lcp")
    )


def _compare_suffix_pairs(symbols: DataFrame, pairs: DataFrame) -> DataFrame:
    def build_symbol_lookup(join_key: str) -> DataFrame:
        return symbols.select(
            F.col("address").alias(join_key), F.col("symbol").alias(f"at_{join_key}")
        )

    is_mismatch = F.col("at_here") != F.col("at_there")
    return (
        pairs.withColumn(
            "shift", F.explode(F.sequence("at_least", F.col("at_most") - 1))
        )
        .withColumn("here", F.col("address") + F.col("shift"))
        .withColumn("there", F.col("neighbour") + F.col("shift"))
        .join(build_symbol_lookup("here"), "here")
        .join(build_symbol_lookup("there"), "there")
        .groupBy("address")
        .agg(
            F.min(
                F.when(is_mismatch, F.col("shift")).otherwise(F.col("at_most"))
            ).alias("compared")
        )
    )
