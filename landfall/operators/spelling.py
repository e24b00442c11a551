"""Fuzzy name matching by edit distance, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fuzzy_match_names(
    names: DataFrame, candidates: DataFrame, letters_per_edit: int = 4
) -> DataFrame:
    """Match each `name` to the closest `candidate` by edit `distance`, breaking ties by sort order.

    A match may have at most one edit per `letters_per_edit` characters of the longer string.
    Names with no match are dropped.

    The search is exact. If a name is split into more segments than the allowed number of edits, at
    least one segment is unchanged, so only candidates containing a segment at a nearby position are
    compared (the partition filter of Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
    """
    if letters_per_edit < 3:
        raise ValueError("letters_per_edit must be at least 3")
    name_segments = (
        names.filter("name <> ''")
        .selectExpr(
            "name", f"int(length(name) DIV {letters_per_edit - 1}) AS most_edits"
        )
        .distinct()
        .selectExpr("*", "explode(sequence(0, most_edits)) AS number")
        .selectExpr(
            "*",
            "int(bigint(number) * length(name) DIV (most_edits + 1)) AS start",
            "int(bigint(number + 1) * length(name) DIV (most_edits + 1)) AS stop",
        )
        .selectExpr(
            "name",
            "most_edits",
            "start",
            "substr(name, start + 1, stop - start) AS piece",
        )
    )
    candidate_substrings = (
        candidates.select("candidate")
        .distinct()
        .selectExpr("*", f"explode(sequence(1, {letters_per_edit - 1})) AS width")
        .filter("width <= length(candidate)")
        .selectExpr("*", "explode(sequence(0, length(candidate) - width)) AS found_at")
        .selectExpr(
            "candidate", "found_at", "substr(candidate, found_at + 1, width) AS piece"
        )
    )
    # Lower bound on edits: the shift before the segment plus the length difference after it.
    shift = F.col("found_at") - F.col("start")
    min_edits = F.abs(shift) + F.abs(F.length("candidate") - F.length("name") - shift)
    pairs = (
        name_segments.join(candidate_substrings, "piece")
        .filter(min_edits <= F.col("most_edits"))
        .select("name", "candidate")
        .distinct()
        .withColumn("distance", F.levenshtein("name", "candidate"))
    )
    max_length = F.greatest(F.length("name"), F.length("candidate"))
    return (
        pairs.filter(F.col("distance") * letters_per_edit <= max_length)
        .groupBy("name")
        .agg(F.min(F.struct("distance", "candidate")).alias("nearest"))
        .select("name", "nearest.candidate", "nearest.distance")
    )
