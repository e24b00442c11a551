"""Checks on the port and country lookups: orphan keys, retired codes and misspelled names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import scratch
from landfall.functions.text import starts_with_any
from landfall.operators.chains import resolve_successor_chains
from landfall.operators.joins import lookup
from landfall.operators.spelling import fuzzy_match_names
from landfall.plans.arrivals import count_arrivals, read_reports
from landfall.plans.countries import read_countries
from landfall.plans.ports import read_ports
from landfall.sources.layouts import COUNTRY_READINGS, RAW_ARRIVALS
from landfall.sources.readers import Sources, read_source

# Name prefixes that mark a lookup entry as a placeholder rather than a real location.
PLACEHOLDER_PREFIXES = ("No PORT Code", "No Country Code", "Collapsed", "INVALID")
_UPPER_COUNTRY_PLACEHOLDERS = ("NO COUNTRY CODE", "COLLAPSED", "INVALID")

# Extracts successor code X from a retired port's city: "Collapsed (X) 03/14" or "Collapsed into X".
_SUCCESSOR_PATTERN = r"(?s)\ACollapsed (?:\(([^)]*)\).*|into (.*))\z"


def find_invalid_codes(raw: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Find codes that are null, absent from the (`code`, `name`) lookup, or placeholders."""
    code_counts = raw.groupBy(F.col(column).alias("code")).agg(
        F.count("*").alias("row_count"), F.min("file_month").alias("first_file")
    )
    problem = (
        F.when(F.isnull("code"), "missing")
        .when(F.isnull("listed"), "unlisted")
        .when(starts_with_any(F.col("name"), PLACEHOLDER_PREFIXES), "placeholder")
    )
    classified = code_counts.join(
        lookup_df.withColumn("listed", F.lit(True)), "code", "left"
    ).select(
        F.col("code").cast("string"),
        problem.alias("problem"),
        "row_count",
        "first_file",
    )
    return classified.filter("problem IS NOT NULL")


def orphan_foreign_keys(spark: SparkSession, sources: Sources) -> DataFrame:
    """Report arrival port and country codes that are null, not in the lookups, or placeholders."""
    raw = read_source(spark, sources, RAW_ARRIVALS)
    ports = read_ports(spark, sources).selectExpr(
        "port_code AS code", "port_city AS name"
    )
    countries = read_countries(spark, sources).selectExpr(
        "country_code code", "country name"
    )
    invalid_ports = find_invalid_codes(raw, "i94port", ports).selectExpr(
        "'port' AS dimension", "*"
    )
    return invalid_ports.union(
        find_invalid_codes(raw, "i94cit", countries).selectExpr("'country'", "*")
    )


def suggest_country_names(
    countries: DataFrame, country_readings: DataFrame
) -> DataFrame:
    """Suggest the closest name in the readings for each unmatched, non-placeholder country."""
    candidates = (
        country_readings.selectExpr("upper(country) AS candidate").dropna().distinct()
    )
    normalized = countries.withColumn("name", F.upper("country"))
    unmatched = normalized.filter(
        ~starts_with_any(F.col("name"), _UPPER_COUNTRY_PLACEHOLDERS)
    ).join(candidates, F.expr("name = candidate"), "left_anti")
    return unmatched.join(
        fuzzy_match_names(unmatched, candidates), "name", "left"
    ).selectExpr("country_code", "country", "candidate AS suggestion", "distance")


def match_country_names(spark: SparkSession, sources: Sources) -> DataFrame:
    """Suggest the temperature source's spelling for countries with no exact match."""
    readings = read_source(spark, sources, COUNTRY_READINGS)
    return suggest_country_names(read_countries(spark, sources), readings)


def resolve_ports(ports: DataFrame) -> DataFrame:
    """Resolve each port to the active port at the end of its successor chain.

    `status` is "current", "resolved", "dangling" (the chain ends at a code not in the lookup) or
    "cycle". The last two have null `final_code` and `hops`.
    """
    edges = ports.filter(F.col("port_city").rlike(_SUCCESSOR_PATTERN)).select(
        F.col("port_code").alias("node"),
        F.regexp_replace("port_city", _SUCCESSOR_PATTERN, "$1$2").alias("successor"),
    )
    known_codes = ports.selectExpr("port_code AS final_code")
    retired = resolve_successor_chains(edges).join(
        known_codes, F.expr("last = final_code"), "left"
    )
    return ports.join(retired, F.expr("port_code = node"), "left").selectExpr(
        "port_code",
        """CASE WHEN node IS NULL THEN 'current'
                WHEN last IS NULL THEN 'cycle'
                WHEN final_code IS NULL THEN 'dangling'
                ELSE 'resolved' END AS status""",
        "if(node IS NULL, port_code, final_code) AS final_code",
        "CASE WHEN node IS NULL THEN 0 WHEN final_code IS NOT NULL THEN int(hops) END AS hops",
    )


def add_pooled_arrivals(reports: DataFrame, resolved: DataFrame) -> DataFrame:
    """Add `arrivals` per port, and `pooled_arrivals` across all ports sharing its `final_code`.

    An id may appear under both an old and a new code, so pooled counts need their own distinct
    count rather than a sum. This is only needed for the few ports that replaced another.
    """
    successors = resolved.filter("hops > 0").select("final_code")
    merged_ports = resolved.join(successors, "final_code", "left_semi").select(
        "port_code", "final_code"
    )
    pooled_counts = count_arrivals(
        lookup(reports, merged_ports, "port_code"), "final_code"
    )
    port_counts = resolved.join(
        count_arrivals(reports, "port_code"), "port_code", "left"
    ).join(pooled_counts.withColumnRenamed("arrivals", "pooled"), "final_code", "left")
    return port_counts.selectExpr(
        *resolved.columns,
        "coalesce(arrivals, 0) AS arrivals",
        "if(final_code IS NULL, NULL, coalesce(pooled, arrivals, 0)) AS pooled_arrivals",
    )


def resolve_collapsed_ports(spark: SparkSession, sources: Sources) -> DataFrame:
    """Resolve retired port codes to their active successor, and roll their arrivals up to it."""
    resolved = scratch.materialize(resolve_ports(read_ports(spark, sources)))
    return add_pooled_arrivals(read_reports(spark, sources), resolved)
