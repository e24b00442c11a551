"""Visitor distributions by age and visa type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.codes import NOT_REPORTED, UNKNOWN, VISA_TYPES
from landfall.operators.id_sets import count_distinct_ids
from landfall.operators.ranking import share_of_group
from landfall.plans.arrivals import (
    ARRIVAL_ID,
    transform_reports,
    count_arrivals,
    read_reports,
)
from landfall.plans.countries import read_countries
from landfall.sources.layouts import RAW_ARRIVALS
from landfall.sources.readers import Sources, read_source

# Age reached in the arrival year; null if outside 0-119. The raw years are truncated as doubles
# because their difference may be a valid age even when both would overflow an int.
AGE_COLUMNS = ("i94yr", "biryear")
_YEAR_DIFF_EXPR = "(i94yr - i94yr % 1) - (biryear - biryear % 1)"
AGE_EXPR = f"if({_YEAR_DIFF_EXPR} BETWEEN 0 AND 119, int({_YEAR_DIFF_EXPR}), NULL)"

_VISA_COLUMNS = {
    label.lower().replace(" ", "_"): f"visa_type = '{label}'"
    for label in (*VISA_TYPES.values(), NOT_REPORTED, UNKNOWN)
}


def compute_visa_distribution(reports: DataFrame, countries: DataFrame) -> DataFrame:
    """Count arrivals per citizenship, in total and by visa type."""
    reports = reports.withColumnRenamed("country_of_citizenship", "country_code")
    reports = reports.filter("country_code IS NOT NULL")
    counts = count_distinct_ids(
        reports, ARRIVAL_ID, ["country_code"], arrivals="true", **_VISA_COLUMNS
    )
    return counts.join(countries, "country_code", "left").select(
        "country_code",
        "country",
        "arrivals",
        *_VISA_COLUMNS,
        F.expr("pleasure / arrivals AS pleasure_share"),
    )


def visa_mix_by_country(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the visa type distribution (business, pleasure or study) for each citizenship."""
    return compute_visa_distribution(
        read_reports(spark, sources), read_countries(spark, sources)
    )


def compute_age_distribution(raw_reports: DataFrame) -> DataFrame:
    """Count arrivals by port, visa type and ten-year age band; null ages form their own band."""
    reports = transform_reports(raw_reports, *AGE_COLUMNS)
    group_cols = ["port_code", "visa_type"]
    age_band = F.expr(f"int({AGE_EXPR} DIV 10 * 10) AS age_band")
    counts = count_arrivals(
        reports.filter("port_code IS NOT NULL"), *group_cols, age_band
    )
    return counts.withColumn("share", share_of_group("arrivals", group_cols))


def visitor_age_profile(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the age distribution of visitors for each port and visa type."""
    return compute_age_distribution(read_source(spark, sources, RAW_ARRIVALS))
