"""Checks that identify arrival ids with conflicting reports or invalid dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.joins import null_safe_semi_join
from landfall.plans.arrivals import transform_reports
from landfall.sources.layouts import RAW_ARRIVALS
from landfall.sources.readers import Sources, read_source

# A missing departure date is valid: the visitor may not have left yet.
DATE_PROBLEMS = {
    "no_arrival_date": "arrival_date IS NULL",
    "bad_departure_date": "depdate IS NOT NULL AND departure_date IS NULL",
    "departure_before_arrival": "departure_date < arrival_date",
    "month_mismatch": """arrival_date IS NOT NULL
        AND NOT (year <=> year(arrival_date) AND month <=> month(arrival_date))""",
}


def find_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return ids with more than one distinct raw record, and the columns that differ."""
    value_columns = sorted(set(raw_df.columns) - {"cicid", "file_month"})
    # Duplicate ids are rare, and finding them only requires scanning the id column.
    duplicate_ids = (
        raw_df.groupBy("cicid").count().filter("cicid IS NOT NULL AND count > 1")
    )
    versions = (
        null_safe_semi_join(raw_df, duplicate_ids.select("cicid"))
        .groupBy("cicid", *value_columns)
        .agg(
            F.count("*").alias("reports"),
            F.min("file_month").alias("first_file"),
            F.max("file_month").alias("last_file"),
        )
    )
    # A column differs if its min and max differ, or if it is null in only some versions. Unlike
    # collect_set, these aggregates use constant memory however many versions an id has.
    differing_columns_sql = ", ".join(
        f"if(min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in value_columns
    )
    summary_df = versions.groupBy("cicid").agg(
        F.sum("reports").alias("reports"),
        F.count("*").alias("versions"),
        F.min("first_file").alias("first_file"),
        F.max("last_file").alias("last_file"),
        F.expr(f"concat_ws(',', {differing_columns_sql}) AS differing_columns"),
    )
    return summary_df.filter("versions > 1")


def conflicting_arrival_ids(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find ids that violate the primary key after deduplication, and their conflicting columns."""
    return find_conflicts(read_source(spark, sources, RAW_ARRIVALS))


def audit_dates(raw_df: DataFrame) -> DataFrame:
    """Count the reports that match each of the `DATE_PROBLEMS`, per id and file."""
    reports = transform_reports(raw_df, "cicid", "depdate", "file_month")
    checks = ", ".join(
        f"if({cond}, '{name}', NULL)" for name, cond in DATE_PROBLEMS.items()
    )
    violations = reports.selectExpr(
        "cicid", "file_month", f"explode(array({checks})) AS problem"
    )
    violations = violations.filter("problem IS NOT NULL")
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("row_count"))


def arrival_date_audit(spark: SparkSession, sources: Sources) -> DataFrame:
    """List arrivals whose dates are missing, unparseable, out of order or in the wrong month."""
    return audit_dates(read_source(spark, sources, RAW_ARRIVALS))
