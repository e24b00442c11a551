"""Pre-aggregated summary tables that let common queries avoid scanning the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import normalize_text
from landfall.operators.id_sets import id_bucket, id_bitmap_agg, sum_bitmap_counts
from landfall.operators.joins import lookup
from landfall.operators.keys import all_not_null
from landfall.plans.arrivals import ARRIVAL_ID, read_reports
from landfall.plans.ports import read_ports
from landfall.session import scale_shuffle_partitions
from landfall.sinks.tables import TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.readers import Sources

_SUMMARY_GROUP_COLUMNS = {
    "year": "int",
    "month": "int",
    "port_code": "string",
    "country_of_citizenship": "bigint",
    "visa_type": "string",
    "mode_of_travel": "string",
}

MONTHLY_SUMMARY = TableLayout(
    "monthly_arrival_summary",
    {
        **_SUMMARY_GROUP_COLUMNS,
        "arrivals": "bigint",
        "first_arrival": "date",
        "last_arrival": "date",
    },
    partition_by=("year", "month"),
)


def summarise_months(reports: DataFrame) -> DataFrame:
    """Count arrivals by month, port, citizenship, visa type and travel mode, keeping null keys."""
    return reports.groupBy(*_SUMMARY_GROUP_COLUMNS).agg(
        F.count_distinct(ARRIVAL_ID).alias("arrivals"),
        F.min("arrival_date").alias("first_arrival"),
        F.max("arrival_date").alias("last_arrival"),
    )


def monthly_arrival_summary(
    spark: SparkSession, sources: Sources, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the summary by month, port, citizenship, visa type and mode, and return it."""
    table = Warehouse(spark, output_dir).table(MONTHLY_SUMMARY)
    table.overwrite(summarise_months(read_reports(spark, sources)))
    return table.read()


def roll_up_geography(reports: DataFrame, ports: DataFrame) -> DataFrame:
    """Count monthly arrivals at the "port", "state" and "total" levels.

    Counts are not additive: an id reported at two ports counts at both, but once in the total.
    """
    month_cols = ["year", "month"]
    port_states = ports.select("port_code", normalize_text("state_code").alias("state"))
    enriched_reports = lookup(
        reports.filter(all_not_null(*month_cols)), port_states, "port_code", "left"
    )
    total_cols = [*month_cols, "block"]
    port_cols = [*total_cols, "state", "port_code"]
    level_expr = """CASE WHEN grouping(state) = 1 THEN 'total'
                    WHEN grouping(port_code) = 1 THEN 'state'
                    ELSE 'port' END AS level"""
    bucket_bitmaps = (
        enriched_reports.withColumn("block", id_bucket(ARRIVAL_ID))
        .groupingSets([port_cols, [*total_cols, "state"], total_cols], *port_cols)
        .agg(F.expr(level_expr), id_bitmap_agg(ARRIVAL_ID).alias("ids"))
    )
    groups = bucket_bitmaps.groupBy(*month_cols, "level", "state", "port_code")
    return groups.agg(sum_bitmap_counts("ids").alias("arrivals"))


def arrivals_geography_rollup(spark: SparkSession, sources: Sources) -> DataFrame:
    """Summarise monthly arrivals by port, by state and in total, in one table for drill-down."""
    reports = read_reports(spark, sources)
    # With sparse ids, each report can produce its own bitmap at each of the three levels.
    scale_shuffle_partitions(spark, reports, copies=3)
    return roll_up_geography(reports, read_ports(spark, sources))
