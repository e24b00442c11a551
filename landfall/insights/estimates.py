"""Approximate distinct arrival counts from HyperLogLog sketches, and frequent route detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.loads.batches import apply_new_files
from landfall.operators.keys import all_not_null
from landfall.plans.arrivals import transform_reports
from landfall.sinks.tables import TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import RAW_ARRIVALS
from landfall.sources.readers import Sources, read_source

# A HyperLogLog sketch with 2**13 registers uses at most 8 KB and has about 1.2% relative error.
SKETCH_BITS = 13

ARRIVAL_SKETCHES = TableLayout(
    "arrival_sketches",
    {"port_code": "string", "file_month": "date", "reports": "bigint", "ids": "binary"},
    partition_by=("file_month",),
)


def sketch_arrivals(reports: DataFrame) -> DataFrame:
    """Compute the report count and a HyperLogLog sketch (`ids`) for each port and file."""
    return (
        reports.filter("port_code IS NOT NULL")
        .groupBy("port_code", "file_month")
        .agg(
            F.count("*").alias("reports"),
            F.hll_sketch_agg("immigration_id", SKETCH_BITS).alias("ids"),
        )
    )


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct arrivals per port and file, per port, per file and in total."""
    combined = sketches.cube("port_code", "file_month").agg(
        F.expr("array('port_file', 'port', 'file', 'total')[grouping_id()] AS level"),
        F.sum("reports").alias("reports"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("arrivals_estimate"),
    )
    return combined.select(
        "level", "port_code", "file_month", "reports", "arrivals_estimate"
    )


def approx_distinct_arrivals(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    files_per_batch: int = 24,
) -> DataFrame:
    """Store per-port sketches for each new file and estimate distinct arrivals from all sketches.

    Each file is read only once and still contributes after it is removed from the sources.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(ARRIVAL_SKETCHES)

    def store_sketches(raw_reports: DataFrame) -> None:
        table.overwrite_partitions(
            sketch_arrivals(transform_reports(raw_reports, "file_month"))
        )

    apply_new_files(
        warehouse, "approx_distinct_arrivals", sources, store_sketches, files_per_batch
    )
    return combine_sketches(table.read())


def find_frequent_routes(raw_reports: DataFrame, min_share: float) -> DataFrame:
    """Return the routes (citizenship, airline, port) with at least `min_share` of the reports.

    All three columns have low cardinality, so each task's partial aggregates are already small
    and merging them gives exact counts.
    """
    routes = raw_reports.selectExpr(
        "i94cit AS country_code", "airline", "i94port AS port_code"
    )
    routes = routes.filter(all_not_null(*routes.columns))
    counts = routes.groupBy(*routes.columns).agg(F.count("*").alias("reports_estimate"))
    counts = counts.withColumn(
        "total_reports", counts.agg(F.sum("reports_estimate")).scalar()
    )
    return counts.filter(F.try_divide("reports_estimate", "total_reports") >= min_share)


def approx_frequent_routes(
    spark: SparkSession, sources: Sources, min_share: float = 0.002
) -> DataFrame:
    """Find frequent combinations of citizenship, airline and port in the raw reports."""
    return find_frequent_routes(read_source(spark, sources, RAW_ARRIVALS), min_share)
