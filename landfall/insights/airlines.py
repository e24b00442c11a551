"""Arrival statistics by airline and flight."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall import scratch
from landfall.functions.text import normalize_text, strip_leading_zeros
from landfall.operators.joins import null_safe_semi_join
from landfall.operators.ranking import share_of_group, top_n_per_group
from landfall.plans.arrivals import BY_AIR, count_arrivals, read_reports
from landfall.sources.readers import Sources


def _filter_air_arrivals(reports: DataFrame) -> DataFrame:
    """Filter to air arrivals with a port and an airline, adding a normalised `airline` code."""
    air_arrivals = reports.filter(BY_AIR).withColumn(
        "airline", normalize_text("arrival_airline")
    )
    return air_arrivals.filter("port_code IS NOT NULL AND trim(arrival_airline) <> ''")


def compute_airline_shares(reports: DataFrame) -> DataFrame:
    """Compute airline shares per port, and each port's Herfindahl index as `concentration`."""
    counts = count_arrivals(_filter_air_arrivals(reports), "port_code", "airline")
    shares = counts.withColumn("share", share_of_group("arrivals", ["port_code"]))
    herfindahl_index = F.sum(F.expr("share * share")).over(
        Window.partitionBy("port_code")
    )
    return shares.withColumn("concentration", herfindahl_index)


def airline_share_by_port(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each airline's share of a port's air arrivals and the port's market concentration."""
    return compute_airline_shares(read_reports(spark, sources))


def rank_top_flights(reports: DataFrame, top: int) -> DataFrame:
    """Rank each port's flights by arrivals and find each flight's peak day (earliest on ties).

    An id may be reported on two days, so daily counts do not sum to a flight's total. Totals are
    ranked first so that daily counts are only computed for the top flights.
    """
    flight_key = ["port_code", "airline", "flight"]
    arrivals = _filter_air_arrivals(reports).filter(
        "arrival_date IS NOT NULL AND trim(arrival_flightnumber) <> ''"
    )
    arrivals = arrivals.withColumn(
        "flight", strip_leading_zeros(normalize_text("arrival_flightnumber"))
    )
    totals = count_arrivals(arrivals, *flight_key)
    top_flights = scratch.materialize(
        top_n_per_group(totals, ["port_code"], "arrivals", top)
    )

    daily_counts = count_arrivals(
        null_safe_semi_join(arrivals, top_flights.select(*flight_key)),
        *flight_key,
        "arrival_date"
    )
    peaks = daily_counts.groupBy(*flight_key).agg(
        F.count("*").alias("days_flown"),
        F.expr("min_by(arrival_date, struct(-arrivals, arrival_date)) AS peak_day"),
        F.max("arrivals").alias("peak_arrivals"),
    )
    return top_flights.join(peaks, flight_key).selectExpr("* EXCEPT (rank)", "rank")


def busiest_flights(spark: SparkSession, sources: Sources, top: int = 5) -> DataFrame:
    """Return each port's top flights by arrivals, with their peak day."""
    return rank_top_flights(read_reports(spark, sources), top)
