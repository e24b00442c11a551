"""The three core analytical queries, run against the stored star schema for a given period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.frames import union_all
from landfall.insights.popularity import rank_top_cities, rank_top_citizenships
from landfall.insights.residents import build_census_cities, correlate_foreign_born
from landfall.plans.arrivals import IMMIGRATIONS
from landfall.plans.countries import COUNTRIES
from landfall.plans.demographics import DEMOGRAPHICS
from landfall.plans.ports import read_ports
from landfall.sinks.warehouse import Warehouse
from landfall.sources.readers import Sources

_COLUMNS = (
    "question",
    "year",
    "month",
    "city",
    "state",
    "port_code",
    "country_code",
    "country",
    "arrivals",
    "rank",
    "cities",
    "correlation",
)


def filter_by_period(
    facts: DataFrame, first_month: date | None, last_month: date | None
) -> DataFrame:
    """Filter facts to an inclusive range of calendar months, pruning all other partitions.

    If neither bound is set, return all facts, including those with a null or invalid month.
    """
    if first_month is None and last_month is None:
        return facts
    start = first_month or date.min
    end = last_month or date.max
    year = F.col("year").cast("bigint")
    month = F.col("month")
    bounds = (12 * bound.year + bound.month for bound in (start, end))
    return facts.filter(month.between(1, 12) & (12 * year + month).between(*bounds))


def star_period_report(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    first_month: date | None = None,
    last_month: date | None = None,
    cities: int = 10,
    citizenships: int = 3,
) -> DataFrame:
    """Run the three core queries on the stored star schema for a period (all data by default).

    `question` is "cities" for the top cities per month, "citizenships" for the top citizenships per
    port and month, and "foreign_born" for the single row correlating visitors with foreign-born
    residents. Columns that belong to the other queries are null. The port list is the only source
    that is read.
    """
    warehouse = Warehouse(spark, output_dir)
    ports = read_ports(spark, sources)
    facts, countries, census = (
        warehouse.built_table(layout).read()
        for layout in (IMMIGRATIONS, COUNTRIES, DEMOGRAPHICS)
    )
    facts = filter_by_period(facts, first_month, last_month)
    countries = countries.select("country_code", "country").distinct()
    census = census.withColumnRenamed("port_city", "city")
    results = {
        "cities": rank_top_cities(facts, ports, ["year", "month"], cities),
        "citizenships": rank_top_citizenships(facts, countries, citizenships),
        "foreign_born": correlate_foreign_born(
            build_census_cities(facts, ports, census)
        ),
    }
    labelled_results = (
        df.withColumn("question", F.lit(name)) for name, df in results.items()
    )
    return union_all(labelled_results).select(*_COLUMNS)
