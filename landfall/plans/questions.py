"""Ad hoc SQL queries against the star schema or the raw sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.sql import register_sql_functions
from landfall.plans.arrivals import IMMIGRATIONS, arrivals_fact
from landfall.plans.calendar import TIME, time_dimension
from landfall.plans.countries import COUNTRIES, country_dimension, read_countries
from landfall.plans.star import read_star
from landfall.sources.layouts import COUNTRY_READINGS, RAW_ARRIVALS, STAR_SOURCES
from landfall.sources.readers import Sources, read_source

# Conflicting temperatures can give a country several rows, so deduplicate before the join.
# The quarter is derived from the date, since joining `time` would scan the sources again.
# Count each id on its first trip: a second count(DISTINCT) would double the rows a task holds.
QUARTERLY_ARRIVALS_SQL = """
WITH trips AS (
    SELECT DISTINCT year(arrival_date) AS year, quarter(arrival_date) AS quarter,
           country_of_citizenship, mode_of_travel, immigration_id, port_code
    FROM immigrations
    WHERE arrival_date IS NOT NULL
),
names AS (SELECT DISTINCT country_code, country FROM countries),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY immigration_id, year, quarter, country, mode_of_travel ORDER BY port_code
    ) AS trip_no
    FROM trips LEFT JOIN names ON country_code = country_of_citizenship
)
SELECT year, quarter, country, mode_of_travel,
       count_if(trip_no = 1) AS arrivals,
       count(DISTINCT port_code) AS ports
FROM numbered
GROUP BY year, quarter, country, mode_of_travel
"""

FILE_CONTENTS_SQL = """
SELECT file_month, mode_of_travel, visa_type,
       count(*) AS reports, count_if(cicid IS NULL) AS without_id,
       count(departure_date) AS with_departure,
       min(arrival_date) AS first_arrival, max(arrival_date) AS last_arrival
FROM (
    SELECT file_month, cicid, travel_mode(i94mode) AS mode_of_travel,
           visa_type(i94visa) AS visa_type,
           sas_date(arrdate) AS arrival_date, sas_date(depdate) AS departure_date
    FROM raw_arrivals
)
GROUP BY file_month, mode_of_travel, visa_type
"""


def register_star_views(spark: SparkSession, output_dir: str) -> None:
    """Register the six stored star schema tables as temp views with the same names."""
    _register_views(read_star(spark, output_dir))


def sql_star_report(
    spark: SparkSession, sources: Sources, question: str = QUARTERLY_ARRIVALS_SQL
) -> DataFrame:
    """Run a SQL query on `immigrations`, `time` and `countries` views derived from the sources.

    The tables do not need to be built first. The default query counts distinct arrivals and ports
    per quarter, citizenship and mode of travel.
    """
    raw = read_source(spark, sources, RAW_ARRIVALS)
    readings = read_source(spark, sources, COUNTRY_READINGS)
    views = {
        IMMIGRATIONS.name: arrivals_fact(raw),
        TIME.name: time_dimension(raw),
        COUNTRIES.name: country_dimension(read_countries(spark, sources), readings),
    }
    _register_views(views)
    return spark.sql(question)


def sql_source_report(
    spark: SparkSession, sources: Sources, question: str = FILE_CONTENTS_SQL
) -> DataFrame:
    """Run a SQL query on the seven raw sources, with the conversion functions registered.

    The functions are `sas_date`, `travel_mode`, `visa_type` and `feet_to_metres`. The default
    query profiles each monthly file before any cleaning.
    """
    register_sql_functions(spark)
    _register_views(
        {layout.name: read_source(spark, sources, layout) for layout in STAR_SOURCES}
    )
    return spark.sql(question)


def _register_views(views: Mapping[str, DataFrame]) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(name)
