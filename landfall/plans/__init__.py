"""Jobs that build, query and publish the star schema: the arrivals fact and five dimensions."""

from landfall.plans.airports import build_airport_dimension
from landfall.plans.arrivals import build_arrivals_fact, lookup_arrivals_by_id
from landfall.plans.calendar import build_time_dimension
from landfall.plans.countries import build_country_dimension
from landfall.plans.demographics import build_demographics_dimension
from landfall.plans.ports import load_port_lookup
from landfall.plans.questions import sql_source_report, sql_star_report
from landfall.plans.star import (
    build_star_schema,
    publish_star_to_database,
    star_run_log,
)
from landfall.plans.temperatures import (
    build_city_temperature_dimension,
    latest_city_readings,
)
from landfall.plans.widening import star_join_arrivals

__all__ = [
    "build_airport_dimension",
    "build_arrivals_fact",
    "build_city_temperature_dimension",
    "build_country_dimension",
    "build_demographics_dimension",
    "build_star_schema",
    "build_time_dimension",
    "latest_city_readings",
    "load_port_lookup",
    "lookup_arrivals_by_id",
    "publish_star_to_database",
    "sql_source_report",
    "sql_star_report",
    "star_join_arrivals",
    "star_run_log",
]
