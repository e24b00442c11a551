"""Analytical queries that the star schema is designed to support.

The underlying transformations take converted `reports` and count distinct IDs, so they also accept
the stored fact table. Window functions run only on aggregated counts, never on individual reports.
"""

from landfall.insights.airlines import airline_share_by_port, busiest_flights
from landfall.insights.climate import climate_gap_by_route, port_monthly_climate
from landfall.insights.estimates import approx_distinct_arrivals, approx_frequent_routes
from landfall.insights.maps import air_arrivals_map, airports_near_ports
from landfall.insights.periods import star_period_report
from landfall.insights.popularity import (
    port_league_table,
    top_arrival_cities_monthly,
    top_arrival_cities_weekly,
    top_citizenships_by_port,
)
from landfall.insights.residents import arrivals_per_resident, foreign_born_correlation
from landfall.insights.stays import (
    approx_stay_quantiles,
    stay_length_by_country,
    visitors_present_daily,
)
from landfall.insights.summaries import (
    arrivals_geography_rollup,
    monthly_arrival_summary,
)
from landfall.insights.trends import (
    citizenship_monthly_growth,
    daily_arrival_spikes,
    weekday_arrival_profile,
)
from landfall.insights.visitors import visa_mix_by_country, visitor_age_profile

__all__ = [
    "air_arrivals_map",
    "airline_share_by_port",
    "airports_near_ports",
    "approx_distinct_arrivals",
    "approx_frequent_routes",
    "approx_stay_quantiles",
    "arrivals_geography_rollup",
    "arrivals_per_resident",
    "busiest_flights",
    "citizenship_monthly_growth",
    "climate_gap_by_route",
    "daily_arrival_spikes",
    "foreign_born_correlation",
    "monthly_arrival_summary",
    "port_league_table",
    "port_monthly_climate",
    "star_period_report",
    "stay_length_by_country",
    "top_arrival_cities_monthly",
    "top_arrival_cities_weekly",
    "top_citizenships_by_port",
    "visa_mix_by_country",
    "visitor_age_profile",
    "visitors_present_daily",
    "weekday_arrival_profile",
]
