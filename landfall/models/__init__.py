"""Statistical models fitted on aggregates, so fitting stays cheap regardless of row count."""

from landfall.models.forecast import forecast_port_arrivals
from landfall.models.predictions import predict_stay_length, predict_visa_type
from landfall.models.regressions import (
    city_warming_trend,
    regress_visitors_on_demographics,
)
from landfall.models.seasons import cluster_ports_by_season

__all__ = [
    "city_warming_trend",
    "cluster_ports_by_season",
    "forecast_port_arrivals",
    "predict_stay_length",
    "predict_visa_type",
    "regress_visitors_on_demographics",
]
