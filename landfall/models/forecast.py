"""Four-week forecasts of daily arrivals per port.

A forecast is a weekday factor times a weighted blend of five baselines: the port's trailing means
over one week, four weeks and one year; its mean around the same date a year earlier; and its share
of all historical arrivals, applied to the network's four-week mean. The seasonal baseline suits
busy ports and the long-run one suits quiet ports, so the weights are fitted on a validation period:
the four weeks up to the cut-off. All days up to the cut-off are treated as complete. Days are
expressed as offsets from the cut-off, which is day 0.
"""

from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall import scratch
from landfall.frames import union_all
from landfall.insights.trends import count_daily_port_arrivals
from landfall.plans.arrivals import read_reports
from landfall.sinks.warehouse import Warehouse
from landfall.sources.readers import Sources

HORIZON_DAYS = 28

# Windows span whole weeks so that weekdays are weighted equally in every mean.
_YEAR_DAYS = 364
_TRAILING_WINDOWS = {"last_week": 7, "last_month": 28, "last_year": _YEAR_DAYS}
_BASELINES = (*_TRAILING_WINDOWS, "same_season", "long_run")

# Pseudocount added to each weekday to keep the factors near 1 when data is sparse.
_WEEKDAY_PRIOR = 20
_BLEND_STEPS = 20


def forecast_arrivals(daily_arrivals: DataFrame, cut_off: date) -> DataFrame:
    """Forecast `HORIZON_DAYS` days past the cut-off for each port with arrivals by that date.

    `daily_arrivals` has `port_code`, `arrival_date` and `arrivals`. Each output row has the
    `forecast`, the `actual` count and a `baseline`, the seven-day trailing mean at the cut-off.
    """
    daily_series = scratch.checkpoint(
        _build_port_daily_series(scratch.checkpoint(daily_arrivals), cut_off)
    )
    # Safe to collect: one row per calendar day, regardless of the number of ports or arrivals.
    network_totals = dict(
        daily_series.filter("day <= 0").groupBy("day").agg(F.sum("known")).collect()
    )
    baselines = scratch.checkpoint(_compute_baselines(daily_series, network_totals))
    weights = _fit_blend_weights(baselines.filter("day <= 0"))
    return baselines.filter("day > 0").select(
        "port_code",
        F.date_add(F.lit(cut_off), "day").alias("arrival_date"),
        "actual",
        sum(F.col(name) * weight for name, weight in weights.items()).alias("forecast"),
        "baseline",
    )


def forecast_port_arrivals(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    cut_off: date = date(2016, 11, 30),
) -> DataFrame:
    """Return four weeks of forecast and actual daily arrivals for each port.

    Writes the mean squared errors of the forecast and the baseline to the run log.
    """
    forecasts = forecast_arrivals(
        count_daily_port_arrivals(read_reports(spark, sources)), cut_off
    )
    errors = forecasts.selectExpr(
        "avg(pow(forecast - actual, 2)) AS forecast_squared_error",
        "avg(pow(baseline - actual, 2)) AS baseline_squared_error",
    )
    Warehouse(spark, output_dir).record(
        "forecast_port_arrivals", **errors.first().asDict()
    )
    return forecasts.drop("baseline")


def _build_port_daily_series(daily_arrivals: DataFrame, cut_off: date) -> DataFrame:
    """Return daily `actual` counts per port, zero-filled over the validation and forecast periods.

    `known` is the training column: the same counts, but null after the cut-off to prevent leakage.
    """
    counts = daily_arrivals.select(
        "port_code",
        F.datediff("arrival_date", F.lit(cut_off)).alias("day"),
        F.col("arrivals").alias("actual"),
    )
    ports = counts.filter("day <= 0").select("port_code").distinct()
    date_spine = ports.selectExpr(
        "port_code", f"explode(sequence({1 - HORIZON_DAYS}, {HORIZON_DAYS})) AS day"
    )
    return (
        union_all([counts.filter(F.col("day") <= HORIZON_DAYS), date_spine])
        .groupBy("port_code", "day")
        .agg(F.expr("coalesce(sum(actual), 0) AS actual"))
        .join(ports, "port_code", "left_semi")
        .selectExpr("*", "if(day <= 0, actual, NULL) AS known")
    )


def _compute_baselines(
    daily_series: DataFrame, network_totals: dict[int, int]
) -> DataFrame:
    """Add the five baselines to each validation and forecast day, using data before its period."""
    port_window = Window.partitionBy("port_code")
    is_forecast = F.col("day") > 0

    def trailing_mean(column: str, last_day: int, window_days: int) -> Column:
        value_in_window = F.expr(
            f"if(day BETWEEN {last_day - window_days + 1} AND {last_day}, {column}, 0)"
        )
        return F.sum(value_in_window).over(port_window) / window_days

    baselines = {
        name: F.when(is_forecast, trailing_mean("known", 0, window_days)).otherwise(
            trailing_mean("known", -HORIZON_DAYS, window_days)
        )
        for name, window_days in _TRAILING_WINDOWS.items()
    }
    prior_year_window = port_window.orderBy("day").rangeBetween(
        -_YEAR_DAYS - 14, -_YEAR_DAYS + 13
    )
    growth = F.when(is_forecast, _year_over_year_growth(network_totals, 0)).otherwise(
        _year_over_year_growth(network_totals, -HORIZON_DAYS)
    )
    baselines["same_season"] = (
        F.coalesce(F.sum("known").over(prior_year_window), F.lit(0)) / 28 * growth
    )

    def long_run_baseline(last_day: int) -> Column:
        historical_total = sum(
            count for day, count in network_totals.items() if day <= last_day
        )
        recent_mean = (
            sum(network_totals.get(last_day - lag, 0) for lag in range(28)) / 28
        )
        return (
            F.sum(F.expr(f"if(day <= {last_day}, known, 0)")).over(port_window)
            * recent_mean
            / max(historical_total, 1)
        )

    baselines["long_run"] = F.when(is_forecast, long_run_baseline(0)).otherwise(
        long_run_baseline(-HORIZON_DAYS)
    )
    weekday_factor = F.lit(_weekday_factors(network_totals))[F.pmod("day", F.lit(7))]
    columns = {name: baseline * weekday_factor for name, baseline in baselines.items()}
    columns["baseline"] = trailing_mean("actual", 0, 7)
    return daily_series.withColumns(columns).filter(F.col("day") > -HORIZON_DAYS)


def _year_over_year_growth(network_totals: dict[int, int], last_day: int) -> float:
    """Return the year-over-year ratio of network arrivals for the four weeks up to `last_day`."""
    current_total, prior_total = (
        sum(network_totals.get(end - lag, 0) for lag in range(28))
        for end in (last_day, last_day - _YEAR_DAYS)
    )
    has_history = prior_total > 0 and min(network_totals) <= last_day - _YEAR_DAYS - 27
    return current_total / prior_total if has_history else 1.0


def _weekday_factors(network_totals: dict[int, int]) -> list[float]:
    """Return each weekday's arrivals relative to an average day, indexed by day offset modulo 7."""
    days = np.arange(min([-6, *network_totals]), 1)
    totals = np.full(7, float(_WEEKDAY_PRIOR))
    for day, count in network_totals.items():
        totals[day % 7] += count
    means = totals / np.bincount(days % 7)
    return (means / means.mean()).tolist()


def _fit_blend_weights(validation_df: DataFrame) -> dict[str, float]:
    """Grid-search for non-negative weights that sum to 1 and minimise validation squared error."""
    products_sql = ", ".join(
        f"coalesce(sum(({a} - known) * ({b} - known)), 0)"
        for a in _BASELINES
        for b in _BASELINES
    )
    (sums,) = validation_df.selectExpr(f"array({products_sql})").first()
    error_products = np.reshape(sums, (len(_BASELINES), len(_BASELINES)))
    grid = np.array(list(product(range(_BLEND_STEPS + 1), repeat=len(_BASELINES) - 1)))
    grid = np.column_stack([_BLEND_STEPS - grid.sum(axis=1), grid])
    candidate_weights = grid[grid[:, 0] >= 0] / _BLEND_STEPS
    errors = np.einsum(
        "bi,ij,bj->b", candidate_weights, error_products, candidate_weights
    )
    return dict(zip(_BASELINES, candidate_weights[errors.argmin()].tolist()))
