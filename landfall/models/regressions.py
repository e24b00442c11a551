"""Least-squares fits from aggregated moments."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import scratch
from landfall.functions.numbers import is_finite
from landfall.insights.residents import read_census_cities
from landfall.operators.keys import all_not_null
from landfall.plans.temperatures import CITY_KEY
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import CITY_READINGS
from landfall.sources.readers import Sources, read_source

# Variance below this fraction of the predictors' magnitude is treated as floating-point noise.
_EPSILON = 1e-14


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. `r_squared` is None if the response is constant."""

    intercept: float
    slopes: dict[str, float]
    r_squared: float | None

    def fitted(self) -> Column:
        """Return an expression that computes the fitted value from the predictor columns."""
        terms = (F.col(name) * slope for name, slope in self.slopes.items())
        return sum(terms, F.lit(self.intercept))

    def figures(self, prefix: str) -> dict[str, float | None]:
        """Return the coefficients and R-squared as prefixed metrics for the run log."""
        metrics = {
            "intercept": self.intercept,
            **self.slopes,
            "r_squared": self.r_squared,
        }
        return {f"{prefix}:{name}": value for name, value in metrics.items()}


class Moments:
    """Column means and covariances, computed in one pass and reused across regressions."""

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self._columns = list(columns)
        means_sql = ", ".join(f"coalesce(avg({name}), 0)" for name in columns)
        covariances_sql = ", ".join(
            f"coalesce(covar_pop({a}, {b}), 0)" for a in columns for b in columns
        )
        moments = rows.selectExpr(
            f"array({means_sql})", f"array({covariances_sql})"
        ).first()
        self._means = np.array(moments[0])
        self._covariances = np.reshape(moments[1], (len(columns), len(columns)))

    def fit(self, response: str, predictors: Sequence[str]) -> LinearFit:
        """Fit by ordinary least squares. Collinear predictors share a slope; constants get zero."""
        y_idx = self._columns.index(response)
        x_idx = [self._columns.index(name) for name in predictors]
        cov_xx = self._covariances[np.ix_(x_idx, x_idx)]
        cov_xy = self._covariances[x_idx, y_idx]
        eigvals, eigvecs = np.linalg.eigh(cov_xx)
        nonzero = eigvals > _EPSILON * (
            cov_xx.trace() + self._means[x_idx] @ self._means[x_idx]
        )
        slopes = eigvecs[:, nonzero] @ (cov_xy @ eigvecs[:, nonzero] / eigvals[nonzero])
        var_y = self._covariances[y_idx, y_idx]
        has_variance = var_y > _EPSILON * self._means[y_idx] ** 2
        return LinearFit(
            intercept=float(self._means[y_idx] - slopes @ self._means[x_idx]),
            slopes=dict(zip(predictors, slopes.tolist())),
            r_squared=float(slopes @ cov_xy / var_y) if has_variance else None,
        )


def regress_visitors(cities: DataFrame) -> tuple[DataFrame, dict[str, LinearFit]]:
    """Regress log visitors on log population, with and without log foreign-born population."""
    population_col = "log_population"
    foreign_born_col = "log_foreign_born"
    cities = scratch.checkpoint(
        cities.filter("total_population > 0 AND foreign_born > 0").selectExpr(
            "*",
            "log1p(visitors) AS log_visitors",
            f"ln(total_population) AS {population_col}",
            f"ln(foreign_born) AS {foreign_born_col}",
        )
    )
    moments = Moments(cities, ["log_visitors", population_col, foreign_born_col])
    fits = {
        "fitted_by_size": moments.fit("log_visitors", [population_col]),
        "fitted_full": moments.fit("log_visitors", [population_col, foreign_born_col]),
    }
    fitted = cities.withColumns({name: fit.fitted() for name, fit in fits.items()})
    return fitted.drop(population_col, foreign_born_col), fits


def regress_visitors_on_demographics(
    spark: SparkSession, sources: Sources, output_dir: str | None = None
) -> DataFrame:
    """Test whether foreign-born population explains visitor counts, controlling for city size.

    Returns both fitted values per city and writes the coefficients and R-squared to the run log.
    """
    cities, fits = regress_visitors(
        read_census_cities(spark, sources).drop("largest_race")
    )
    warehouse = Warehouse(spark, output_dir)
    for name, fit in fits.items():
        warehouse.record("regress_visitors_on_demographics", **fit.figures(name))
    return cities


def fit_warming_trends(readings: DataFrame, min_months: int) -> DataFrame:
    """Regress each city's monthly mean temperature on year, with calendar month fixed effects.

    The slope is a ratio of co-moments pooled across months, so no time series is ever collected.
    """
    valid_readings = readings.filter(
        all_not_null("dt", *CITY_KEY) & is_finite(F.col("average_temperature"))
    )
    observations = (
        valid_readings.distinct()
        .groupBy(*CITY_KEY, F.year("dt").alias("year"), F.month("dt").alias("month"))
        .agg(F.avg("average_temperature").alias("temperature"))
    )
    monthly_moments = observations.groupBy(*CITY_KEY, "month").agg(
        F.count("*").alias("months"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.regr_sxy("temperature", "year").alias("co_moment"),
        F.regr_sxx("temperature", "year").alias("year_moment"),
    )
    city_trends = monthly_moments.groupBy(*CITY_KEY).agg(
        F.sum("months").alias("months"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.expr(
            "10 * try_divide(sum(co_moment), sum(year_moment)) AS degrees_per_decade"
        ),
    )
    return city_trends.filter(F.col("months") >= min_months)


def city_warming_trend(
    spark: SparkSession, sources: Sources, min_months: int = 24
) -> DataFrame:
    """Fit each city's seasonally adjusted long-term temperature trend."""
    return fit_warming_trends(read_source(spark, sources, CITY_READINGS), min_months)
