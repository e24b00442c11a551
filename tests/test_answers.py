"""Test reports and models against hand-computed results. All visitors and places are synthetic."""

import math
from datetime import date, timedelta

import pytest

from landfall import insights, models, plans
from landfall.functions.dates import to_sas_days
from tests.support import (
    make_airport_row,
    assert_same_rows,
    make_census_row,
    figures,
    month,
    report,
)

APRIL_10 = date(2016, 4, 10)
PORTS = [
    ("A", "Ely", "TX"),
    ("A2", "ELY", "TX"),
    ("B", "Ely", "NV"),
    ("C", "Far", "NV"),
]


def make_port_reports(port: str, *ids: int | None, **overrides) -> list[dict]:
    return [report(cicid, i94port=port, **overrides) for cicid in ids]


def make_stay_report(cicid: int, days: int, **overrides) -> dict:
    return report(cicid, depdate=to_sas_days(APRIL_10) + days, **overrides)


def date_after_arrival(days: int) -> date:
    return APRIL_10 + timedelta(days)


def test_monthly_top_cities_combine_port_codes_and_keep_ties(answer):
    reports = (
        make_port_reports("A", 1, 2, None)
        + make_port_reports("A2", 2)
        + make_port_reports("B", 3, 4, 4)
        + make_port_reports("C", 5)
    )
    reports += make_port_reports("C", 6, 7, i94mon=math.nan) + make_port_reports(
        "unlisted", 8, 9, 10
    )
    result_df = answer(
        insights.top_arrival_cities_monthly,
        {"top": 1},
        raw_arrivals=reports,
        port_codes=PORTS,
    )
    assert_same_rows(
        result_df, [(2016, 4, "ELY", "TX", 2, 1), (2016, 4, "ELY", "NV", 2, 1)]
    )


def test_weekly_top_cities_use_iso_year(answer):
    days = [date(2015, 12, 28), date(2016, 1, 3), date(2016, 1, 4)]
    reports = [report(n, day, i94port="A") for n, day in enumerate(days)]
    reports += [report(7, days[1], i94port="C"), report(8, i94port="C", arrdate=None)]
    assert_same_rows(
        answer(
            insights.top_arrival_cities_weekly, raw_arrivals=reports, port_codes=PORTS
        ),
        [
            (2015, 53, "ELY", "TX", 2, 1),
            (2015, 53, "FAR", "NV", 1, 2),
            (2016, 1, "ELY", "TX", 1, 1),
        ],
    )


def test_top_citizenships_use_dense_rank_and_exclude_unknown_codes(answer):
    codes = [1, 1, 2, 2, 3, 9, 9, 9, None]
    reports = [report(n, i94cit=code) for n, code in enumerate(codes)]
    countries = [(1, "Oz"), (2, "Oz"), (3, "Ur")]
    result_df = answer(
        insights.top_citizenships_by_port, raw_arrivals=reports, country_codes=countries
    )
    assert_same_rows(
        result_df.drop("year", "month"),
        [
            ("AAA", 1, "Oz", 2, 1),
            ("AAA", 2, "Oz", 2, 1),
            ("AAA", 3, "Ur", 1, 2),
        ],
    )


def test_correlation_counts_each_city_once(answer):
    reports = (
        make_port_reports("A", 1, 2)
        + make_port_reports("A2", 2, 3)
        + make_port_reports("B", 4, 5, 6)
    )
    cities = [
        make_census_row("ely", "tx", foreign_born=count) for count in (30, 5, None)
    ]
    cities += [
        make_census_row("Ely", "NV", foreign_born=20),
        make_census_row("Far", "NV", foreign_born=10),
    ]
    tables = {"raw_arrivals": reports, "port_codes": PORTS}
    job = insights.foreign_born_correlation

    # The (foreign-born, visitors) data points are (30, 3), (20, 3) and (10, 0).
    assert_same_rows(
        answer(job, city_demographics=cities, **tables), [(3, math.sqrt(3) / 2)]
    )
    assert_same_rows(answer(job, city_demographics=cities[:-1], **tables), [(2, None)])


def test_visitors_per_resident(answer):
    cities = [
        make_census_row(
            "Ely", "TX", total_population=500, foreign_born=50, race="Vale", count=9
        ),
        make_census_row(
            "Ely", "TX", total_population=400, foreign_born=100, race="Hill", count=9
        ),
        make_census_row("Far", "NV", total_population=0, foreign_born=1, race="Hill"),
    ]
    tables = {"raw_arrivals": make_port_reports("A", 1, 1, 2), "port_codes": PORTS}
    assert_same_rows(
        answer(insights.arrivals_per_resident, city_demographics=cities, **tables),
        [
            ("ELY", "TX", 2, 500, 100, 4.0, 0.2, "Hill"),
            ("FAR", "NV", 0, 0, 1, None, None, None),
        ],
    )


def test_age_bands_truncate_years_without_overflow(answer):
    years = [
        (2016.9, 1987.1),
        (3e9, 3e9 - 25),
        (2016, 1896),
        (2016, math.inf),
        (2016, 1897),
    ]
    reports = [
        report(n, i94yr=year, biryear=birth_year)
        for n, (year, birth_year) in enumerate(years)
    ]
    result_df = answer(insights.visitor_age_profile, raw_arrivals=reports)
    age_bands_df = result_df.drop("port_code", "visa_type")
    assert_same_rows(age_bands_df, [(20, 2, 0.4), (None, 2, 0.4), (110, 1, 0.2)])


def test_id_with_two_visa_types_counts_under_both(answer):
    visas = [(1, 1), (1, 2), (2, None), (3, math.nan), (4, 2.5), (None, 3)]
    reports = [report(cicid, i94visa=visa) for cicid, visa in visas]
    result_df = answer(insights.visa_mix_by_country, raw_arrivals=reports)
    assert_same_rows(result_df, [(101, None, 4, 1, 1, 0, 1, 2, 0.25)])


def test_rollup_counts_distinct_visitors_at_each_level(answer):
    reports = (
        make_port_reports("B", 1)
        + make_port_reports("C", 1, 2)
        + make_port_reports(None, 3)
    )
    result_df = answer(
        insights.arrivals_geography_rollup, raw_arrivals=reports, port_codes=PORTS
    )
    assert_same_rows(
        result_df.drop("year", "month"),
        [
            ("port", "NV", "B", 1),
            ("port", "NV", "C", 2),
            ("port", None, None, 1),
            ("state", "NV", None, 2),
            ("state", None, None, 1),
            ("total", None, None, 3),
        ],
    )


def test_monthly_summary_keeps_null_groups(answer):
    reports = [
        report(1),
        report(1, date_after_arrival(5)),
        report(2, i94yr=None, i94visa=None, arrdate=None),
    ]
    assert_same_rows(
        answer(insights.monthly_arrival_summary, raw_arrivals=reports),
        [
            (
                2016,
                4,
                "AAA",
                101,
                "Pleasure",
                "Air",
                1,
                APRIL_10,
                date_after_arrival(5),
            ),
            (None, 4, "AAA", 101, "Not Reported", "Air", 1, None, None),
        ],
    )


def test_airline_market_share_and_concentration(answer):
    airlines = ["xy ", "XY", "XY", "ZZ", " ", None]
    reports = [report(n, airline=name) for n, name in enumerate(airlines)] + [
        report(9, i94mode=2)
    ]
    assert_same_rows(
        answer(insights.airline_share_by_port, raw_arrivals=reports),
        [("AAA", "XY", 3, 0.75, 0.625), ("AAA", "ZZ", 1, 0.25, 0.625)],
    )


def test_frequent_routes_count_rows_and_exclude_rare_routes(answer):
    reports = (
        make_port_reports("A", None) * 1995
        + make_port_reports("B", 1) * 4
        + make_port_reports("C", 2)
        + make_port_reports(None, 3)
    )
    assert_same_rows(
        answer(insights.approx_frequent_routes, raw_arrivals=reports),
        [(101, "XY", "A", 1995, 2000), (101, "XY", "B", 4, 2000)],
    )


def test_stay_length_statistics_and_quantiles(answer):
    reports = [
        make_stay_report(1, 0),
        make_stay_report(2, 1),
        make_stay_report(2, 4),
        make_stay_report(3, 20),
        make_stay_report(4, -1),
        report(5, i94visa=1),
    ]
    assert_same_rows(
        answer(insights.stay_length_by_country, raw_arrivals=reports),
        [
            (101, "Pleasure", 4, 3, 4, 20, 8.0),
            (101, "Business", 1, 0, None, None, None),
        ],
    )
    quantiles_df = answer(insights.approx_stay_quantiles, raw_arrivals=reports)
    assert_same_rows(quantiles_df, [("AAA", 3, 4, 20, 20)])


def test_visitors_present_excludes_departure_day(answer):
    reports = [
        make_stay_report(1, 0),
        make_stay_report(2, 3),
        report(3),
        make_stay_report(4, -1),
        report(5, date_after_arrival(3)),
    ]
    assert_same_rows(
        answer(insights.visitors_present_daily, raw_arrivals=reports),
        [("AAA", APRIL_10, 3, 1, 2), ("AAA", date_after_arrival(3), 1, 1, 2)],
    )


def test_weekday_profile_zero_fills_missing_days(answer):
    reports = [
        make_stay_report(1, 6),
        report(2),
        report(3),
        report(3, date_after_arrival(1)),
    ]
    result_df = answer(insights.weekday_arrival_profile, raw_arrivals=reports).drop(
        "port_code"
    )
    zero_filled = [(day, 0, 0, 0.0) for day in (3, 4, 5, 6)]
    assert_same_rows(
        result_df, [(1, 3, 0, 0.75), (2, 1, 0, 0.25), *zero_filled, (7, 0, 1, 0.0)]
    )


def test_growth_is_null_when_prior_period_is_missing(answer):
    months = [date(2015, 4, 1)] * 4 + [month(1), month(3), month(4), month(4)]
    reports = [report(cicid, day) for cicid, day in enumerate(months)]
    result_df = answer(insights.citizenship_monthly_growth, raw_arrivals=reports).drop(
        "country_code"
    )
    assert_same_rows(
        result_df,
        [
            (date(2015, 4, 1), 4, 0, 0, None, None),
            (month(1), 1, 0, 0, None, None),
            (month(3), 1, 0, 0, None, None),
            (month(4), 2, 1, 4, 1.0, -0.5),
        ],
    )


def test_spike_must_exceed_twice_the_trailing_28_day_average(answer):
    days = (
        [APRIL_10] * 140 + [date_after_arrival(28)] * 10 + [date_after_arrival(29)] * 9
    )
    reports = [report(cicid, day) for cicid, day in enumerate(days)]
    assert_same_rows(
        answer(insights.daily_arrival_spikes, raw_arrivals=reports),
        [
            ("AAA", APRIL_10, 140, 0.0, True),
            ("AAA", date_after_arrival(28), 10, 5.0, False),
            ("AAA", date_after_arrival(29), 9, 10 / 28, False),
        ],
    )


def test_climate_reports_use_distinct_recent_finite_readings(answer):
    readings = [(2000, 10), (2000, 10), (2001, 20), (1999, 90), (2002, math.nan)]
    tables = {
        "raw_arrivals": make_port_reports("C", 1, 2)
        + [report(3, month(5), i94port="C")],
        "port_codes": PORTS,
        "country_codes": [(101, "OZ")],
        "city_readings": [
            (date(y, 4, 1), t, 0.1, "FAR", "United States") for y, t in readings
        ],
        "country_readings": [(date(2005, 5, 1), -3, 0.1, "Oz")],
    }
    by_port_df = answer(insights.port_monthly_climate, **tables)
    assert_same_rows(by_port_df, [("C", 4, "Far", 2, 15.0, 10.0, 20.0, 2)])
    by_route_df = answer(insights.climate_gap_by_route, **tables)
    assert_same_rows(
        by_route_df, [(101, "C", 4, 2, None, 15.0), (101, "C", 5, 1, -3.0, None)]
    )


def test_air_arrivals_map_and_nearby_airports(answer):
    airports = [
        make_airport_row("K1", "C", "US-NV", coordinates="-0.5, 10.0"),
        make_airport_row("K2", "C", "US-NV", coordinates="60, 60"),
        make_airport_row("K0", "C", "US-NV", coordinates="-0.5, 10.0", type="closed"),
        make_airport_row("N2", None, "MX-1", coordinates="-0.5, 10.25"),
        make_airport_row("N1", None, "MX-1", coordinates="-0.5, 10.25"),
        make_airport_row("N3", None, "MX-1", coordinates="-0.5, 10.5"),
    ]
    reports = make_port_reports("C", 1, 1, 2) + make_port_reports("C", 3, i94mode=2)
    tables = {"raw_arrivals": reports, "port_codes": PORTS, "airport_codes": airports}
    assert_same_rows(answer(insights.air_arrivals_map, **tables), [(-1, 10, 1, 2)])
    assert_same_rows(
        answer(insights.airports_near_ports, **tables),
        [("K1", "C", 2, "N1", 6371 * math.radians(0.25)), ("K2", "C", 0, None, None)],
    )


def test_sql_star_report_groups_countries_by_name(answer):
    reports = [
        report(1),
        report(1, i94cit=102, i94port="B"),
        report(2, i94cit=9, i94port=None),
    ]
    tables = {"raw_arrivals": reports, "country_codes": [(101, "Oz"), (102, "Oz")]}
    assert_same_rows(
        answer(plans.sql_star_report, **tables),
        [(2016, 2, "Oz", "Air", 1, 2), (2016, 2, None, "Air", 1, 0)],
    )
    options = {"question": "SELECT sas_date, dayofweek FROM time"}
    assert_same_rows(answer(plans.sql_star_report, options, **tables), [(APRIL_10, 1)])


def test_sql_source_report_reads_raw_rows(answer):
    assert_same_rows(
        answer(
            plans.sql_source_report,
            raw_arrivals=[make_stay_report(1, 2), report(None, date_after_arrival(4))],
        ),
        [(month(4), "Air", "Pleasure", 2, 1, 1, APRIL_10, date_after_arrival(4))],
    )


def test_warming_trend_adjusts_for_seasonality_and_missing_data(answer):
    # The trend is 0.1 degrees per year. Summers are 20 degrees warmer and only recorded from 1916.
    winters = [
        (date(year, 1, 1), year / 10, 0.1, "Ely", "Oz") for year in range(1900, 1920)
    ]
    summers = [
        (date(year, 7, 1), 20 + year / 10, 0.1, "Ely", "Oz")
        for year in range(1916, 1920)
    ]
    short_series = [(*reading[:3], "Far", "Oz") for reading in winters]
    result_df = answer(
        models.city_warming_trend, city_readings=winters + summers * 2 + short_series
    )
    assert_same_rows(result_df, [("Oz", "Ely", 24, 1900, 1919, 1.0)])


def test_regression_logs_coefficients(spark, answer, output_dir):
    # Each city satisfies: visitors + 1 = population * foreign_born ** 2.
    cities = {"A": (1, 1, 0), "B": (2, 1, 1), "C": (1, 2, 3), "D": (2, 2, 7)}
    result_df = answer(
        models.regress_visitors_on_demographics,
        {"output_dir": output_dir},
        raw_arrivals=[
            row
            for name, (*_, n) in cities.items()
            for row in make_port_reports(name, *range(n))
        ],
        port_codes=[(name, name, "TX") for name in cities],
        city_demographics=[
            make_census_row(
                name, "TX", total_population=population, foreign_born=foreign_born
            )
            for name, (population, foreign_born, _) in cities.items()
        ],
    )
    expected_log2 = [("A", 1, 0), ("B", 2, 1), ("C", 1, 2), ("D", 2, 3)]
    assert_same_rows(
        result_df.select("city", "fitted_by_size", "fitted_full"),
        [
            (name, by_size * math.log(2), full * math.log(2))
            for name, by_size, full in expected_log2
        ],
    )
    assert figures(spark, output_dir) == pytest.approx(
        {
            "fitted_by_size:intercept": math.log(2),
            "fitted_by_size:log_population": 1,
            "fitted_by_size:r_squared": 0.2,
            "fitted_full:intercept": 0,
            "fitted_full:log_population": 1,
            "fitted_full:log_foreign_born": 2,
            "fitted_full:r_squared": 1,
        }
    )
