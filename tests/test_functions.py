"""Tests that column expressions match plain Python and return null, not errors, on bad input."""

import csv
import io
import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from landfall.frames import create_local_df
from landfall.functions.codes import travel_mode, visa_type
from landfall.functions.dates import calendar_parts, iso_year, sas_date
from landfall.functions.delimited import field_count, parse_field, split_fields
from landfall.functions.geo import feet_to_metres, split_coordinates
from landfall.functions.numbers import truncate_to_int
from landfall.functions.sql import register_sql_functions
from landfall.functions.text import strip_leading_zeros

VALUE = "value"

SAS_DAYS = {
    20574.0: date(2016, 4, 30),
    20545.9: date(2016, 4, 1),
    -0.5: date(1960, 1, 1),
    -1.5: date(1959, 12, 31),
    -715509.9: date.min,
    2936549.9: date.max,
    **dict.fromkeys([None, math.nan, math.inf, -math.inf, -715510.0, 2936550.0, 2e10]),
}
MODES = {
    1.0: "Air",
    2.0: "Sea",
    3.0: "Land",
    **dict.fromkeys([1.5, math.nan, None], "Unknown"),
}
VISAS = {
    1.0: "Business",
    2.0: "Pleasure",
    3.0: "Student",
    2.5: "Unknown",
    None: "Not Reported",
}
METRES = {11: 4, -5: -1, 0: 0, 1250: 381, 2**31 - 1: 654553016, None: None}

CONVERSIONS = [
    (sas_date, "double", SAS_DAYS),
    (travel_mode, "double", MODES),
    (visa_type, "double", VISAS),
    (feet_to_metres, "int", METRES),
]


def evaluate(spark, expression, data_type, values) -> list:
    df = create_local_df(spark, {VALUE: data_type}, [(value,) for value in values])
    return [result for (result,) in df.select(expression).collect()]


@pytest.mark.parametrize(("convert", "data_type", "cases"), CONVERSIONS)
def test_conversions_as_columns_and_in_sql(spark, convert, data_type, cases):
    register_sql_functions(spark)
    for expression in (convert(F.col(VALUE)), F.expr(f"{convert.__name__}({VALUE})")):
        assert evaluate(spark, expression, data_type, cases) == list(cases.values())


def test_truncates_toward_zero_within_int32_range(spark):
    cases = {
        2016.9: 2016,
        -1.9: -1,
        2**31 - 0.5: 2**31 - 1,
        2.0**31: None,
        math.nan: None,
    }
    assert evaluate(spark, truncate_to_int(F.col(VALUE)), "double", cases) == list(
        cases.values()
    )


def test_calendar_parts_at_year_boundaries(spark):
    days = [
        date(y, 1, 1) + timedelta(n)
        for y in (2, *range(2009, 2022))
        for n in range(-4, 5)
    ]
    parts = F.struct(*calendar_parts(VALUE).values(), iso_year(VALUE))
    for day, actual in zip(days, evaluate(spark, parts, "date", days), strict=True):
        iso = day.isocalendar()
        quarter = (day.month + 2) // 3
        weekday = iso.weekday % 7 + 1
        assert actual == (
            day.year,
            day.month,
            day.day,
            iso.week,
            quarter,
            weekday,
            iso.year,
        )


@pytest.mark.parametrize(
    ("data_type", "sound", "unsound"),
    [
        (
            "int",
            {"+7": 7, "-0": 0, "042": 42},
            ["1.0", " 1", "1\n", "2147483648", "1L", ""],
        ),
        (
            "double",
            {"1e3": 1e3, ".5": 0.5, "-2.": -2.0},
            ["NaN", "Infinity", "1d", "0x1p3", "."],
        ),
        (
            "date",
            {"2016-02-29": date(2016, 2, 29)},
            ["2015-02-29", "2016-2-3", "0000-01-01"],
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, data_type, sound, unsound):
    cases = sound | dict.fromkeys(unsound)
    parsed = evaluate(spark, parse_field(F.col(VALUE), data_type), "string", cases)
    assert parsed == list(cases.values())


def test_split_coordinates_parses_each_component_independently(spark):
    cases = {
        " -73.5 , 40.25 , 9": (-73.5, 40.25),
        "12.5": (12.5, None),
        "east, 1": (None, 1.0),
        "": (None, None),
        None: (None, None),
    }
    coordinates = F.struct(*split_coordinates(VALUE).values())
    assert evaluate(spark, coordinates, "string", cases) == list(cases.values())


def test_strip_leading_zeros_preserves_zero_value(spark):
    cases = {"00420": "420", "000": "0", "0A": "A", "": "", None: None}
    stripped = evaluate(spark, strip_leading_zeros(F.col(VALUE)), "string", cases)
    assert stripped == list(cases.values())


@pytest.mark.parametrize("separator", ",;")
def test_split_fields_round_trips_csv_writer_output(spark, separator):
    rng = random.Random(1)
    records = [
        tuple(
            "".join(rng.choices('a é,;"\\#', k=rng.randrange(5))) or None
            for _ in range(3)
        )
        for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(records)
    line = F.col(VALUE)
    parsed = F.struct(
        field_count(line, F.lit(separator)), split_fields(line, separator, "abc")
    )
    actual = evaluate(spark, parsed, "string", buffer.getvalue().splitlines())
    assert actual == [(3, record) for record in records]
