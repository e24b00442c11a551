"""Explicit source schemas. Inference would cost an extra scan and let dirty data decide types."""

from dataclasses import dataclass

from landfall.frames import Columns


@dataclass(frozen=True)
class SourceLayout:
    """A source's schema, primary key and default CSV separator."""

    name: str
    columns: Columns
    key: tuple[str, ...]
    separator: str = ","


RAW_ARRIVALS = SourceLayout(
    "raw_arrivals",
    {
        "cicid": "bigint",
        "i94yr": "double",
        "i94mon": "double",
        "i94cit": "bigint",
        "i94port": "string",
        "arrdate": "double",
        "i94mode": "double",
        "depdate": "double",
        "i94visa": "double",
        "occup": "string",
        "entdepu": "string",
        "biryear": "double",
        "airline": "string",
        "fltno": "string",
        "file_month": "date",
    },
    key=("cicid",),
)

PORT_CODES = SourceLayout(
    "port_codes",
    {"code": "string", "city": "string", "state": "string"},
    key=("code",),
)

COUNTRY_CODES = SourceLayout(
    "country_codes",
    {"code": "bigint", "country": "string"},
    key=("code",),
)

AIRPORT_CODES = SourceLayout(
    "airport_codes",
    {
        "ident": "string",
        "type": "string",
        "name": "string",
        "elevation_ft": "int",
        "continent": "string",
        "iso_country": "string",
        "iso_region": "string",
        "municipality": "string",
        "gps_code": "string",
        "iata_code": "string",
        "local_code": "string",
        "coordinates": "string",
    },
    key=("ident",),
)

CITY_DEMOGRAPHICS = SourceLayout(
    "city_demographics",
    {
        "city": "string",
        "state": "string",
        "median_age": "double",
        "male_population": "int",
        "female_population": "int",
        "total_population": "int",
        "number_of_veterans": "int",
        "foreign_born": "int",
        "average_household_size": "double",
        "state_code": "string",
        "race": "string",
        "count": "int",
    },
    key=("city", "state_code", "race"),
    separator=";",
)

_READING_COLUMNS = {
    "dt": "date",
    "average_temperature": "double",
    "average_temperature_uncertainty": "double",
}

COUNTRY_READINGS = SourceLayout(
    "country_readings",
    {**_READING_COLUMNS, "country": "string"},
    key=("dt", "country"),
)

CITY_READINGS = SourceLayout(
    "city_readings",
    {**_READING_COLUMNS, "city": "string", "country": "string"},
    key=("dt", "city", "country"),
)

DOWNLOAD_LINES = SourceLayout(
    "download_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "feed": "string",
        "fetched_on": "date",
        "line": "string",
    },
    key=("file_name", "line_no"),
)

# Raw SAS7BDAT files, one per row. The `binaryFile` format reads a directory into this shape.
SAS_FILES = SourceLayout(
    "sas_files", {"path": "string", "content": "binary"}, key=("path",)
)

# The seven sources that the star schema is built from.
STAR_SOURCES = (
    RAW_ARRIVALS,
    PORT_CODES,
    COUNTRY_CODES,
    AIRPORT_CODES,
    CITY_DEMOGRAPHICS,
    COUNTRY_READINGS,
    CITY_READINGS,
)

ALL_SOURCES = (*STAR_SOURCES, DOWNLOAD_LINES, SAS_FILES)
