"""Validate and merge incremental CSV downloads of airport, census and temperature data."""

from landfall.downloads.inspection import infer_csv_schemas, quarantine_csv_lines
from landfall.downloads.merges import (
    merge_airport_downloads,
    merge_temperature_downloads,
)
from landfall.downloads.records import (
    read_airport_csv,
    read_demographics_csv,
    stage_temperature_csv,
)

__all__ = [
    "infer_csv_schemas",
    "merge_airport_downloads",
    "merge_temperature_downloads",
    "quarantine_csv_lines",
    "read_airport_csv",
    "read_demographics_csv",
    "stage_temperature_csv",
]
