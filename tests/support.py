"""Test helpers for writing small source tables and comparing results with expected rows."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from landfall.definitions import load_sql_definition
from landfall.functions.dates import to_sas_days
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import ALL_SOURCES, RAW_ARRIVALS
from landfall.sources.monthly_files import monthly_file_name

_LAYOUTS = {layout.name: layout for layout in ALL_SOURCES}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "binary": pa.binary(),
}


def month(number: int) -> date:
    """Return the first day of the given month in 2016."""
    return date(2016, number, 1)


def report(cicid: int | None, arrived: date = date(2016, 4, 10), **values) -> dict:
    """Build a valid raw report delivered in its arrival month, with optional field overrides."""
    defaults = {
        "cicid": cicid,
        "i94yr": arrived.year,
        "i94mon": arrived.month,
        "i94cit": 101,
        "i94port": "AAA",
        "arrdate": to_sas_days(arrived),
        "i94mode": 1,
        "i94visa": 2,
        "biryear": 1980,
        "airline": "XY",
        "fltno": "00042",
        "file_month": arrived.replace(day=1),
    }
    return defaults | values


def make_census_row(city: str, state_code: str, **values) -> dict:
    """Build a census row containing only the given fields."""
    return {"city": city, "state_code": state_code, **values}


def make_airport_row(
    ident: str, iata_code: str | None, iso_region: str, **values
) -> dict:
    """Build a row for an open US airport, with optional field overrides."""
    identifiers = {"ident": ident, "iata_code": iata_code, "iso_region": iso_region}
    return {**identifiers, "type": "small_airport", "iso_country": "US"} | values


def make_arrow_table(source_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the source's schema, filling missing columns with nulls."""
    columns = _LAYOUTS[source_name].columns
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    rows = [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows]
    return pa.Table.from_pylist(rows, schema)


def write_sources(source_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Append a Parquet file to each given source. Create any other missing sources as empty."""
    for name in _LAYOUTS:
        (source_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        if name in tables or not any((source_dir / f"{name}.parquet").iterdir()):
            path = source_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
            pq.write_table(make_arrow_table(name, tables.get(name, [])), path)
    return str(source_dir)


def deliver(
    landing_dir: Path, file_month: date, reports: Iterable[dict | tuple]
) -> None:
    """Write a monthly file to the landing directory. Only the file name records `file_month`."""
    table = make_arrow_table(RAW_ARRIVALS.name, reports).drop_columns("file_month")
    pq.write_table(table, landing_dir / f"{monthly_file_name(file_month)}.parquet")


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark config options.

    Use only for options the session does not already set, as previous values are not restored.
    """
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def capture_query_plans(spark: SparkSession, action: Callable[[], object]) -> list[str]:
    """Run an action and return its physical plans, including operators Spark adds for writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_id = run_marker_query()
    action()
    queries = map(status_store.execution, range(start_id + 1, run_marker_query()))
    plans = (
        query.get().physicalPlanDescription() for query in queries if query.isDefined()
    )
    return [plan for plan in plans if "CreateViewCommand" not in plan]


def run_sql(query: str, source_dir: str | Path) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the source tables in a directory."""
    connection = duckdb.connect(config={"threads": 2})
    for name in _LAYOUTS:
        path = Path(source_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(name)
    return connection.sql(query)


def defined_rows(job: Callable, source_dir: str | Path) -> list[tuple]:
    """Return the expected rows for a job by running its SQL definition."""
    return run_sql(load_sql_definition(job), source_dir).fetchall()


def figures(spark: SparkSession, output_dir: str) -> dict[str, float]:
    """Return the latest value of each metric in the run log."""
    entries = Warehouse(spark, output_dir).run_log().collect()
    return {
        entry.figure: entry.value
        for entry in sorted(entries, key=lambda e: e.recorded_at)
    }


def data_files(directory: str | Path) -> set[str]:
    """Return the relative paths of all Parquet part files under a directory."""
    return {
        str(path.relative_to(directory))
        for path in Path(directory).rglob("part-*.parquet")
    }


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(map(_values_match, found, wanted)), (
            found,
            wanted,
        )
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def assert_meets_definition(spark: SparkSession, job: Callable, sources: str) -> None:
    """Assert that a job's schema and rows match those of its SQL definition."""
    result_df = job(spark, sources)
    expected = run_sql(load_sql_definition(job), sources)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(
        zip(expected.columns, expected_types)
    ), result_df.dtypes
    assert_same_rows(result_df, expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    nan_last = [
        (math.isnan(value), 0 if math.isnan(value) else value) for value in floats
    ]
    return non_floats, nan_last, [value is None for value in row]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
