"""Build the full star schema, log each job's outcome, and publish the tables."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall.plans.airports import AIRPORTS, build_airport_dimension
from landfall.plans.arrivals import IMMIGRATIONS, build_arrivals_fact
from landfall.plans.calendar import TIME, build_time_dimension
from landfall.plans.countries import COUNTRIES, build_country_dimension
from landfall.plans.demographics import DEMOGRAPHICS, build_demographics_dimension
from landfall.plans.extraction import (
    ROWS_READ_PREFIX,
    count_rows,
    get_latest_source_counts,
    sound_rows,
)
from landfall.plans.ports import register_ports_view, port_lookup
from landfall.plans.temperatures import (
    CITY_TEMPERATURES,
    build_city_temperature_dimension,
)
from landfall.session import memoize, run_concurrently
from landfall.sinks.databases import Database, get_configured_database
from landfall.sinks.job_log import JobLog
from landfall.sinks.warehouse import Warehouse, recorded_figures
from landfall.sources.layouts import PORT_CODES, RAW_ARRIVALS
from landfall.sources.readers import Sources

logger = logging.getLogger(__name__)

STAR_TABLES = (IMMIGRATIONS, TIME, COUNTRIES, DEMOGRAPHICS, AIRPORTS, CITY_TEMPERATURES)

_PORTS_JOB = "load_port_lookup"
_LOG_NAME = "star"


def read_star(spark: SparkSession, output_dir: str | None) -> dict[str, DataFrame]:
    """Read the six tables of a built star schema, keyed by table name."""
    warehouse = Warehouse(spark, output_dir)
    return {layout.name: warehouse.built_table(layout).read() for layout in STAR_TABLES}


def count_star_rows(warehouse: Warehouse) -> DataFrame:
    """Count the rows of the six tables, 0 for one that has not been built."""
    return count_rows(
        {layout.name: warehouse.table(layout).read() for layout in STAR_TABLES}
    )


def build_star_schema(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    jobs: Sequence[str] | None = None,
) -> DataFrame:
    """Build the fact table and its five dimensions, and return source and output row counts.

    The port lookup is loaded first, since three dimensions need it. The six tables are independent
    and are built concurrently. Each job gets an entry in `star_run_log`. If one fails, the others
    still run and its error is raised at the end. Jobs are idempotent, so a failed or interrupted
    run can be completed by rerunning all of them, or only those listed in `jobs`.
    """
    warehouse = Warehouse(spark, output_dir)
    builders = _prepare_build_jobs(warehouse, sources)
    if unknown := set(jobs or ()) - set(builders):
        raise ValueError(
            f"the star has no job {min(unknown)} (known: {', '.join(builders)})"
        )
    job_log = JobLog(warehouse, _LOG_NAME)
    run_no = job_log.next_run_no()

    def run_job(job: str) -> Exception | None:
        try:
            with job_log.attempt(run_no, job) as counts, recorded_figures() as metrics:
                counts["rows_out"] = builders[job]().count()
                counts["rows_read"] = sum(
                    metrics[k] for k in metrics if k.startswith(ROWS_READ_PREFIX)
                )
        except Exception as error:
            return error
        return None

    selected_jobs = [job for job in builders if jobs is None or job in jobs]
    port_results = [run_job(job) for job in selected_jobs if job == _PORTS_JOB]
    table_jobs = (partial(run_job, job) for job in selected_jobs if job != _PORTS_JOB)
    if errors := list(filter(None, port_results + run_concurrently(spark, table_jobs))):
        raise errors[0]
    rows_in = get_latest_source_counts(warehouse)
    rows_out = count_star_rows(warehouse)
    return rows_in.selectExpr("'source' AS role", "*").union(
        rows_out.selectExpr("'output'", "*")
    )


def _prepare_build_jobs(
    warehouse: Warehouse, sources: Sources
) -> dict[str, Callable[[], DataFrame]]:
    """Return the seven jobs by name, memoizing shared sources so each is parsed only once."""
    common_args = (warehouse.spark, sources, warehouse.root)
    get_raw = memoize(
        partial(sound_rows, warehouse, "build_star_schema", sources, RAW_ARRIVALS)
    )
    get_port_codes = memoize(
        partial(sound_rows, warehouse, _PORTS_JOB, sources, PORT_CODES)
    )

    def with_ports(build: Callable[..., DataFrame]) -> Callable[[], DataFrame]:
        return lambda: build(*common_args, ports=port_lookup(get_port_codes()))

    return {
        _PORTS_JOB: lambda: register_ports_view(warehouse, get_port_codes()),
        "build_arrivals_fact": lambda: build_arrivals_fact(*common_args, raw=get_raw()),
        "build_time_dimension": lambda: build_time_dimension(
            *common_args, raw=get_raw()
        ),
        "build_country_dimension": lambda: build_country_dimension(*common_args),
        "build_demographics_dimension": with_ports(build_demographics_dimension),
        "build_airport_dimension": with_ports(build_airport_dimension),
        "build_city_temperature_dimension": with_ports(
            build_city_temperature_dimension
        ),
    }


def star_run_log(
    spark: SparkSession, sources: Sources, output_dir: str | None = None
) -> DataFrame:
    """Return the status, row counts and duration of each job in every `build_star_schema` run.

    `rows_read` sums a job's sources; the port lookup counts only towards its own job. A failed job
    has an `error` instead of counts. Later runs never change earlier entries. No source is read.
    """
    return JobLog(Warehouse(spark, output_dir), _LOG_NAME).read().drop("started_at")


def publish_star_to_database(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    build: bool = True,
    *,
    database: Database | None = None,
) -> DataFrame:
    """Publish the six star schema tables to a shared database.

    If `build` is false, the stored tables are published without rebuilding. `database` defaults to
    the session's configured database. Returns each table's row count, read back from the database.
    """
    warehouse = Warehouse(spark, output_dir)
    database = database or get_configured_database(spark, f"{warehouse.root}/_catalog")
    if not database.is_shared():
        logger.warning(
            "publishing to a database in this application's memory; nobody else sees it"
        )
    if build:
        build_star_schema(spark, sources, warehouse.root)
    table_names = list(read_star(spark, warehouse.root))
    database.publish([warehouse.table(layout) for layout in STAR_TABLES])
    warehouse.record("publish_star_to_database", is_shared=int(database.is_shared()))
    return count_rows({name: database.read(name) for name in table_names})
