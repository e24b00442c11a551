"""Scheduled incremental refresh of the star schema."""

import zlib
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall import files
from landfall.loads.batches import FILES_PER_BATCH, apply_new_files
from landfall.plans.airports import AIRPORTS, build_airport_dimension
from landfall.plans.arrivals import IMMIGRATIONS, transform_reports, log_report_counts
from landfall.plans.calendar import TIME, time_dimension
from landfall.plans.countries import COUNTRIES, build_country_dimension
from landfall.plans.demographics import DEMOGRAPHICS, build_demographics_dimension
from landfall.plans.extraction import sound_rows
from landfall.plans.ports import port_lookup
from landfall.plans.star import count_star_rows
from landfall.plans.temperatures import (
    CITY_TEMPERATURES,
    build_city_temperature_dimension,
)
from landfall.session import memoize, run_concurrently
from landfall.sinks.merges import append_distinct, append_missing
from landfall.sinks.tables import TableLayout
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import (
    AIRPORT_CODES,
    CITY_DEMOGRAPHICS,
    CITY_READINGS,
    COUNTRY_CODES,
    COUNTRY_READINGS,
    PORT_CODES,
    SourceLayout,
)
from landfall.sources.readers import Sources, get_source

# Geographic dimensions as (table layout, build function, source layouts).
_GEO_DIMENSIONS = (
    (COUNTRIES, build_country_dimension, (COUNTRY_CODES, COUNTRY_READINGS)),
    (DEMOGRAPHICS, build_demographics_dimension, (PORT_CODES, CITY_DEMOGRAPHICS)),
    (AIRPORTS, build_airport_dimension, (PORT_CODES, AIRPORT_CODES)),
    (CITY_TEMPERATURES, build_city_temperature_dimension, (PORT_CODES, CITY_READINGS)),
)


def refresh_star_schema(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Refresh the star schema from unprocessed monthly files and return its row counts.

    Produces the same tables as `build_star_schema` without rereading earlier files. Dates are
    written before the facts that reference them, so readers never see a fact with a missing date.
    Dimensions with unchanged source files are not rewritten, so their readers are unaffected.
    """
    job = "refresh_star_schema"
    warehouse = Warehouse(spark, output_dir)

    def load_batch(raw: DataFrame) -> None:
        log_report_counts(warehouse, job, raw)
        append_missing(warehouse.table(TIME), time_dimension(raw), ["sas_date"])
        append_distinct(warehouse.table(IMMIGRATIONS), transform_reports(raw))

    get_ports = memoize(
        lambda: port_lookup(sound_rows(warehouse, job, sources, PORT_CODES))
    )

    def refresh_dimension(
        table: TableLayout, build: Callable, inputs: Sequence[SourceLayout]
    ) -> None:
        def rebuild() -> None:
            build_kwargs = {"ports": get_ports()} if PORT_CODES in inputs else {}
            build(spark, sources, warehouse.root, **build_kwargs)

        input_sources = [get_source(sources, layout) for layout in inputs]
        fingerprint = files.fingerprint(
            spark, (source.path for source in input_sources)
        )
        warehouse.build_if_changed(
            table, f"{zlib.crc32(repr(input_sources).encode())} {fingerprint}", rebuild
        )

    load_new_files = partial(
        apply_new_files, warehouse, job, sources, load_batch, files_per_batch
    )
    refresh_tasks = (
        partial(refresh_dimension, *dimension) for dimension in _GEO_DIMENSIONS
    )
    run_concurrently(spark, [load_new_files, *refresh_tasks])
    return count_star_rows(warehouse)
