"""The port of entry lookup table, used by three dimensions and most reports."""

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.text import normalize_text
from landfall.plans.extraction import ROWS_READ_PREFIX, sound_rows
from landfall.sinks.warehouse import Warehouse
from landfall.sources.layouts import PORT_CODES
from landfall.sources.readers import Sources, read_source

PORTS_VIEW = "ports"


def port_lookup(port_codes: DataFrame) -> DataFrame:
    """Rename the port lookup columns to match the star schema."""
    return port_codes.selectExpr(
        "code AS port_code", "city AS port_city", "state AS state_code"
    )


def read_ports(spark: SparkSession, sources: Sources) -> DataFrame:
    """Read the port lookup: `port_code`, `port_city` and `state_code`."""
    return port_lookup(read_source(spark, sources, PORT_CODES))


def normalise_port_cities(ports: DataFrame) -> DataFrame:
    """Normalize `city` and `state` so ports in the same city match, dropping null cities."""
    return ports.filter("port_city IS NOT NULL").select(
        "port_code",
        normalize_text("port_city").alias("city"),
        normalize_text("state_code").alias("state"),
    )


def register_ports_view(warehouse: Warehouse, port_codes: DataFrame) -> DataFrame:
    """Register the port lookup as the temp view `ports`, and log its row count."""
    warehouse.record(
        "load_port_lookup", **{ROWS_READ_PREFIX + PORT_CODES.name: port_codes.count()}
    )
    ports = port_lookup(port_codes).replace("", None, ["port_city", "state_code"])
    ports.createOrReplaceTempView(PORTS_VIEW)
    return ports


def load_port_lookup(
    spark: SparkSession, sources: Sources, output_dir: str | None = None
) -> DataFrame:
    """Load the port lookup and register it as the temp view `ports`.

    Codes remain strings, so "042" and "42" are different ports. Values are unchanged, except that
    an empty city or state becomes null.
    """
    warehouse = Warehouse(spark, output_dir)
    return register_ports_view(
        warehouse, sound_rows(warehouse, "load_port_lookup", sources, PORT_CODES)
    )
