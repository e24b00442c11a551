"""SQL UDFs that convert raw values, for analysts who query the sources directly."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import SparkSession

from landfall.functions.codes import NOT_REPORTED, TRAVEL_MODES, UNKNOWN, VISA_TYPES
from landfall.functions.dates import SAS_EPOCH, to_sas_days
from landfall.functions.geo import METRES_PER_FOOT


def _build_label_sql(labels: Mapping[int, str], missing: str) -> str:
    when_clauses = " ".join(
        f"WHEN code = {code} THEN '{label}'" for code, label in labels.items()
    )
    return (
        f"CASE WHEN code IS NULL THEN '{missing}' {when_clauses} ELSE '{UNKNOWN}' END"
    )


_FUNCTIONS = {
    "sas_date(days DOUBLE) RETURNS DATE": f"""
        CASE WHEN days > {to_sas_days(date.min) - 1} AND days < {to_sas_days(date.max) + 1}
             THEN date_add(DATE '{SAS_EPOCH}', int(days)) END""",
    "travel_mode(code DOUBLE) RETURNS STRING": _build_label_sql(
        TRAVEL_MODES, missing=UNKNOWN
    ),
    "visa_type(code DOUBLE) RETURNS STRING": _build_label_sql(
        VISA_TYPES, missing=NOT_REPORTED
    ),
    "feet_to_metres(feet INT) RETURNS INT": f"int(ceil(feet * {METRES_PER_FOOT}))",
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register `sas_date`, `travel_mode`, `visa_type` and `feet_to_metres` as temporary SQL UDFs.

    Spark inlines them, so unlike Python UDFs they are compiled and optimized with the query.
    """
    for signature, body in _FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
