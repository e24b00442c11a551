"""Readable labels for the numeric codes of an arrival report."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# I-94 arrival form codes, and fallback labels for unrecognized or missing codes.
TRAVEL_MODES = {1: "Air", 2: "Sea", 3: "Land"}
VISA_TYPES = {1: "Business", 2: "Pleasure", 3: "Student"}
UNKNOWN = "Unknown"
NOT_REPORTED = "Not Reported"


def map_code_to_label(
    code: Column, labels: Mapping[int, str], other: str, missing: str
) -> Column:
    """Map a numeric code to its label by exact match.

    Unmatched codes, such as 1.5, map to `other`. Null maps to `missing`.
    """
    label_expr = F.when(code.isNull(), missing)
    for value, label in labels.items():
        label_expr = label_expr.when(code == value, label)
    return label_expr.otherwise(other)


def travel_mode(code: Column) -> Column:
    """Map a code to Air, Sea or Land. Unrecognized and null codes map to Unknown."""
    return map_code_to_label(code, TRAVEL_MODES, other=UNKNOWN, missing=UNKNOWN)


def visa_type(code: Column) -> Column:
    """Map a code to Business, Pleasure or Student; Unknown if unmatched, Not Reported if null."""
    return map_code_to_label(code, VISA_TYPES, other=UNKNOWN, missing=NOT_REPORTED)
