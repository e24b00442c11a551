"""Data quality checks within and across sources. They report problems but do not fix them."""

from landfall.quality.code_lists import (
    match_country_names,
    orphan_foreign_keys,
    resolve_collapsed_ports,
)
from landfall.quality.deliveries import (
    arrivals_null_profile,
    late_report_lag,
    monthly_file_drift,
    monthly_file_volume_check,
)
from landfall.quality.malformed import count_malformed_source_rows
from landfall.quality.port_coverage import (
    port_dimension_fan_out,
    unmatched_port_airports,
)
from landfall.quality.reports import arrival_date_audit, conflicting_arrival_ids
from landfall.quality.source_rows import require_primary_keys, source_row_counts
from landfall.quality.stored_star import audit_star_keys, reconcile_fact_partitions

__all__ = [
    "arrival_date_audit",
    "arrivals_null_profile",
    "audit_star_keys",
    "conflicting_arrival_ids",
    "count_malformed_source_rows",
    "late_report_lag",
    "match_country_names",
    "monthly_file_drift",
    "monthly_file_volume_check",
    "orphan_foreign_keys",
    "port_dimension_fan_out",
    "reconcile_fact_partitions",
    "require_primary_keys",
    "resolve_collapsed_ports",
    "source_row_counts",
    "unmatched_port_airports",
]
