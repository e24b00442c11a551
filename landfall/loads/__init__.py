"""Scheduled incremental loads of the monthly arrival files.

When rerun with the same `output_dir`, a job processes only data it has not loaded yet. Every job
can be interrupted at any point and rerun without losing or duplicating rows.
"""

from landfall.loads.calendar import extend_time_dimension
from landfall.loads.compaction import compact_fact_table
from landfall.loads.corrections import upsert_arrival_corrections
from landfall.loads.landing import ingest_sas_files, scan_monthly_files
from landfall.loads.new_files import load_new_monthly_files
from landfall.loads.port_summary import maintain_port_month_summary
from landfall.loads.reloads import backfill_arrival_days, reload_month_partition
from landfall.loads.star import refresh_star_schema

__all__ = [
    "backfill_arrival_days",
    "compact_fact_table",
    "extend_time_dimension",
    "ingest_sas_files",
    "load_new_monthly_files",
    "maintain_port_month_summary",
    "refresh_star_schema",
    "reload_month_partition",
    "scan_monthly_files",
    "upsert_arrival_corrections",
]
