"""Readers and writers: raw exports, the roster, KPI targets, stored tables."""

from scorewise.sources.tables import (
    read_kpi_targets,
    read_raw_csv,
    read_raw_evaluations,
    read_roster,
    table_path,
)
from scorewise.sources.store import (
    output_root,
    reload_clean_table,
    write_dataset,
)

__all__ = [
    "read_kpi_targets",
    "read_raw_csv",
    "read_raw_evaluations",
    "read_roster",
    "table_path",
    "output_root",
    "reload_clean_table",
    "write_dataset",
]
