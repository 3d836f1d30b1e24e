"""Readers and writers: Parquet tables with declared schemas, CSV, nested JSON, GeoJSON."""

from panelspark.sources.tables import (
    read_annual_causes,
    read_area_groups,
    read_boundary_features,
    read_daily_reports,
    read_entity_list,
    read_map_ignore,
    read_year_documents,
    table_path,
)
from panelspark.sources.csv import csv_scan_inferred, csv_scan_strings, csv_sink

__all__ = [
    "read_annual_causes", "read_area_groups", "read_boundary_features",
    "read_daily_reports", "read_entity_list", "read_map_ignore",
    "read_year_documents", "table_path", "csv_scan_inferred",
    "csv_scan_strings", "csv_sink",
]
