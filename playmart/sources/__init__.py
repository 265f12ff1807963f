"""Readers and writers: typed Parquet inputs, JSON-line deliveries, star tables."""

from playmart.sources.tables import read_input
from playmart.sources.json_lines import parse_catalog_lines, parse_log_lines, json_field_profile
from playmart.sources.lake import read_star_table, write_table, table_row_counts

__all__ = ["read_input", "parse_catalog_lines", "parse_log_lines", "json_field_profile",
           "read_star_table", "write_table", "table_row_counts"]
