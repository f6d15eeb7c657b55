"""Typed readers of the operational exports and the ingest job."""

from tillbook.sources.tables import Tables, read_jdbc_table, read_table, scan_table
from tillbook.sources.ingest import ingest_sources

__all__ = ["Tables", "read_table", "read_jdbc_table", "scan_table", "ingest_sources"]
