"""Sources and sinks: stored tables, spreadsheet folders and table writers."""

from vaxtrail.sources.tables import Tables, table_scan, tables_of

__all__ = ["Tables", "table_scan", "tables_of"]
