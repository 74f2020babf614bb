"""Raw source scans, document collections and table sinks."""

from ledgerloom.sources.tables import SOURCE_SCHEMAS, Sources, scan_table

__all__ = ["SOURCE_SCHEMAS", "Sources", "scan_table"]
