"""Table schemas and readers."""

from quarry.sources.tables import SCHEMAS, read_table, read_stream

__all__ = ["SCHEMAS", "read_table", "read_stream"]
