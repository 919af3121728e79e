"""Table schemas, readers and writers."""

from basketlab.sources.schemas import SCHEMAS, TABLE_KEYS
from basketlab.sources.tables import BasketTables, read_table

__all__ = ["SCHEMAS", "TABLE_KEYS", "BasketTables", "read_table"]
