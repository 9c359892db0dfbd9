"""Table schemas, readers and writers."""

from plantlens.sources.schemas import KEYS, SCHEMAS
from plantlens.sources.tables import PlantTables, read_table, table_path

__all__ = ["KEYS", "SCHEMAS", "PlantTables", "read_table", "table_path"]
