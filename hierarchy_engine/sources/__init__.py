"""Reading triple lines and writing or reading back the text index files."""

from hierarchy_engine.sources.tables import SourceTables, read_source_tables
from hierarchy_engine.sources.triples import (
    distinct_edges,
    hierarchy_edges,
    malformed_lines,
    parse_lines,
    type_facts,
)

__all__ = [
    "SourceTables",
    "distinct_edges",
    "hierarchy_edges",
    "malformed_lines",
    "parse_lines",
    "read_source_tables",
    "type_facts",
]
