"""Readers and writers: declared-schema table scans, sheet stacking, JDBC, sinks."""

from cohortlens.sources.tables import read_table, table_path, stream_path
from cohortlens.sources.sinks import replace_table, publish

__all__ = ["read_table", "table_path", "stream_path", "replace_table", "publish"]
