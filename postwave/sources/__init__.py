"""Readers: stored tables, landed text lines, the language lookup and post streams."""

from postwave.sources.language_map import read_language_map
from postwave.sources.lines import read_lines
from postwave.sources.stream import read_post_stream
from postwave.sources.tables import read_table, table_path

__all__ = ["read_language_map", "read_lines", "read_post_stream", "read_table", "table_path"]
