"""Writers: delimited text files, topics and keyed JDBC tables."""

from hopwatch.sinks.files import read_lines, write_lines

__all__ = ["read_lines", "write_lines"]
