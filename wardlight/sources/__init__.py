"""File I/O: readers, text parsers and writers."""
