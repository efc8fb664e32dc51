"""Storage I/O for input tables, raw files and job outputs."""
