"""Storage I/O for files, tables and scratch space."""
