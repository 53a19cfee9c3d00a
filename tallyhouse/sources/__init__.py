"""I/O for input tables, the warehouse, dump files and scratch storage."""
