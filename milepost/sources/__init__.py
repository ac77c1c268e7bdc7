"""I/O for tables, text files and shared scratch space."""
