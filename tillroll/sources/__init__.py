"""I/O for tables, text files, saved results and the shared working directory."""
