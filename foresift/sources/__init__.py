"""Data I/O: input table definitions, file formats, score files and keyed result tables."""
