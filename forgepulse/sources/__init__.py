"""Data sources and sinks: raw folders, tables and output formats."""
