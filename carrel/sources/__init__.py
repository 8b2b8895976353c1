"""Data sources and sinks: Parquet directories, export files, databases and CSV."""
