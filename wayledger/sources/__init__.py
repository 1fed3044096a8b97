"""Data sources and sinks: delivered files, Parquet directories, the catalog and JDBC."""
