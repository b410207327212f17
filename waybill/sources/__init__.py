"""Data sources and sinks: Parquet directories, the warehouse, the paginated feed, CSV and JDBC."""
