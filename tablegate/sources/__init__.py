"""Data sources and sinks: CSV feeds, a Parquet warehouse and JDBC databases."""
