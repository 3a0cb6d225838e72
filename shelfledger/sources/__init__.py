"""I/O for source tables, landing zone CSV files, Parquet tables and the catalog."""
