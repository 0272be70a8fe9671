"""Reading and writing the project's tables: Parquet sources, CSV files and the catalog layers."""
