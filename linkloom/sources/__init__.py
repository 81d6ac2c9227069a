"""Table schemas and storage backends: Parquet directories, catalog tables and SQL databases."""
