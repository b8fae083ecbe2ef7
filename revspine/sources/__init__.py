"""Input schemas and readers for Parquet tables, CSV files and CSV lines."""
