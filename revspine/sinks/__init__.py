"""Output sinks: restart-safe Parquet tables and CSV exports."""
