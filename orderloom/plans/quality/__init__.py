"""Data quality checks for the star schema and data profiling for the export."""
