"""ETL jobs that load raw exports into the star schema and keep it up to date."""
