"""Raw log ingestion and data quality checks."""
