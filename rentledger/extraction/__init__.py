"""Raw listing extraction and data quality checks for captured pages."""
