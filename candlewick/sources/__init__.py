"""Bar data sources: Parquet tables, CSV exports and paginated exchange responses."""
