"""Data ingestion from CSV files and databases."""
