"""Data quality audits for each load stage: missing values, duplicates and conflicts."""
