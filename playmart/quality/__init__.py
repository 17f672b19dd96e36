"""Read-only data quality audits of raw files, staged data and the star schema."""
