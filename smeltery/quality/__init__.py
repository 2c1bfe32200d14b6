"""Data quality checks for source data and the medallion layers."""
