"""Data quality reports for raw data and integrity checks for the stored silver tables."""
