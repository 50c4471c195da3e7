"""Readers for deliveries (Parquet sheets, workbooks, CSV extracts) and database writers."""
