"""Read-only data quality reports for deliveries and the warehouse."""
