"""Warehouse storage and loading: staging tables, dimensions, facts and views."""
