"""A finance warehouse on Spark that loads source sheets into a star schema and computes KPIs."""

__version__ = "0.1.0"
