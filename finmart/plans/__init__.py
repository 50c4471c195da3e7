"""Predefined jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

The directory contains ``<sheet>.parquet`` for each sheet, plus the ``workbook_files.parquet``
and ``csv_files.parquet`` archives. Jobs that persist data write to a new warehouse in the
cluster's shared directory and read their results back from it.
"""
