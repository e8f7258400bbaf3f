"""Load hourly page-view dumps into a Parquet store, maintain it and generate reports."""

__version__ = "0.1.0"
