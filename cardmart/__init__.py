"""Card analytics on Spark: builds a star schema from raw bank files, with data quality checks and reports."""

__version__ = "0.1.0"
