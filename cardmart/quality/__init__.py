"""Data quality checks for the raw tables and the model, and data profiling for the data dictionary."""
