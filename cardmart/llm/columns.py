"""Helpers for adding columns to a DataFrame without affecting its other columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def temp_column_name() -> str:
    """Generate a random temporary column name to avoid collisions with existing columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def text_or_empty(text_col: str | Column) -> Column:
    """Normalize text for all operators: replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text_col, F.lit("")))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten `struct_col` into top-level columns, replacing any of the same name. It is evaluated once per row."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
