"""Parsers for string fields in the raw files. Malformed values become null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmart.rules import FRAUD_LABEL


def money(column: str) -> Column:
    """Parse a string such as '$-41.00' as decimal(12,2), rounding half away from zero."""
    numeric_text = f"replace({column}, '$', '')"
    amount = f"try_cast({numeric_text} AS DECIMAL(12,2))"
    # The cast alone would accept tabs and non-ASCII digits, and would expand a huge exponent digit by digit.
    # Validate the characters first, and check the magnitude of values in scientific notation.
    magnitude = f"abs(try_cast({numeric_text} AS DOUBLE))"
    return F.expr(f"""
        CASE WHEN NOT {column} RLIKE '[^0-9$. +-]' THEN {amount}
             WHEN {column} RLIKE '[^0-9$. eE+-]' THEN NULL
             WHEN {magnitude} < 0.001 THEN CAST(0 AS DECIMAL(12,2))
             WHEN {magnitude} < 1e11 THEN {amount}
        END""")


def month_start(column: str) -> Column:
    """Parse a string such as '09/2022' or '9/2022' as the first day of that month."""
    return F.expr(rf"""
        CASE WHEN {column} RLIKE r'\A(0?[1-9]|1[0-2])/(?!0000)[0-9]{{4}}\z'
             THEN make_date(int(right({column}, 4)), int(substring_index({column}, '/', 1)), 1)
        END""")


def parse_channel(column: str) -> Column:
    """'Swipe Transaction' as 'Swipe'. Other text passes through as written."""
    return F.expr(f"replace({column}, ' Transaction', '')")


def is_fraud_label(column: str) -> Column:
    """Return true for an exact match with the fraud label, and false for any other value, including null."""
    return F.col(column).eqNullSafe(FRAUD_LABEL)
