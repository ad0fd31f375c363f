"""Monetary sums and ratios. Sums are exact, so they do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 12-digit amount needs 40 bits in cents. Sums of its 20-bit halves overflow only beyond 2^43 rows.
HALF_BITS = 20


def money_total(column: str) -> Column:
    """Cast a monetary total to the standard output type, regardless of the precision Spark inferred."""
    return F.expr(f"CAST({column} AS DECIMAL(38,2))")


def sum_amount(where: str = "true") -> Column:
    """Return the exact sum of `amount` over the fact rows matching `where`, or null if there are none.

    Spark sums decimals of this precision as BigDecimal, which doubles the scan time. To avoid that, the high
    and low bits of the cents are summed separately as integers and converted to a decimal once per group.
    """
    cents = f"if({where}, bigint(rint(double(amount) * 100)), NULL)"
    high_sum = f"sum(shiftright({cents}, {HALF_BITS}))"
    low_sum = f"sum({cents} & {2**HALF_BITS - 1})"
    return money_total(
        f"(CAST({high_sum} AS DECIMAL(19,0)) * {2**HALF_BITS} + {low_sum}) * 0.01"
    )


def money_sum(column: str, *, or_zero: bool = False) -> Column:
    """Sum monetary subtotals. If there are none, return null, or 0 when `or_zero` is set."""
    return money_total(f"coalesce(sum({column}), 0)" if or_zero else f"sum({column})")


def count_sum(column: str) -> Column:
    """Sum partial counts, returning 0 if there are none."""
    return F.expr(f"coalesce(sum({column}), 0L)")


def ratio(numerator: str, denominator: str) -> Column:
    """Return the unrounded ratio as a double, or null if an operand is null or the denominator is zero."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def rounded_ratio(numerator: str, denominator: str, scale: int) -> Column:
    """Return the exact ratio of two counts or amounts, rounded half away from zero to `scale` decimal places.

    Dividing and then rounding would cause double rounding, which can change results close to a tie.
    """
    num, denom = (
        f"CAST({operand} AS DECIMAL(38,2))" for operand in (numerator, denominator)
    )
    dividend = f"(abs({num}) * {2 * 10**scale} + abs({denom}))"
    divisor = f"(abs({denom}) * 2)"
    quotient = f"try_divide({dividend} - try_mod({dividend}, {divisor}), {divisor})"
    return F.expr(
        f"double(if(({num} < 0) = ({denom} < 0), {quotient}, -{quotient})) / {10**scale}"
    )


def share_of_total(column: str, within: str | None = None) -> Column:
    """Return each row's fraction of the column total, optionally partitioned by `within`.

    Use only on aggregated reports, since each window partition is processed by a single task.
    """
    return ratio(column, f"sum({column}) {window_clause(within)}")


def window_clause(within: str | None = None) -> str:
    """Build a SQL OVER clause, optionally partitioned by `within`."""
    return f"OVER (PARTITION BY {within})" if within else "OVER ()"
