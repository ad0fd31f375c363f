"""Map numeric values to the bands and groups defined in `cardmart.rules`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmart.rules import MCC_GROUP_CODES, MCC_GROUP_RANGES, OTHER_MCC_GROUP, Banding


def first_match(rules: Iterable[tuple[str, str]], otherwise: str) -> Column:
    """Build a CASE expression that returns the label of the first matching (condition, label) pair."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {quoted(label)}" for condition, label in rules
    )
    return F.expr(f"CASE {when_clauses} ELSE {quoted(otherwise)} END")


def band(banding: Banding) -> Column:
    """Return the band label for the `banding.source` column."""
    rules = [
        (f"{banding.source} < {upper_bound}", label)
        for upper_bound, label in sorted(banding.below.items())
    ]
    return first_match(rules, banding.otherwise)


def mcc_group(column: str) -> Column:
    """Map a merchant category code (MCC) to its group name."""
    code_rules = [
        (f"{column} = {code}", group)
        for group, codes in MCC_GROUP_CODES.items()
        for code in codes
    ]
    range_rules = [
        (f"{column} BETWEEN {low} AND {high}", group)
        for group, (low, high) in MCC_GROUP_RANGES.items()
    ]
    return first_match(code_rules + range_rules, OTHER_MCC_GROUP)


def quoted(text: str) -> str:
    """Quote text as a SQL string literal. Opening braces are escaped to prevent Spark's `${name}` substitution."""
    return (
        "'"
        + text.replace("\\", r"\\").replace("'", r"\'").replace("{", r"\u007b")
        + "'"
    )
