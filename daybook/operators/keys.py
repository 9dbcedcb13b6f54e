"""Enforce the marts' primary key: (``on_date``, ``account_rk``) must be non-null and unique.

The mart operators return *candidates*: one row per key, with amounts not yet checked for overflow
and with ``row_count``, the number of rows the sources produce for that key. Overlapping versions
therefore appear as a count above 1 instead of fanning out into duplicate rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import cast_to_amount
from daybook.sources.schemas import (
    BALANCE_AMOUNT_COLUMNS,
    QUARANTINE,
    TURNOVER_AMOUNT_COLUMNS,
    conform_to_schema,
)

OVERSIZED = "oversized_amount"


def get_amount_columns(candidates: DataFrame) -> list[str]:
    """Return the names of the mart amount columns present in ``candidates``."""
    return [
        name
        for name in candidates.columns
        if name in TURNOVER_AMOUNT_COLUMNS + BALANCE_AMOUNT_COLUMNS
    ]


def has_valid_key(day: str = "on_date") -> Column:
    """Return a condition that is true when a candidate's key is non-null and unique."""
    return F.expr(f"{day} IS NOT NULL AND account_rk IS NOT NULL AND row_count = 1")


def accepted(candidates: DataFrame, day: str = "on_date") -> DataFrame:
    """Keep candidates with valid keys and cast their amounts to the mart amount type, failing on overflow."""
    cast_amounts = {
        name: cast_to_amount(name) for name in get_amount_columns(candidates)
    }
    return (
        candidates.where(has_valid_key(day)).withColumns(cast_amounts).drop("row_count")
    )


def build_quarantine_records(candidates: DataFrame, load_name: str) -> DataFrame:
    """Convert rejected candidates to quarantine records with their rejection reason and amounts."""
    has_null_key = F.col("on_date").isNull() | F.col("account_rk").isNull()
    reason = (
        F.when(has_null_key, "null_key")
        .when(F.col("row_count") != 1, "repeated_key")
        .otherwise(OVERSIZED)
    )
    records = candidates.withColumns({"load_name": F.lit(load_name), "reason": reason})
    missing_cols = set(QUARANTINE.names) - set(records.columns)
    return conform_to_schema(
        records.withColumns(dict.fromkeys(missing_cols, F.lit(None))), QUARANTINE
    )
