"""Join key and candidate selection for matching reversals to their original postings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REVERSAL_KEY = [
    "credit_account_rk",
    "debet_account_rk",
    "credit_amount",
    "debet_amount",
]


def select_reversal_candidates(
    postings: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Select originals (both amounts positive) and reversals (both negative) with a common join key.

    Amounts are converted to absolute values, and ``is_reversal`` flags the reversals.
    """
    credit_amount = F.col("credit_amount")
    debit_amount = F.col("debet_amount")
    two_sided_postings = postings.where(
        F.col("credit_account_rk").isNotNull() & F.col("debet_account_rk").isNotNull()
    )
    return two_sided_postings.where(
        ((credit_amount > 0) & (debit_amount > 0))
        | ((credit_amount < 0) & (debit_amount < 0))
    ).select(
        "credit_account_rk",
        "debet_account_rk",
        F.abs(credit_amount).alias("credit_amount"),
        F.abs(debit_amount).alias("debet_amount"),
        (credit_amount < 0).alias("is_reversal"),
        *extra_cols,
    )
