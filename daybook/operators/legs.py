"""Unpivot postings into their credit and debit legs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import coalesce_zero

CREDIT = "credit"
DEBET = "debet"
SIDES = (CREDIT, DEBET)


def explode_legs(postings: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode each posting into two rows of ``side``, ``account_rk``, ``amount`` and ``partner_rk`` in one scan."""

    def build_leg(side: str, opposite_side: str) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            F.col(f"{side}_account_rk").alias("account_rk"),
            F.col(f"{side}_amount").alias("amount"),
            F.col(f"{opposite_side}_account_rk").alias("partner_rk"),
        )

    return postings.select(
        *extra_cols,
        F.inline(F.array(build_leg(CREDIT, DEBET), build_leg(DEBET, CREDIT))),
    )


def explode_account_legs(postings: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the legs with a non-null ``account_rk``."""
    return explode_legs(postings, *extra_cols).where(F.col("account_rk").isNotNull())


def explode_posted_accounts(
    postings: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return the ``account_rk`` of each leg, including nulls, without reading the amount columns."""
    return postings.select(
        *extra_cols,
        F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("account_rk"),
    )


def explode_sided_legs(postings: DataFrame, *extra_exprs: str) -> DataFrame:
    """Explode each posting into two rows of ``account_rk``, with the amount in ``credit_amount`` or ``debet_amount``."""
    stack_expr = "stack(2, credit_account_rk, credit_amount, NULL, debet_account_rk, NULL, debet_amount)"
    return postings.selectExpr(
        *extra_exprs, f"{stack_expr} AS (account_rk, credit_amount, debet_amount)"
    )


def explode_dated_legs(postings: DataFrame) -> DataFrame:
    """Return the sided legs with a non-null account and business day, aliasing the latter as ``on_date``."""
    return explode_sided_legs(postings, "oper_date AS on_date").where(
        "on_date IS NOT NULL AND account_rk IS NOT NULL"
    )


def side_totals() -> list[Column]:
    """Return aggregates that sum ``credit_amount`` and ``debet_amount`` over sided legs, defaulting to 0."""
    return [
        coalesce_zero(F.sum(f"{side}_amount")).alias(f"{side}_amount") for side in SIDES
    ]


def aggregate_account_days(postings: DataFrame) -> DataFrame:
    """Sum credit and debit amounts per ``on_date`` and ``account_rk``.

    Map-side partial aggregation means a high-volume account shuffles only one row per task
    and day.
    """
    return (
        explode_dated_legs(postings)
        .groupBy("on_date", "account_rk")
        .agg(*side_totals())
    )


def has_movement() -> Column:
    """Return a condition that is true when the credit or debit amount is non-zero."""
    return F.expr("credit_amount != 0 OR debet_amount != 0")
