"""Data quality checks for the account version history."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import end_date_or_max, is_valid_on
from daybook.operators.legs import explode_posted_accounts
from daybook.operators.runs import account_timeline_window, run_days
from daybook.operators.skew import skew_join
from daybook.operators.versions import build_version_spans


def get_effective_versions(
    accounts: DataFrame, postings: DataFrame, day: date
) -> DataFrame:
    """Return the account versions effective on ``day``, flagging whether each gets a balance and has postings."""
    posted_accounts = (
        explode_posted_accounts(postings.where(F.col("oper_date") == day))
        .distinct()
        .withColumn("posted", F.lit(True))
    )
    effective_versions = accounts.where(is_valid_on(day, open_ended=True))
    flagged_versions = effective_versions.withColumn(
        "gets_balance", F.col("data_actual_end_date").isNotNull()
    )
    return skew_join(flagged_versions, posted_accounts, ["account_rk"]).fillna(
        {"posted": False}
    )


def find_version_defects(accounts: DataFrame) -> DataFrame:
    """Return the accounts whose history has overlaps, gaps, open-ended versions or invalid date ranges.

    Overlaps fail a load. Gaps reset the balance to 0, and an open-ended version gets no balance at all.
    """
    accounts = accounts.where(F.col("account_rk").isNotNull())
    has_valid_range = F.col("data_actual_date") <= end_date_or_max()
    version_counts = accounts.groupBy("account_rk").agg(
        F.count("*").alias("versions"),
        (F.count("*") - F.count_if(has_valid_range)).alias("unusable_versions"),
        F.count_if(has_valid_range & F.col("data_actual_end_date").isNull()).alias(
            "open_versions"
        ),
    )
    is_overlap = F.col("versions") > 1
    gap_after = (
        F.datediff(F.lead("valid_from").over(account_timeline_window()), "valid_to") - 1
    )
    coverage = (
        build_version_spans(accounts, open_ended=True)
        .withColumn("gap_after", gap_after)
        .groupBy("account_rk")
        .agg(
            F.sum(F.when(is_overlap, run_days())).alias("overlap_days"),
            F.sum("gap_after").alias("gap_days"),
            F.min(F.when(is_overlap, F.col("valid_from"))).alias("first_overlap"),
            F.min(F.when(F.col("gap_after") > 0, F.date_add("valid_to", 1))).alias(
                "first_gap"
            ),
        )
    )
    return (
        version_counts.join(coverage, "account_rk", "left")
        .fillna(0, subset=["overlap_days", "gap_days"])
        .where(
            F.greatest("unusable_versions", "open_versions", "overlap_days", "gap_days")
            > 0
        )
    )


def find_opening_mismatches(
    opening: DataFrame, accounts: DataFrame, seed_date: date
) -> DataFrame:
    """Return mismatches between the opening snapshot and the account versions effective on the seed date."""

    def value_if_single_row(column: str) -> Column:
        return F.when(F.count("*") == 1, F.max(column))

    snapshot = (
        opening.where(F.col("on_date") == seed_date)
        .groupBy("account_rk")
        .agg(
            F.count("*").alias("opening_rows"),
            value_if_single_row("currency_rk").alias("opening_currency_rk"),
            value_if_single_row("balance_out").alias("balance_out"),
        )
    )
    effective_accounts = (
        accounts.where(is_valid_on(seed_date, open_ended=True))
        .groupBy("account_rk")
        .agg(
            F.count("*").alias("version_rows"),
            value_if_single_row("currency_rk").alias("account_currency_rk"),
        )
    )
    finding = (
        F.when(F.greatest("opening_rows", "version_rows") > 1, "repeated")
        .when(F.col("version_rows") == 0, "no_account")
        .when(F.col("opening_rows") == 0, "no_opening")
        .when(F.col("balance_out").isNull(), "null_balance")
        .when(
            ~F.col("opening_currency_rk").eqNullSafe(F.col("account_currency_rk")),
            "currency_differs",
        )
    )
    return (
        snapshot.join(effective_accounts, "account_rk", "full")
        .fillna(0, subset=["opening_rows", "version_rows"])
        .select(
            "account_rk",
            finding.alias("finding"),
            "opening_rows",
            "version_rows",
            "opening_currency_rk",
            "account_currency_rk",
            "balance_out",
        )
        .dropna(subset=["account_rk", "finding"])
    )
