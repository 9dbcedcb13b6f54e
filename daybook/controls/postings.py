"""Data quality checks for postings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import arrival_delay_days
from daybook.functions.money import TOTAL_TYPE, coalesce_zero, multiply_by_count
from daybook.operators.legs import SIDES, explode_posted_accounts
from daybook.operators.reversals import REVERSAL_KEY, select_reversal_candidates
from daybook.operators.skew import skew_join, repeat_rows
from daybook.operators.valuation import convert_postings_to_rub
from daybook.sources.ledger import Ledger
from daybook.sources.schemas import POSTING_BODY


def find_unbalanced_postings(ledger: Ledger) -> DataFrame:
    """Return postings with incomplete or unbalanced legs, with the first failed check in ``fault``.

    Legs in the same currency must be equal. Otherwise their rouble values may differ by up to
    1 rouble or 1% of the larger value.
    """
    imbalance = F.col("debet_rub") - F.col("credit_rub")
    tolerance_in_kopecks = F.greatest(
        F.abs("debet_rub"), F.abs("credit_rub"), F.lit(100)
    )
    is_same_currency = F.col("credit_currency_rk") == F.col("debet_currency_rk")
    fault = (
        F.when(F.isnull("oper_date"), "no_date")
        .when(
            F.isnull("credit_account_rk") | F.isnull("debet_account_rk"), "no_account"
        )
        .when(F.isnull("credit_amount") | F.isnull("debet_amount"), "no_amount")
        .when(
            is_same_currency,
            F.when(F.col("credit_amount") != F.col("debet_amount"), "amounts_differ"),
        )
        .when(F.abs(imbalance) * 100 > tolerance_in_kopecks, "value_differs")
    )
    return (
        convert_postings_to_rub(ledger, *SIDES)
        .select(
            *POSTING_BODY.names,
            fault.alias("fault"),
            imbalance.cast(TOTAL_TYPE).alias("imbalance_rub"),
        )
        .where(F.col("fault").isNotNull())
    )


def find_duplicate_postings(postings: DataFrame) -> DataFrame:
    """Return duplicate postings and the amount by which they overstate turnover."""
    return (
        postings.groupBy(*POSTING_BODY.names)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("loaded_at").alias("arrivals"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where("copies > 1")
        .withColumns(
            {
                f"excess_{side}": multiply_by_count(
                    F.col(f"{side}_amount"), F.col("copies") - 1
                )
                for side in SIDES
            }
        )
    )


def match_reversals(postings: DataFrame) -> DataFrame:
    """Match the n-th reversal of a posting to its n-th original, both ordered by date.

    Unmatched reversals have a null ``original_date``. Matching uses ranges of sequence numbers
    derived from daily counts, so a posting duplicated millions of times takes only a few rows
    until the final expansion.
    """
    is_reversal = F.col("is_reversal")
    candidates = select_reversal_candidates(
        postings.where(F.col("oper_date").isNotNull()), "oper_date"
    )
    reversed_keys = candidates.where(is_reversal).select(*REVERSAL_KEY).distinct()
    daily_counts = (
        skew_join(candidates, reversed_keys, REVERSAL_KEY, how="left_semi")
        .groupBy(*candidates.columns)
        .count()
    )

    def running_count(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count"))).over(
            Window.partitionBy(*REVERSAL_KEY).orderBy("oper_date")
        )

    numbered = daily_counts.withColumn(
        "last_no",
        F.when(is_reversal, running_count(is_reversal)).otherwise(
            running_count(~is_reversal)
        ),
    )

    # Split the sequence at the daily running counts of both reversals and originals, so each range has one date of each.
    descending_window = Window.partitionBy(*REVERSAL_KEY).orderBy(F.desc("last_no"))
    ranges = numbered.select(
        *REVERSAL_KEY,
        "last_no",
        F.lead("last_no", default=0).over(descending_window).alias("before"),
        F.min(F.when(is_reversal, F.col("oper_date")))
        .over(descending_window)
        .alias("reversal_date"),
        F.min(F.when(~is_reversal, F.col("oper_date")))
        .over(descending_window)
        .alias("original_date"),
    ).where(F.col("reversal_date").isNotNull())
    return repeat_rows(ranges, F.col("last_no") - F.col("before")).select(
        "credit_account_rk",
        "debet_account_rk",
        (-F.col("credit_amount")).alias("credit_amount"),
        (-F.col("debet_amount")).alias("debet_amount"),
        (F.col("before") + F.col("copy_no")).alias("reversal_no"),
        "reversal_date",
        "original_date",
        F.datediff("reversal_date", "original_date").alias("days_after"),
    )


def summarise_arrival_delays(postings: DataFrame) -> DataFrame:
    """Return arrival delay statistics per business day, to help decide when a day can be closed."""
    dated_postings = postings.where(F.col("oper_date").isNotNull())
    day_window = Window.partitionBy("oper_date")
    delay, count = F.col("delay"), F.col("count")
    delay_stats = (
        dated_postings.groupBy("oper_date", arrival_delay_days().alias("delay"))
        .count()
        .withColumn(
            "covers_99",
            F.sum(count).over(day_window.orderBy(delay)) * 100
            >= F.sum(count).over(day_window) * 99,
        )
        .groupBy("oper_date")
        .agg(
            F.sum(count).alias("posting_count"),
            coalesce_zero(F.sum(F.when(delay < 0, count))).alias("early_count"),
            coalesce_zero(F.sum(F.when(delay > 0, count))).alias("late_count"),
            F.min(F.when(F.col("covers_99"), delay)).alias("p99_delay"),
            F.max(delay).alias("max_delay"),
        )
    )
    late_accounts = (
        explode_posted_accounts(
            dated_postings.where(arrival_delay_days() > 0), "oper_date"
        )
        .groupBy("oper_date")
        .agg(F.count_distinct("account_rk").alias("late_accounts"))
    )
    return delay_stats.join(late_accounts, "oper_date", "left").fillna(
        {"late_accounts": 0}
    )
