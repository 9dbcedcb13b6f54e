"""Reports on the turnover mart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import TOTAL_TYPE, safe_divide
from daybook.operators.turnover import gross_rub
from daybook.scratch import checkpointed
from daybook.sources.schemas import MART_KEY


def top_n_per_day(df: DataFrame, sort_keys: list[Column], top_n: int) -> DataFrame:
    """Return the top N rows per day with their rank in ``place``. Each task shuffles only its local top N."""
    rank = F.row_number().over(Window.partitionBy("on_date").orderBy(*sort_keys))
    return df.withColumn("place", rank).where(F.col("place") <= top_n)


def rank_daily_top_accounts(turnover: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's top accounts by rouble turnover, with their share of the total and previous-day rank.

    To avoid ranking every row, the previous rank is the count of rows that sorted at or before the account the day before.
    """
    # Sorting by the integer and fractional parts gives the same order as the wide decimal, with much cheaper comparisons.
    amount = F.col("gross_rub")
    amount_parts = {
        "roubles": F.floor(amount).cast("long"),
        "rest": (amount - F.floor(amount)).cast("decimal(8,8)"),
    }
    gross_turnover = checkpointed(
        turnover.select(*MART_KEY, gross_rub().alias("gross_rub")).withColumns(
            amount_parts
        )
    )
    top_accounts = checkpointed(
        top_n_per_day(
            gross_turnover,
            [F.desc("roubles"), F.desc("rest"), F.asc("account_rk")],
            top_n,
        )
    )

    # Both broadcast DataFrames have at most ``top_n`` rows per day.
    previous_day_keys = top_accounts.select(
        F.date_sub("on_date", 1).alias("on_date"), "account_rk"
    )
    previous_day_amounts = gross_turnover.join(
        F.broadcast(previous_day_keys), MART_KEY
    ).selectExpr(
        "on_date",
        "account_rk AS leader",
        "roubles AS leader_roubles",
        "rest AS leader_rest",
    )
    tie_break_condition = (
        "rest > leader_rest OR (rest = leader_rest AND account_rk <= leader)"
    )
    previous_ranks = (
        gross_turnover.join(F.broadcast(previous_day_amounts), "on_date")
        .where(
            f"roubles > leader_roubles OR (roubles = leader_roubles AND ({tie_break_condition}))"
        )
        .groupBy(
            F.date_add("on_date", 1).alias("on_date"),
            F.col("leader").alias("account_rk"),
        )
        .agg(F.count("*").alias("previous_place"))
    )
    day_totals = gross_turnover.groupBy("on_date").agg(
        F.sum("gross_rub").alias("day_rub")
    )
    return (
        top_accounts.join(day_totals, "on_date")
        .join(previous_ranks, MART_KEY, "left")
        .select(
            "on_date",
            F.col("place").cast("long"),
            "account_rk",
            F.col("gross_rub").cast(TOTAL_TYPE),
            safe_divide(F.col("gross_rub"), F.col("day_rub")).alias("day_share"),
            "previous_place",
        )
    )


def detect_turnover_spikes(
    turnover: DataFrame,
    factor: int = 10,
    lookback_days: int = 14,
    min_history_days: int = 5,
) -> DataFrame:
    """Return the days on which an account's turnover exceeds ``factor`` times its average over recent active days."""
    lookback_window = (
        Window.partitionBy("account_rk")
        .orderBy(F.unix_date("on_date"))
        .rangeBetween(-lookback_days, -1)
    )
    history_days = F.col("history_days")
    history_rub = F.col("history_rub")
    # Cross-multiply instead of dividing, using decimal types narrow enough to keep the comparison exact.
    scaled_turnover = F.col("gross_rub") * history_days.cast("decimal(7,0)")
    threshold = history_rub.cast("decimal(30,8)") * F.lit(factor).cast("decimal(7,0)")
    return (
        turnover.select(*MART_KEY, gross_rub().alias("gross_rub"))
        .withColumns(
            {
                "history_days": F.count("*").over(lookback_window),
                "history_rub": F.sum("gross_rub").over(lookback_window),
            }
        )
        .where(
            (history_days >= min_history_days)
            & (history_rub > 0)
            & (scaled_turnover > threshold)
        )
        .select(
            *MART_KEY,
            F.col("gross_rub").cast(TOTAL_TYPE),
            history_days,
            history_rub.cast(TOTAL_TYPE),
            safe_divide(scaled_turnover, history_rub).alias("spike_ratio"),
        )
    )
