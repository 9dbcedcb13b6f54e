"""Mart freshness checks and load statistics derived from the load log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import seconds_between
from daybook.functions.money import coalesce_zero, safe_divide
from daybook.period import Period
from daybook.sources.load_log import COMPLETED, ERROR, STARTED
from daybook.sources.warehouse import BALANCE_TABLE, TURNOVER_TABLE


def plan_reloads(load_log: DataFrame, postings: DataFrame, period: Period) -> DataFrame:
    """Return one row per day, flagging each mart that is missing or stale.

    Turnover is stale if postings arrived after its last completed load started. A balance is stale
    if it is older than the turnover or prior balance it depends on, and so are all later balances.
    """

    def last_load_time(table_name: str) -> Column:
        return F.max(F.when(F.col("table_name") == table_name, F.col("start_time")))

    last_loads = (
        load_log.where((F.col("status") == COMPLETED) & period.holds("on_date"))
        .groupBy("on_date")
        .agg(
            last_load_time(TURNOVER_TABLE).alias("turnover_loaded_at"),
            last_load_time(BALANCE_TABLE).alias("balance_loaded_at"),
        )
    )
    turnover_loaded_at = F.col("turnover_loaded_at")
    balance_loaded_at = F.col("balance_loaded_at")
    # The broadcast table and the unpartitioned window below are small: one row per day of the period.
    unprocessed_counts = (
        postings.where(period.holds("oper_date"))
        .withColumnRenamed("oper_date", "on_date")
        .join(F.broadcast(last_loads), "on_date", "left")
        .groupBy("on_date")
        .agg(
            F.count_if(
                turnover_loaded_at.isNull() | (F.col("loaded_at") > turnover_loaded_at)
            ).alias("unseen_postings")
        )
    )
    date_window = Window.orderBy("on_date")
    is_outdated = balance_loaded_at < F.greatest(
        turnover_loaded_at, F.lag(balance_loaded_at).over(date_window)
    )
    return (
        period.calendar(postings.sparkSession)
        .join(last_loads, "on_date", "left")
        .join(unprocessed_counts, "on_date", "left")
        .fillna({"unseen_postings": 0})
        .withColumn(
            "reload_turnover",
            turnover_loaded_at.isNull() | (F.col("unseen_postings") > 0),
        )
        .withColumn(
            "stale",
            F.col("reload_turnover")
            | balance_loaded_at.isNull()
            | F.coalesce(is_outdated, F.lit(False)),
        )
        .withColumn("reload_balance", F.max("stale").over(date_window))
        .drop("stale")
    )


def summarise_load_log(load_log: DataFrame) -> DataFrame:
    """Return status counts, rows loaded, durations of completed loads and the latest error per table and month."""
    status = F.col("status")
    duration_seconds = F.when(
        status == COMPLETED, seconds_between(F.col("start_time"), F.col("end_time"))
    )
    failure = F.when(status == ERROR, F.struct("start_time", "id", "error_message"))
    return load_log.groupBy(
        "table_name",
        F.trunc(F.col("start_time").cast("date"), "month").alias("month_start"),
    ).agg(
        F.count("*").alias("loads"),
        F.count_if(status == COMPLETED).alias("completed_loads"),
        F.count_if(status == ERROR).alias("failed_loads"),
        F.count_if(status == STARTED).alias("unfinished_loads"),
        coalesce_zero(F.sum(F.when(status == COMPLETED, F.col("rows_loaded")))).alias(
            "rows_loaded"
        ),
        safe_divide(F.sum(duration_seconds), F.count(duration_seconds)).alias(
            "mean_seconds"
        ),
        F.max(duration_seconds).cast("double").alias("max_seconds"),
        F.max(failure)["error_message"].alias("last_error"),
    )
