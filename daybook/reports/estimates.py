"""Sketch-based metrics for monitoring that does not justify a full shuffle of the postings."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from daybook.operators.legs import DEBET, SIDES, explode_posted_accounts
from daybook.operators.ordered import exact_percentiles
from daybook.operators.skew import find_frequent_keys
from daybook.operators.valuation import with_currencies
from daybook.scratch import checkpointed
from daybook.sources.day_table import DayPartitionedTable, collect_distinct_days
from daybook.sources.schemas import DAY, LONG, build_schema

ACTIVITY_SKETCH_SCHEMA = build_schema(
    month_start=DAY, oper_date=DAY, posting_count=LONG, accounts=BinaryType()
)
QUANTILE_PERCENTS = (50, 90, 99)
_QUANTILE_COLUMNS = [f"p{percent}" for percent in QUANTILE_PERCENTS]

# 2^15 registers: at most 32 KB per day, with a standard error of 0.6%.
_SKETCH_BITS = 15


def store_activity_sketches(postings: DataFrame, path: str) -> DayPartitionedTable:
    """Upsert one HyperLogLog sketch of the posted accounts per business day."""
    sketches = checkpointed(
        explode_posted_accounts(
            postings.where(F.col("oper_date").isNotNull()), "oper_date"
        )
        .groupBy("oper_date")
        .agg(
            F.expr("count(*) div 2").alias("posting_count"),
            F.hll_sketch_agg("account_rk", _SKETCH_BITS).alias("accounts"),
        )
        .withColumn("month_start", F.trunc("oper_date", "month"))
    )
    table = DayPartitionedTable(
        postings.sparkSession,
        path,
        ACTIVITY_SKETCH_SCHEMA,
        "month_start",
        ["oper_date"],
    ).create()
    table.upsert(
        sketches,
        sketches.select("oper_date"),
        collect_distinct_days(sketches, "month_start"),
    )
    return table


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per day, trailing week and month to date, using only the daily sketches."""

    def estimate_distinct_accounts(window: WindowSpec) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("accounts").over(window))

    # Replicate each month's last six days into the next month's partition to complete its trailing-week windows.
    partition_months = F.array_distinct(
        F.array("month_start", F.trunc(F.date_add("oper_date", 6), "month"))
    )
    week_window = (
        Window.partitionBy("month")
        .orderBy(F.unix_date("oper_date"))
        .rangeBetween(-6, 0)
    )
    return (
        sketches.withColumn("month", F.explode(partition_months))
        .withColumn("week_accounts", estimate_distinct_accounts(week_window))
        .where("oper_date >= month")
        .select(
            "oper_date",
            "posting_count",
            F.hll_sketch_estimate("accounts").alias("day_accounts"),
            "week_accounts",
            estimate_distinct_accounts(
                Window.partitionBy("month").orderBy("oper_date")
            ).alias("month_accounts"),
        )
    )


def compute_debit_quantiles(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of debit amounts per currency, without interpolation.

    A sketch bounds each percentile, and a second pass selects the exact amount within those bounds. The sketch
    alone is not enough because it stores doubles, which lose precision for amounts with many digits.
    """
    debits = with_currencies(
        postings.where(F.col("debet_amount").isNotNull()), accounts, DEBET
    ).select(F.col("debet_currency_rk").alias("currency_rk"), "debet_amount")
    summary = exact_percentiles(
        debits, ["currency_rk"], "debet_amount", QUANTILE_PERCENTS
    )
    return summary.select(
        "currency_rk",
        F.col("row_count").alias("posting_count"),
        F.col("lowest").alias("min_amount"),
        *(F.col(name).alias(f"{name}_amount") for name in _QUANTILE_COLUMNS),
        F.col("highest").alias("max_amount"),
    )


def find_heavy_hitters(postings: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the accounts that appear in at least ``min_share`` of the postings on a side, with their counts."""
    posted_accounts = postings.select(
        *(F.col(f"{side}_account_rk").alias(side) for side in SIDES)
    )
    heavy_hitters = find_frequent_keys(
        posted_accounts.unpivot([], list(SIDES), "side", "account_rk"),
        "account_rk",
        min_share,
        ["side"],
    )
    return heavy_hitters.withColumnsRenamed(
        {"key_rows": "estimated_postings", "group_rows": "side_postings"}
    )
