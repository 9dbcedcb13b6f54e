"""Posting-level reports based on running totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import (
    TOTAL_TYPE,
    subtract_totals,
    coalesce_zero,
    add_totals,
    integer_divide,
    multiply_by_count,
)
from daybook.operators.legs import DEBET, explode_account_legs, explode_posted_accounts
from daybook.operators.ordered import with_running_total
from daybook.operators.skew import (
    MIN_HOT_KEY_ROWS,
    build_hot_key_filter,
    join_group_stats,
    skew_join,
    repeat_rows,
)
from daybook.operators.valuation import convert_postings_to_rub
from daybook.period import Period
from daybook.scratch import checkpointed
from daybook.sources.ledger import Ledger

SAMPLING_INTERVAL = 1_000_000

_ORDERING_KEY = ["account_rk", "oper_date", "loaded_at"]


def compute_running_totals(
    postings: DataFrame, least_busy_legs: int = MIN_HOT_KEY_ROWS
) -> DataFrame:
    """Return each leg with its account's running debits minus credits: all-time (``running_net``) and daily (``day_net``).

    Legs are ordered by business day and load time; tied legs share a total that includes all of them.
    A regular account needs one shuffle. An account with at least half a task's share of the legs,
    and at least ``least_busy_legs``, is treated as a hot key and split across multiple tasks.
    """
    dated_postings = postings.where(F.col("oper_date").isNotNull())
    movement = coalesce_zero(
        F.when(F.col("side") == DEBET, F.col("amount")).otherwise(-F.col("amount"))
    ).cast(TOTAL_TYPE)
    legs = explode_account_legs(dated_postings, "oper_date", "loaded_at").select(
        *_ORDERING_KEY, "side", "amount", movement.alias("movement")
    )
    is_hot_key = build_hot_key_filter(
        explode_posted_accounts(dated_postings), "account_rk", least_busy_legs
    )
    if is_hot_key is None:
        return _running_totals_by_window(legs)
    return _running_totals_by_window(legs.where(~is_hot_key)).unionByName(
        _running_totals_by_partition(checkpointed(legs.where(is_hot_key)))
    )


def monetary_unit_sample(
    ledger: Ledger, period: Period, interval: int = SAMPLING_INTERVAL
) -> DataFrame:
    """Draw a deterministic audit sample with selection probability proportional to rouble value.

    Posting values are accumulated in a fixed order. A posting is selected if it takes the running total
    to or past a new multiple of ``interval`` roubles; ``hits`` counts those multiples.
    """
    if interval <= 0:
        raise ValueError("the sampling interval must be above 0")
    sort_keys = [
        "oper_date",
        "loaded_at",
        "debet_account_rk",
        "credit_account_rk",
        "debet_amount",
        "credit_amount",
    ]
    rub_postings = convert_postings_to_rub(ledger, DEBET, period=period).select(
        *sort_keys, F.col("debet_rub").alias("value_rub")
    )
    running_total = F.col("running_rub")
    posting_value = F.col("value_rub")
    group_value = F.col("worth")

    def count_intervals(amount: Column) -> Column:
        # Divide whole roubles as a long when they fit, which is much cheaper than decimal division.
        return F.coalesce(
            *(
                integer_divide(dividend, F.lit(interval))
                for dividend in (amount.try_cast("long"), amount)
            )
        )

    def count_hits(amount: Column) -> Column:
        return count_intervals(running_total) - count_intervals(
            subtract_totals(running_total, amount)
        )

    # A sort cannot distribute identical rows across tasks, so aggregate duplicate postings into one row first.
    grouped_postings = rub_postings.where(posting_value > 0).groupBy(
        *rub_postings.columns
    )
    group_totals = grouped_postings.agg(
        F.count("*").alias("copies"), F.sum(posting_value).alias("worth")
    )
    cumulative_totals = with_running_total(
        group_totals, [], sort_keys, "worth", "running_rub"
    )
    samples = repeat_rows(
        cumulative_totals, F.least("copies", count_hits(group_value)), index="draw"
    )

    # Select every duplicate if the posting value is at least the interval; otherwise only those containing a multiple.
    group_start = subtract_totals(running_total, group_value)
    hit_offset = subtract_totals(
        (count_intervals(group_start) + F.col("draw")).cast("decimal(20,0)") * interval,
        group_start,
    )
    hit_index = integer_divide(hit_offset, posting_value) + (
        hit_offset % posting_value > 0
    ).cast("long")
    selected_index = F.when(posting_value >= interval, F.col("draw")).otherwise(
        hit_index
    )
    return samples.withColumn(
        "running_rub",
        add_totals(group_start, multiply_by_count(posting_value, selected_index)),
    ).select(
        running_total,
        "oper_date",
        "debet_account_rk",
        "credit_account_rk",
        "debet_amount",
        posting_value.cast(TOTAL_TYPE),
        count_hits(posting_value).alias("hits"),
    )


def _running_totals_by_window(legs: DataFrame) -> DataFrame:
    account_window = Window.partitionBy("account_rk").orderBy("oper_date", "loaded_at")
    day_window = Window.partitionBy("account_rk", "oper_date").orderBy("loaded_at")
    running_totals = legs.withColumn(
        "running_net", F.sum("movement").over(account_window)
    )
    return running_totals.withColumn(
        "day_net", F.sum("movement").over(day_window)
    ).drop("movement")


def _running_totals_by_partition(legs: DataFrame) -> DataFrame:
    # Pre-aggregate tied legs, so even a bulk load with a single timestamp becomes one row.
    timestamp_totals = legs.groupBy(*_ORDERING_KEY).agg(
        F.sum("movement").alias("net"), F.count("*").alias("legs")
    )
    running_totals = with_running_total(
        timestamp_totals,
        ["account_rk"],
        ["oper_date", "loaded_at"],
        "net",
        "running_net",
    )
    join_keys = ["account_rk", "oper_date"]
    opening_net = F.min_by(
        subtract_totals(F.col("running_net"), F.col("net")), "loaded_at"
    ).alias("brought")
    totals = skew_join(
        running_totals, running_totals.groupBy(*join_keys).agg(opening_net), join_keys
    ).select(
        *_ORDERING_KEY,
        "legs",
        "running_net",
        subtract_totals(F.col("running_net"), F.col("brought")).alias("day_net"),
    )
    return join_group_stats(
        legs.drop("movement"), checkpointed(totals), _ORDERING_KEY, "legs"
    ).drop("legs")
