"""Operations on runs: per-account date intervals from ``valid_from`` to ``valid_to``, inclusive.

An account's runs never overlap, so it has at most one per calendar day and its window partition
stays small regardless of how many postings or versions the account has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybook.functions.frames import cumulative_window
from daybook.operators.skew import prepare_lookup_table, skew_join

_MAX_EXPLODED_RUN_DAYS = 31
_ROWS_PER_FILE = 2_000_000


def account_timeline_window() -> WindowSpec:
    """Return a window partitioned by account and ordered by ``valid_from``."""
    return Window.partitionBy("account_rk").orderBy("valid_from")


def run_contains(day: Column) -> Column:
    """Return a predicate that is true when ``day`` falls within the run."""
    return day.between(F.col("valid_from"), F.col("valid_to"))


def run_days() -> Column:
    """Return the length of a run in days."""
    return (F.datediff("valid_to", "valid_from") + 1).cast("long")


def next_day_value(value: Column | str) -> Column:
    """Return ``value`` from the run that starts the day after this one ends, or null if there is none."""
    is_adjacent = F.lead("valid_from").over(account_timeline_window()) == F.date_add(
        "valid_to", 1
    )
    return F.when(is_adjacent, F.lead(value).over(account_timeline_window()))


def merge_runs(
    runs: DataFrame, value_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge adjacent runs with equal ``value_cols``, using null-safe equality."""
    window = account_timeline_window()
    extends_previous = F.date_sub("valid_from", 1).eqNullSafe(
        F.lag("valid_to").over(window)
    )
    for name in value_cols:
        extends_previous &= F.col(name).eqNullSafe(F.lag(name).over(window))
    return (
        runs.withColumn("_start", F.when(~extends_previous, F.col("valid_from")))
        .withColumn("_start", F.max("_start").over(cumulative_window(window)))
        .groupBy("account_rk", "_start", *value_cols)
        .agg(F.max("valid_to").alias("valid_to"), *aggregates)
        .withColumnRenamed("_start", "valid_from")
    )


def explode_days(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per day, with the date in ``on_date``."""
    return runs.withColumn(
        "on_date", F.explode(F.sequence("valid_from", "valid_to"))
    ).drop("valid_from", "valid_to")


def explode_days_by_week(runs: DataFrame, rows_per_day: int) -> DataFrame:
    """Apply ``explode_days``, distributing the output for a write to a day-partitioned table.

    Runs are split at week boundaries and shuffled before they are exploded, so each task writes only a few day
    partitions however long the period is. If ``rows_per_day`` is large, each week is bucketed by account across tasks.
    """
    week_starts = F.expr(
        "sequence(trunc(valid_from, 'week'), valid_to, INTERVAL 7 DAYS)"
    )
    bucket = F.pmod(F.xxhash64("account_rk"), F.lit(rows_per_day // _ROWS_PER_FILE + 1))
    weekly_runs = runs.withColumn("_monday", F.explode(week_starts)).withColumn(
        "_bucket", bucket
    )
    weekly_runs = weekly_runs.hint("rebalance", "_monday", "_bucket")
    bounds = {
        "valid_from": F.greatest("valid_from", "_monday"),
        "valid_to": F.least("valid_to", F.date_add("_monday", 6)),
    }
    return explode_days(weekly_runs.withColumns(bounds).drop("_monday", "_bucket"))


def lookup_run_value(
    df: DataFrame,
    runs: DataFrame,
    key: str,
    day: str,
    value_col: str,
    source: DataFrame,
    growth: int = 1,
    has_many_runs: Column | bool = True,
) -> DataFrame:
    """Add ``value_col`` from the run containing the date in ``day``, without scanning all of the key's runs.

    Short runs are exploded to one row per day and matched with an equi-join. A range join is used only
    for long runs, of which few fit in a year, and for all runs of keys where ``has_many_runs`` is false.
    ``growth`` is an upper bound on the number of runs per row of ``source``.
    """
    should_explode = (run_days() <= _MAX_EXPLODED_RUN_DAYS) & has_many_runs
    daily_lookup = explode_days(runs.where(should_explode)).selectExpr(
        key, f"on_date AS {day}", value_col
    )
    range_lookup = runs.where(~should_explode).selectExpr(
        key, "valid_from", "valid_to", f"{value_col} AS _lasting"
    )
    df = skew_join(
        df,
        prepare_lookup_table(daily_lookup, source, growth * _MAX_EXPLODED_RUN_DAYS),
        [key, day],
    )
    df = skew_join(
        df,
        prepare_lookup_table(range_lookup, source, growth),
        [key],
        run_contains(F.col(day)),
    )
    return df.withColumn(value_col, F.coalesce(value_col, "_lasting")).drop(
        "valid_from", "valid_to", "_lasting"
    )
