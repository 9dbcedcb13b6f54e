"""Point-in-time lookups in the account history."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import version_end_date
from daybook.functions.frames import cumulative_window
from daybook.functions.sides import side_sign
from daybook.operators.runs import (
    account_timeline_window,
    lookup_run_value,
    merge_runs,
    run_contains,
)
from daybook.operators.skew import prepare_lookup_table, skew_join
from daybook.period import Period
from daybook.scratch import checkpointed

# Each version opens at most two spans: one on its start date and one on the day after its end date.
SPANS_PER_VERSION = 2

_MAX_SPANS_TO_SCAN = 400


def build_version_spans(
    accounts: DataFrame, period: Period | None = None, *, open_ended: bool
) -> DataFrame:
    """Split each account's history into date spans over which the set of active versions is constant.

    ``versions`` is the number of active versions; days with none are omitted. ``currency_rk`` and
    ``side_sign`` come from the single active version, and are null if several overlap.

    Spans never overlap, so neither very long validity ranges nor millions of duplicate
    versions increase the size of the result or cause a join to it to fan out.
    """
    start = F.col("data_actual_date")
    end = version_end_date(open_ended=open_ended)
    if period is not None:
        accounts = accounts.where((start <= period.last) & (end >= period.first))
        start = F.greatest(start, F.lit(period.first))
        end = F.least(end, F.lit(period.last))
    versions = accounts.select(
        "account_rk",
        start.alias("valid_from"),
        end.alias("valid_to"),
        "currency_rk",
        side_sign(F.col("char_type")).alias("side_sign"),
    ).where("valid_from <= valid_to")

    spans = (
        _build_single_day_spans(versions)
        if period is not None and len(period) == 1
        else _build_spans_by_sweep(versions)
    )
    return spans.selectExpr(
        "account_rk",
        "valid_from",
        "valid_to",
        "versions",
        "CASE WHEN versions = 1 THEN currency_rk END AS currency_rk",
        "CASE WHEN versions = 1 THEN int(side_sign) END AS side_sign",
    )


def build_currency_lookup(
    accounts: DataFrame, period: Period | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``currency_rk`` to legs by looking up ``account_rk`` as of ``oper_date``.

    Each leg is range-joined to its account's currency spans, of which there is usually only one. If an
    account has very many versions, an additional equi-join by day limits the comparisons. Its lookup table
    covers only those accounts, so it needs no extra shuffle as long as there are few of them.
    """
    currency_spans = build_version_spans(accounts, period, open_ended=True).where(
        F.col("currency_rk").isNotNull()
    )
    spans = merge_runs(currency_spans, ["currency_rk"])
    version_counts = (
        accounts.dropna(subset=["account_rk"]).groupBy("account_rk").count()
    )
    is_short_period = period is not None and len(period) <= _MAX_SPANS_TO_SCAN
    if (
        is_short_period
        or version_counts.where(
            F.col("count") * SPANS_PER_VERSION > _MAX_SPANS_TO_SCAN
        ).isEmpty()
    ):
        return partial(
            with_span,
            spans=prepare_lookup_table(spans, accounts, SPANS_PER_VERSION),
            day="oper_date",
        )
    has_many_spans = (
        F.count("*").over(Window.partitionBy("account_rk")) > _MAX_SPANS_TO_SCAN
    )
    flagged_spans = checkpointed(spans.withColumn("crowded", has_many_spans))
    return lambda legs: lookup_run_value(
        legs,
        flagged_spans,
        "account_rk",
        "oper_date",
        "currency_rk",
        accounts,
        SPANS_PER_VERSION,
        F.col("crowded"),
    )


def with_span(
    rows: DataFrame, spans: DataFrame, day: str, how: str = "left"
) -> DataFrame:
    """Join each row to the account's span that contains the date in ``day``. The join never duplicates rows."""
    return skew_join(rows, spans, ["account_rk"], run_contains(F.col(day)), how).drop(
        "valid_from", "valid_to"
    )


def _build_single_day_spans(versions: DataFrame) -> DataFrame:
    return versions.groupBy("account_rk").agg(
        F.count("*").alias("versions"),
        *(F.max(name).alias(name) for name in versions.columns[1:])
    )


def _build_spans_by_sweep(versions: DataFrame) -> DataFrame:
    """Build spans with a sweep line: each version emits +1 at its start and -1 after its end, summed per day.

    When exactly one version is active, the running totals equal its values. Currencies are accumulated
    with XOR, which also cancels matching start and end events but, unlike a sum, cannot overflow.
    """
    events_expr = (
        "stack(2, valid_from, 1, date_add(valid_to, 1), -1) AS (valid_from, step)"
    )
    daily_deltas = (
        versions.selectExpr("account_rk", "currency_rk", "side_sign", events_expr)
        .groupBy("account_rk", "valid_from")
        .agg(
            F.expr("sum(step) AS versions"),
            F.expr("sum(step * side_sign) AS signs"),
            F.expr(
                "sum(CASE WHEN currency_rk IS NOT NULL THEN step END) AS currencies"
            ),
            F.expr("bit_xor(currency_rk) AS currency_bits"),
        )
    )
    window = account_timeline_window()
    cumulative = cumulative_window(window)
    return daily_deltas.select(
        "account_rk",
        "valid_from",
        F.date_sub(F.lead("valid_from").over(window), 1).alias("valid_to"),
        F.sum("versions").over(cumulative).alias("versions"),
        F.when(
            F.sum("currencies").over(cumulative) == 1,
            F.bit_xor("currency_bits").over(cumulative),
        ).alias("currency_rk"),
        F.nullifzero(F.sum("signs").over(cumulative)).alias("side_sign"),
    ).where("versions > 0")
