"""Build the balance mart: daily closing balances of valid accounts, in account currency and roubles."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.frames import cumulative_window
from daybook.functions.money import coalesce_zero, to_rub
from daybook.functions.sides import LIABILITY_SIGN
from daybook.operators.rates import with_interval_rate
from daybook.operators.runs import account_timeline_window
from daybook.operators.versions import build_version_spans
from daybook.period import Period
from daybook.sources.schemas import MART_KEY


def build_seed_candidates(
    opening_balances: DataFrame, rates: DataFrame, seed_date: date
) -> DataFrame:
    """Aggregate the opening snapshot into candidate rows, keeping each row's own date.

    Each row is converted using the quote for its currency whose validity interval contains
    ``seed_date``, and adds to ``row_count`` once per matching quote.
    """
    return (
        with_interval_rate(opening_balances, rates, seed_date)
        .groupBy(*MART_KEY)
        .agg(
            F.sum("balance_out").alias("balance_out"),
            F.sum(to_rub(F.col("balance_out"), "interval_course")).alias(
                "balance_out_rub"
            ),
            F.sum(F.coalesce("interval_rows", F.lit(1))).alias("row_count"),
        )
    )


def compute_balance_runs(
    accounts: DataFrame,
    turnover: DataFrame,
    previous_balances: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute candidate balances for ``period``, with one run of consecutive days per change.

    ``turnover`` contains the period's turnover and ``previous_balances`` the balances of the day before it.
    Each day's balance is the previous calendar day's balance plus that day's signed movement. It is
    null if the side is unknown, and restarts from 0 after a day without a balance. Rouble
    balances accumulate rouble turnover and are never revalued.

    Instead of looping over days, a single shuffle co-locates the events that can change a balance: version
    boundaries and turnover. Days without activity have no rows until ``explode_days`` expands the runs.
    Each run also includes the ``currency_rk`` and ``side_sign`` of its account version.
    """
    spans = build_carry_spans(accounts, period).selectExpr(
        "account_rk",
        "valid_from",
        "struct(valid_to, versions, currency_rk, side_sign, carried_from) AS span",
    )
    movements = turnover.selectExpr(
        "account_rk",
        "on_date AS valid_from",
        "coalesce(debet_amount, 0) - coalesce(credit_amount, 0) AS net",
        "coalesce(debet_amount_rub, 0) - coalesce(credit_amount_rub, 0) AS net_rub",
        "true AS is_turnover",
    )
    # Date previous balances on the period's first day, so they carry forward only if the account is valid then.
    opening_balances = previous_balances.selectExpr(
        "account_rk",
        f"DATE '{period.first}' AS valid_from",
        "balance_out AS net",
        "balance_out_rub AS net_rub",
    )
    events = spans.unionByName(movements, allowMissingColumns=True).unionByName(
        opening_balances, allowMissingColumns=True
    )

    spans_first_window = Window.partitionBy("account_rk").orderBy(
        "valid_from", F.isnull("span")
    )
    is_liability_turnover = f"is_turnover AND span.side_sign = {LIABILITY_SIGN}"
    changes = (
        events.withColumn(
            "span",
            F.last("span", ignorenulls=True).over(
                cumulative_window(spans_first_window)
            ),
        )
        .where("valid_from <= span.valid_to")
        .selectExpr(
            "account_rk",
            "valid_from",
            "span.*",
            f"if({is_liability_turnover}, -net, net) AS change",
            f"if({is_liability_turnover}, -net_rub, net_rub) AS change_rub",
        )
    )
    carry_window = Window.partitionBy("account_rk", "carried_from").orderBy(
        "valid_from"
    )

    def closing_balance(change_col: str) -> Column:
        return F.when(
            F.isnotnull("side_sign"),
            coalesce_zero(F.sum(change_col).over(cumulative_window(carry_window))),
        )

    runs = changes.select(
        "account_rk",
        "valid_from",
        F.least(
            F.date_sub(F.lead("valid_from").over(carry_window), 1), "valid_to"
        ).alias("valid_to"),
        closing_balance("change").alias("balance_out"),
        closing_balance("change_rub").alias("balance_out_rub"),
        "currency_rk",
        "side_sign",
        F.col("versions").alias("row_count"),
    )
    # Only the last event of each day has a non-empty run, and its running total includes all of that day's events.
    return runs.where("valid_from <= valid_to")


def build_carry_spans(accounts: DataFrame, period: Period) -> DataFrame:
    """Build version spans with ``carried_from``, the date since which the balance has carried forward continuously."""
    timeline_window = account_timeline_window()
    continues_previous = (
        (F.lag("valid_to").over(timeline_window) == F.date_sub("valid_from", 1))
        & F.lag("side_sign").over(timeline_window).isNotNull()
        & F.col("side_sign").isNotNull()
    )
    return (
        build_version_spans(accounts, period, open_ended=False)
        .withColumn(
            "carried_from",
            F.when(continues_previous, None).otherwise(F.col("valid_from")),
        )
        .withColumn(
            "carried_from",
            F.max("carried_from").over(cumulative_window(timeline_window)),
        )
    )
