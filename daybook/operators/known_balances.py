"""Bitemporal balances: each daily balance as it was known over time, given late-arriving postings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.frames import cumulative_window
from daybook.functions.money import (
    TOTAL_TYPE,
    subtract_totals,
    coalesce_zero,
    add_totals,
    total_to_rub,
)
from daybook.operators.balance import build_carry_spans
from daybook.operators.legs import side_totals, explode_sided_legs
from daybook.operators.rates import with_rate
from daybook.operators.runs import explode_days
from daybook.operators.versions import build_version_spans, with_span
from daybook.period import Period
from daybook.sources.ledger import Ledger

_CARRY_KEY = ["account_rk", "carried_from"]


def compute_balance_versions(
    ledger: Ledger, previous_balances: DataFrame, period: Period
) -> DataFrame:
    """Compute every version of each daily balance in ``period``, effective from ``known_from`` to ``known_to``.

    ``previous_balances`` contains the balances of the day before the period. A balance's first version is dated on its
    business day and uses the postings that have arrived by then; postings without an arrival time count as on time.
    The last version is open-ended. Amounts are not checked for overflow, and invalid keys are excluded.

    The period is not reloaded for each day. Initial versions are a running total in arrival order. A late
    movement also corrects only the days from its business day until its arrival. All of this runs after one
    shuffle by account, in which an account has at most one row per business day and arrival day.
    """
    carried_to = F.max("valid_to").over(Window.partitionBy(*_CARRY_KEY))
    spans = build_carry_spans(
        ledger.accounts.dropna(subset=["account_rk"]), period
    ).withColumn("carried_to", carried_to)
    spans = spans.where("versions = 1").drop("versions", "currency_rk")

    valid_ranges = spans.selectExpr(
        *_CARRY_KEY, "valid_from", "valid_to", "side_sign IS NOT NULL AS has_side"
    )
    affected_ranges_expr = "stack(2, arrived, least(arrived, carried_to), on_date, least(date_sub(arrived, 1), carried_to))"
    movements = _compute_movement_deltas(ledger, spans, period).selectExpr(
        *_CARRY_KEY,
        f"{affected_ranges_expr} AS (valid_from, valid_to)",
        "arrived",
        "change",
        "change_rub",
    )
    opening_balances = previous_balances.select(
        "account_rk",
        *(
            F.lit(period.first).alias(name)
            for name in ("carried_from", "valid_from", "valid_to")
        ),
        F.col("balance_out").cast(TOTAL_TYPE).alias("change"),
        F.col("balance_out_rub").cast(TOTAL_TYPE).alias("change_rub"),
    )
    events = valid_ranges.unionByName(movements, allowMissingColumns=True).unionByName(
        opening_balances, allowMissingColumns=True
    )
    changes = (
        explode_days(events.where("valid_from <= valid_to").repartition("account_rk"))
        .groupBy(
            *_CARRY_KEY, "on_date", F.coalesce("arrived", "on_date").alias("known_from")
        )
        .agg(
            *(F.sum(name).alias(name) for name in ("change", "change_rub")),
            F.max("has_side").alias("has_side"),
        )
        .where("known_from = on_date OR change != 0 OR change_rub != 0")
    )

    carry_window = cumulative_window(
        Window.partitionBy(*_CARRY_KEY).orderBy("on_date", "known_from")
    )
    day_window = Window.partitionBy(*_CARRY_KEY, "on_date").orderBy("known_from")
    is_initial = F.col("known_from") == F.col("on_date")
    has_side = F.first("has_side").over(cumulative_window(day_window))

    def known_balance(change_col: str) -> Column:
        initial_balance = F.sum(F.when(is_initial, F.col(change_col))).over(
            carry_window
        )
        corrections = F.sum(F.when(~is_initial, F.col(change_col))).over(
            cumulative_window(day_window)
        )
        return F.when(
            has_side,
            add_totals(coalesce_zero(initial_balance), coalesce_zero(corrections)),
        )

    versions = changes.select(
        "on_date",
        "account_rk",
        "known_from",
        F.date_sub(F.lead("known_from").over(day_window), 1).alias("known_to"),
        known_balance("change").alias("balance_out"),
        known_balance("change_rub").alias("balance_out_rub"),
        has_side.isNotNull().alias("is_valid"),
    )
    return versions.where("is_valid").drop("is_valid")


def _compute_movement_deltas(
    ledger: Ledger, spans: DataFrame, period: Period
) -> DataFrame:
    """Compute the ``change`` in signed movement per account, business day and arrival day.

    Rouble turnover is rounded from the cumulative totals, so its delta is the difference of two rounded totals.
    """
    postings = ledger.postings.where(period.holds("oper_date"))
    legs = explode_sided_legs(
        postings,
        "oper_date AS on_date",
        "greatest(date(loaded_at), oper_date) AS arrived",
    )
    arrivals = legs.groupBy("account_rk", "on_date", "arrived").agg(*side_totals())
    valid_arrivals = with_span(
        arrivals, spans.where("side_sign IS NOT NULL"), "on_date", how="inner"
    )
    currency_spans = (
        build_version_spans(ledger.accounts, period, open_ended=True)
        .where("versions = 1")
        .drop("side_sign")
    )
    arrivals_with_rates = with_rate(
        with_span(valid_arrivals, currency_spans, "on_date", how="inner"),
        ledger.rates,
        "on_date",
        period,
    )

    def apply_side_sign(amount: Column) -> Column:
        return F.when(F.col("side_sign") < 0, -amount).otherwise(amount)

    arrival_window = Window.partitionBy("account_rk", "on_date").orderBy("arrived")
    running_totals = {
        side: F.sum(f"{side}_amount").over(cumulative_window(arrival_window))
        for side in ("debet", "credit")
    }
    net_rub = subtract_totals(
        *(total_to_rub(F.col(side), "reduced_course") for side in running_totals)
    )
    return (
        arrivals_with_rates.withColumns(running_totals)
        .withColumn("net_rub", net_rub)
        .withColumn(
            "change",
            apply_side_sign(
                subtract_totals(F.col("debet_amount"), F.col("credit_amount"))
            ),
        )
        .withColumn(
            "change_rub",
            apply_side_sign(
                subtract_totals(
                    F.col("net_rub"),
                    coalesce_zero(F.lag("net_rub").over(arrival_window)),
                )
            ),
        )
    )
