"""The turnover mart: credit and debit totals per account and day, in account currency and roubles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import AMOUNT_TYPE, to_rub
from daybook.operators.keys import accepted
from daybook.operators.legs import SIDES, aggregate_account_days, has_movement
from daybook.operators.rates import with_rate
from daybook.operators.versions import build_version_spans, with_span
from daybook.period import Period
from daybook.sources.ledger import Ledger
from daybook.sources.schemas import TURNOVER


def build_turnover_candidates(ledger: Ledger, period: Period) -> DataFrame:
    """Build daily turnover rows for ``period``, prior to key validation, in a single scan of the postings."""
    totals = aggregate_account_days(ledger.postings.where(period.holds("oper_date")))
    return convert_totals_to_rub(
        totals.where(has_movement()), ledger.accounts, ledger.rates, period
    )


def convert_totals_to_rub(
    totals: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    period: Period | None = None,
) -> DataFrame:
    """Convert account-day totals to roubles and return them as turnover candidates.

    Each total is converted once, at the latest rate for the account's currency as of that day.
    Rows with no matching account version, currency or rate are kept and converted at a rate of 1.
    """
    spans = build_version_spans(accounts, period, open_ended=True)
    totals_with_rates = with_rate(
        with_span(totals, spans, "on_date"), rates, "on_date", period
    )
    # A total that overflows AMOUNT_TYPE gets a null rouble value; it still fails the load unless its key is quarantined.
    rub_amounts = {
        f"{side}_amount_rub": to_rub(
            F.col(f"{side}_amount").try_cast(AMOUNT_TYPE), "reduced_course"
        )
        for side in SIDES
    }
    extra_cols = [name for name in totals.columns if name not in TURNOVER.names]
    row_count = F.coalesce("versions", F.lit(1)).alias("row_count")
    return totals_with_rates.withColumns(rub_amounts).select(
        *TURNOVER.names, *extra_cols, row_count
    )


def compute_turnover_mart(ledger: Ledger, period: Period) -> DataFrame:
    """Compute the turnover for ``period`` without writing it. Rows with duplicate keys are excluded."""
    return accepted(build_turnover_candidates(ledger, period))


def gross_rub() -> Column:
    """Return the sum of a turnover row's credit and debit amounts in roubles."""
    return F.col("credit_amount_rub") + F.col("debet_amount_rub")
