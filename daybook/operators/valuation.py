"""Currency lookup and rouble conversion for individual postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import TOTAL_TYPE, to_rub
from daybook.operators.legs import explode_legs
from daybook.operators.rates import with_rate
from daybook.operators.versions import build_currency_lookup
from daybook.period import Period
from daybook.sources.ledger import Ledger


def convert_legs_to_rub(ledger: Ledger) -> DataFrame:
    """Return both legs of every posting with their currency, rate and rouble value as of the posting date."""
    legs = explode_legs(ledger.postings, "oper_date").transform(
        build_currency_lookup(ledger.accounts)
    )
    return with_rate(legs, ledger.rates, "oper_date").select(
        "oper_date",
        "side",
        "account_rk",
        "amount",
        "currency_rk",
        "reduced_course",
        to_rub(F.col("amount"), "reduced_course").cast(TOTAL_TYPE).alias("amount_rub"),
    )


def with_currencies(
    postings: DataFrame, accounts: DataFrame, *sides: str, period: Period | None = None
) -> DataFrame:
    """Add ``<side>_currency_rk``, which is null unless exactly one account version is valid on the posting date."""
    with_currency = build_currency_lookup(accounts, period)
    for side in sides:
        enriched_df = with_currency(
            postings.withColumn("account_rk", F.col(f"{side}_account_rk"))
        )
        postings = enriched_df.drop("account_rk").withColumnRenamed(
            "currency_rk", f"{side}_currency_rk"
        )
    return postings


def convert_postings_to_rub(
    ledger: Ledger, *sides: str, period: Period | None = None
) -> DataFrame:
    """Return the postings with ``<side>_currency_rk`` and ``<side>_rub`` added, filtered to ``period`` if given."""
    postings = (
        ledger.postings
        if period is None
        else ledger.postings.where(period.holds("oper_date"))
    )
    postings = with_currencies(postings, ledger.accounts, *sides, period=period)
    for side in sides:
        keyed_df = postings.withColumn("currency_rk", F.col(f"{side}_currency_rk"))
        postings = (
            with_rate(keyed_df, ledger.rates, "oper_date", period)
            .withColumn(
                f"{side}_rub", to_rub(F.col(f"{side}_amount"), "reduced_course")
            )
            .drop("currency_rk", "reduced_course")
        )
    return postings
