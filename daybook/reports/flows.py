"""Reports on money flows between accounts and between currencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import subtract_totals, safe_divide, total
from daybook.operators.legs import DEBET, SIDES
from daybook.operators.valuation import convert_postings_to_rub, with_currencies
from daybook.period import Period
from daybook.sources.ledger import Ledger


def compute_net_flows(ledger: Ledger, period: Period) -> DataFrame:
    """Compute the rouble flow in each direction, and the net flow, for each pair of counterparty accounts."""
    payer = F.col("debet_account_rk")
    payee = F.col("credit_account_rk")
    amount_rub = F.col("debet_rub")
    return (
        convert_postings_to_rub(ledger.where(payer != payee), DEBET, period=period)
        .groupBy(
            F.least(payer, payee).alias("low_account_rk"),
            F.greatest(payer, payee).alias("high_account_rk"),
        )
        .agg(
            F.count("*").alias("posting_count"),
            F.max("oper_date").alias("last_date"),
            total(F.when(payer < payee, amount_rub)).alias("low_to_high_rub"),
            total(F.when(payer > payee, amount_rub)).alias("high_to_low_rub"),
        )
        .withColumn(
            "net_rub",
            subtract_totals(F.col("low_to_high_rub"), F.col("high_to_low_rub")),
        )
    )


def compute_currency_flows(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute weekly flows and the implied exchange rate for each currency pair."""
    complete_postings = postings.dropna(
        subset=["oper_date", "credit_amount", "debet_amount"]
    )
    return (
        with_currencies(complete_postings, accounts, *SIDES)
        .groupBy(
            F.trunc("oper_date", "week").alias("week_start"),
            "debet_currency_rk",
            "credit_currency_rk",
        )
        .agg(
            F.count("*").alias("posting_count"),
            total("debet_amount").alias("debet_amount"),
            total("credit_amount").alias("credit_amount"),
        )
        .withColumn(
            "implied_rate", safe_divide(F.col("credit_amount"), F.col("debet_amount"))
        )
    )
