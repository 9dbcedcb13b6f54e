"""Classify accounts as assets or liabilities based on their postings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.sides import ASSET_SIGN
from daybook.models.fitting import classify_accounts
from daybook.operators.legs import SIDES, explode_account_legs
from daybook.operators.versions import build_version_spans
from daybook.period import Period


def classify_sides(postings: DataFrame, accounts: DataFrame, day: date) -> DataFrame:
    """Predict the probability that each account with postings is an asset, to suggest a side where its code is invalid.

    The label is the side of the account's only version on ``day``. The features describe how the
    account's leg counts and amounts are distributed between credits and debits.
    """
    abs_amount = F.abs(F.col("amount").cast("double"))
    profiles = (
        explode_account_legs(postings, "oper_date")
        .groupBy("account_rk")
        .agg(
            F.avg((F.weekday("oper_date") >= 5).cast("int")).alias("weekend_share"),
            *(
                F.count_if(F.col("side") == side).alias(f"{side}_legs")
                for side in SIDES
            ),
            *(
                F.avg(F.when(F.col("side") == side, F.log1p(abs_amount))).alias(
                    f"{side}_size"
                )
                for side in SIDES
            ),
        )
    )
    credit_count = F.col("credit_legs")
    debit_count = F.col("debet_legs")
    features = {
        "credit_share": (credit_count + 1) / (credit_count + debit_count + 2),
        "credits": F.log1p(credit_count),
        "debits": F.log1p(debit_count),
        "credit_size": F.coalesce("credit_size", "debet_size"),
        "size_gap": F.col("credit_size") - F.col("debet_size"),
        "weekend_share": F.col("weekend_share"),
    }
    labels = build_version_spans(accounts, Period.of(day), open_ended=True).select(
        "account_rk", (F.col("side_sign") == ASSET_SIGN).alias("is_asset")
    )
    return classify_accounts(
        profiles.join(labels, "account_rk", "left"),
        features,
        "is_asset",
        "asset_probability",
    )
