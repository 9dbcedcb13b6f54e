"""Data quality checks to run on the sources before a load."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import coalesce_zero
from daybook.functions.sides import ASSET_CODE, LIABILITY_CODE
from daybook.operators.balance import build_seed_candidates
from daybook.operators.keys import has_valid_key
from daybook.operators.legs import (
    aggregate_account_days,
    explode_dated_legs,
    has_movement,
    side_totals,
)
from daybook.operators.runs import explode_days
from daybook.operators.skew import broadcast_if_small, is_broadcastable, skew_join
from daybook.operators.versions import build_version_spans, with_span
from daybook.period import Period
from daybook.scratch import checkpointed
from daybook.sources.ledger import Ledger
from daybook.sources.schemas import MART_KEY


def find_key_violations(
    ledger: Ledger, opening: DataFrame, seed_date: date, period: Period
) -> DataFrame:
    """Return every null or duplicate key that would fail the seed or a load, with its row count."""

    def find_invalid_spans(open_ended: bool) -> DataFrame:
        spans = build_version_spans(ledger.accounts, period, open_ended=open_ended)
        span_counts = spans.select(
            "account_rk", "valid_from", "valid_to", F.col("versions").alias("row_count")
        )
        return span_counts.where(~has_valid_key("valid_from"))

    # Broadcast a small set of overlaps to filter legs during the scan. Otherwise, pre-aggregate before the shuffle.
    postings = ledger.postings.where(period.holds("oper_date"))
    overlaps = checkpointed(find_invalid_spans(open_ended=True))
    if is_broadcastable(overlaps):
        affected_legs = with_span(
            explode_dated_legs(postings), F.broadcast(overlaps), "on_date", how="inner"
        )
    else:
        affected_legs = with_span(
            aggregate_account_days(postings), overlaps, "on_date", how="inner"
        )
    violations = {
        "seed": build_seed_candidates(opening, ledger.rates, seed_date).where(
            ~has_valid_key()
        ),
        "turnover": affected_legs.groupBy(*MART_KEY, "row_count")
        .agg(*side_totals())
        .where(has_movement()),
        "balance": explode_days(find_invalid_spans(open_ended=False)),
    }
    return reduce(
        DataFrame.unionByName,
        (
            df.select(F.lit(name).alias("load_name"), *MART_KEY, "row_count")
            for name, df in violations.items()
        ),
    )


def run_quality_checks(ledger: Ledger, opening: DataFrame) -> DataFrame:
    """Count the failing rows per source and rule, including rules with no failures."""
    account_keys = broadcast_if_small(
        ledger.accounts.select("account_rk").distinct(), ledger.accounts
    )
    date_rules = {
        "end_before_start": F.col("data_actual_end_date") < F.col("data_actual_date")
    }
    posting_rules = {
        "self_posting": F.col("credit_account_rk") == F.col("debet_account_rk"),
        "negative_amount": (F.col("credit_amount") < 0) | (F.col("debet_amount") < 0),
    }
    account_rules = {
        **date_rules,
        "unknown_side": ~F.col("char_type").isin(ASSET_CODE, LIABILITY_CODE),
    }
    rate_rules = {**date_rules, "course_not_positive": F.col("reduced_course") <= 0}
    reports = [
        _check_source(
            "postings",
            ledger.postings,
            posting_rules,
            ["credit_account_rk", "debet_account_rk"],
            account_keys,
        ),
        _check_source("accounts", ledger.accounts, account_rules, [], account_keys),
        _check_source("rates", ledger.rates, rate_rules, [], account_keys),
        _check_source("opening", opening, {}, ["account_rk"], account_keys),
    ]
    return reduce(DataFrame.unionByName, reports)


def _check_source(
    source_name: str,
    df: DataFrame,
    source_rules: dict[str, Column],
    account_columns: list[str],
    account_keys: DataFrame,
) -> DataFrame:
    """Evaluate all rules for one source. Rows are deduplicated first, then weighted by their number of occurrences."""
    occurrences = F.col("copies")
    rules = {
        **{f"null_{column}": F.isnull(column) for column in df.columns},
        **source_rules,
    }
    failures = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .select(
            occurrences.alias("total_rows"),
            (occurrences - 1).alias("repeated_row"),
            *(
                F.when(is_violated, occurrences).alias(rule)
                for rule, is_violated in rules.items()
            ),
        )
    )
    if account_columns:
        failures = failures.unionByName(
            _flag_unknown_accounts(df, account_columns, account_keys),
            allowMissingColumns=True,
        )
    counts = failures.agg(
        *(coalesce_zero(F.sum(column)).alias(column) for column in failures.columns)
    )
    unpivoted = counts.unpivot("total_rows", None, "rule_name", "failed_rows")
    return unpivoted.select(
        F.lit(source_name).alias("source_name"),
        "rule_name",
        "failed_rows",
        "total_rows",
    )


def _flag_unknown_accounts(
    df: DataFrame, columns: list[str], account_keys: DataFrame
) -> DataFrame:
    """Return a 1 for each row that references an unknown account. Other columns are pruned before the joins."""
    refs = df.select(*columns)
    for column in columns:
        refs = skew_join(
            refs,
            account_keys.selectExpr(
                f"account_rk AS {column}", f"true AS known_{column}"
            ),
            [column],
        )
    is_unknown = " OR ".join(
        f"({column} IS NOT NULL AND known_{column} IS NULL)" for column in columns
    )
    return refs.where(is_unknown).select(F.lit(1).alias("unknown_account"))
