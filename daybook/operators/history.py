"""Upsert into versioned (SCD Type 2) tables and repair their validity intervals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import end_date_or_max
from daybook.functions.frames import before
from daybook.operators.runs import account_timeline_window, merge_runs
from daybook.operators.skew import skew_join
from daybook.sources.schemas import ACCOUNTS, RATES

ACCOUNT_VERSION_KEY = ["account_rk", "data_actual_date"]
QUOTE_KEY = ["currency_rk", "data_actual_date"]


def get_latest_updates(updates: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the update with the highest ``update_id`` per non-null key, preserving its null values."""
    latest_record = F.max_by(F.struct(*updates.columns), "update_id")
    return (
        updates.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(latest_record.alias("newest"))
        .select("newest.*")
    )


def merge_rate_updates(rates: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest updates into ``rates``, replacing all quotes with the same currency and start date."""
    latest_updates = get_latest_updates(updates, QUOTE_KEY).select(*RATES.names)
    return latest_updates.unionByName(
        rates.join(latest_updates, QUOTE_KEY, "left_anti")
    )


def merge_account_updates(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest updates into ``accounts``, replacing all versions with the same account and start date.

    A version that is still valid when a later update starts is truncated to end the day before.
    ``origin`` marks each row as stored or an update, and ``shortened`` flags truncated rows.
    """
    latest_updates = get_latest_updates(updates, ACCOUNT_VERSION_KEY).select(
        *ACCOUNTS.names
    )
    versions = accounts.withColumn("is_update", F.lit(False)).unionByName(
        latest_updates.withColumn("is_update", F.lit(True))
    )

    # Deduplicate by account and start date so duplicate versions never enter the window.
    version_starts = versions.groupBy(*ACCOUNT_VERSION_KEY).agg(
        F.max("is_update").alias("updated")
    )
    later_starts_window = before(
        Window.partitionBy("account_rk").orderBy(F.desc("data_actual_date"))
    )
    next_update_date = F.min(F.when(F.col("updated"), F.col("data_actual_date"))).over(
        later_starts_window
    )
    affected_keys = version_starts.withColumn("next_update", next_update_date).where(
        "updated OR next_update IS NOT NULL"
    )

    is_truncated = F.coalesce(F.col("next_update") <= end_date_or_max(), F.lit(False))
    end_date = F.when(is_truncated, F.date_sub("next_update", 1)).otherwise(
        F.col("data_actual_end_date")
    )
    return (
        skew_join(versions, affected_keys, ACCOUNT_VERSION_KEY)
        .where("is_update OR updated IS NOT TRUE")
        .select(
            "account_rk",
            "currency_rk",
            "char_type",
            "data_actual_date",
            end_date.alias("data_actual_end_date"),
            F.when(F.col("is_update"), "update").otherwise("stored").alias("origin"),
            is_truncated.alias("shortened"),
        )
    )


def repair_timeline(accounts: DataFrame) -> DataFrame:
    """Resolve overlapping account versions and merge adjacent versions with identical attributes.

    On each day the version with the latest start takes precedence, so an older, longer version resumes
    after a shorter one nested in it ends. Ties are broken by latest end, then highest currency,
    then highest side code. Invalid rows are dropped and a null end date becomes 9999-12-31.
    """
    version = F.struct(
        F.col("data_actual_date").alias("start"),
        end_date_or_max().alias("end"),
        "currency_rk",
        "char_type",
    )
    # Keep one version per start date: the top-ranked one ends last, so it supersedes the others on every day.
    version_starts = (
        accounts.where(
            F.col("account_rk").isNotNull()
            & (F.col("data_actual_date") <= end_date_or_max())
        )
        .groupBy("account_rk", F.col("data_actual_date").alias("valid_from"))
        .agg(F.max(version).alias("version"))
    )
    timeline_window = account_timeline_window()
    max_previous_end = F.max("version.end").over(before(timeline_window))
    has_overlap = (F.col("valid_from") <= max_previous_end) | (
        F.lead("valid_from").over(timeline_window) <= F.col("version.end")
    )
    overlapping_versions = version_starts.withColumn("tangled", has_overlap).where(
        "tangled"
    )

    def get_end_boundaries(versions: DataFrame) -> DataFrame:
        return versions.select(
            "account_rk", F.date_add("version.end", 1).alias("valid_from")
        )

    # The effective version can change only on a start date or on the day after an end date.
    resumed_versions = _find_covering_versions(
        get_end_boundaries(overlapping_versions).distinct(), overlapping_versions
    )
    change_points = (
        version_starts.unionByName(resumed_versions)
        .unionByName(get_end_boundaries(version_starts), allowMissingColumns=True)
        .groupBy("account_rk", "valid_from")
        .agg(F.max("version").alias("version"))
    )
    runs = (
        change_points.withColumn(
            "valid_to", F.date_sub(F.lead("valid_from").over(timeline_window), 1)
        )
        .where(F.col("version").isNotNull())
        .select(
            "account_rk",
            "valid_from",
            "valid_to",
            "version.currency_rk",
            "version.char_type",
        )
    )
    return (
        merge_runs(runs, ["currency_rk", "char_type"])
        .withColumnsRenamed(
            {"valid_from": "data_actual_date", "valid_to": "data_actual_end_date"}
        )
        .select(*ACCOUNTS.names)
    )


def _find_covering_versions(account_days: DataFrame, versions: DataFrame) -> DataFrame:
    """Return a subset of the versions covering each account and day, always including the top-ranked one.

    Joining every day to every version would be quadratic in an account's version count. Instead,
    each version is split into aligned blocks of 1, 2, 4, ... days, as in a segment tree: the first
    and last full blocks of each size together cover it. Each day then looks up one block per size.
    """

    def block_index(epoch_day: Column) -> Column:
        return F.floor(epoch_day / F.col("size"))

    block_sizes = F.explode(
        F.lit([2**power for power in range(date.max.toordinal().bit_length())])
    )
    first_block = block_index(F.unix_date("version.start") + F.col("size") - 1)
    last_block = block_index(F.unix_date("version.end") + 1) - 1
    blocks = (
        versions.withColumn("size", block_sizes)
        .where(first_block <= last_block)
        .withColumn("block", F.explode(F.array(first_block, last_block)))
        .groupBy("account_rk", "size", "block")
        .agg(F.max("version").alias("version"))
    )
    lookup_keys = account_days.withColumn("size", block_sizes).withColumn(
        "block", block_index(F.unix_date("valid_from"))
    )
    return lookup_keys.join(blocks, ["account_rk", "size", "block"]).select(
        "account_rk", "valid_from", "version"
    )
