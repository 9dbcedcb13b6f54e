"""Test the operators against brute-force reference implementations on random data."""

import math
import re
from datetime import timedelta
from decimal import Decimal
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from daybook import Ledger, Period, read_source
from daybook.defaults import MONTH
from daybook.functions.money import AMOUNT_TYPE
from daybook.functions.sides import ASSET_CODE, LIABILITY_CODE
from daybook.operators.history import merge_account_updates, repair_timeline
from daybook.operators.ordered import (
    exact_percentiles,
    with_row_number,
    with_running_total,
)
from daybook.operators.runs import explode_days
from daybook.operators.skew import build_hot_key_filter, join_group_stats, repeat_rows
from daybook.operators.turnover import compute_turnover_mart
from daybook.operators.versions import build_currency_lookup, build_version_spans
from daybook.plans import workings
from daybook.sources.schemas import (
    ACCOUNTS,
    DAY,
    LONG,
    MART_KEY,
    TURNOVER,
    build_schema,
)
from tests.results import assert_rows, sort_rows, get_physical_plan, collect_rows
from tests.tables import jan, table

VALUE_SCHEMA = build_schema(id=LONG, kind=LONG, value=AMOUNT_TYPE)


@pytest.fixture(scope="module")
def tangled_history():
    rng = Random(3)
    rows = []
    for _ in range(900):
        start = jan(1) + timedelta(days=rng.randrange(50))
        end = start + timedelta(days=rng.choice([-1, 0, 1, 2, 3, 5, 8, 15, 16, 33, 64]))
        account = 0 if rng.random() < 0.1 else rng.randrange(100)
        currency = rng.choice([None, 0, 1, -7, 2**63 - 1])
        side = rng.choice([ASSET_CODE, LIABILITY_CODE, None])
        rows.append((account, currency, side, start, end))
    return rows


@pytest.fixture
def many_slices(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def reference_effective_versions(history):
    versions_by_key = {}
    for version in history:
        for day in Period(*version[3:]):
            versions_by_key.setdefault((version[0], day), []).append(version)
    return versions_by_key


@pytest.mark.parametrize(
    "period",
    [None, Period(jan(10), jan(20)), Period.of(jan(15)), Period(jan(20), jan(10))],
)
def test_version_spans_match_effective_versions_per_day(spark, tangled_history, period):
    signs = {ASSET_CODE: 1, LIABILITY_CODE: -1, None: None}
    expected = [
        (
            account,
            len(versions),
            *(
                (versions[0][1], signs[versions[0][2]])
                if len(versions) == 1
                else (None, None)
            ),
            day,
        )
        for (account, day), versions in reference_effective_versions(
            tangled_history
        ).items()
        if period is None or day in period
    ]
    assert_rows(
        explode_days(
            build_version_spans(
                table(spark, ACCOUNTS, tangled_history), period, open_ended=False
            )
        ),
        expected,
    )


def test_currency_lookup_handles_thousands_of_account_versions(spark):
    rng, history, start = Random(9), [], jan(1)
    for _ in range(2000):
        end = start + timedelta(days=rng.choice([0, 0, 0, 1, 30, 31]))
        history.append((1, rng.choice([None, 10, 20]), ASSET_CODE, start, end))
        start = end + timedelta(days=rng.choice([0, 1, 1, 1, 2]))
    versions_by_key = reference_effective_versions(history)
    legs = [(1, day) for day in Period(jan(1), start)]
    result_df = table(
        spark, build_schema(account_rk=LONG, oper_date=DAY), legs
    ).transform(build_currency_lookup(table(spark, ACCOUNTS, history)))
    assert re.search(r"Join \[account_rk#\w+, oper_date", get_physical_plan(result_df))
    assert_rows(
        result_df,
        [
            (
                *leg,
                (
                    versions_by_key[leg][0][1]
                    if len(versions_by_key.get(leg, [])) == 1
                    else None
                ),
            )
            for leg in legs
        ],
    )


def test_repair_timeline_keeps_latest_version_per_day_and_is_idempotent(
    spark, tangled_history
):
    repaired = collect_rows(repair_timeline(table(spark, ACCOUNTS, tangled_history)))
    expected = {
        key: [sort_rows((*version[3:], *version[1:3]) for version in versions)[-1][2:]]
        for key, versions in reference_effective_versions(tangled_history).items()
    }
    assert {
        key: [version[1:3] for version in versions]
        for key, versions in reference_effective_versions(repaired).items()
    } == expected
    assert_rows(repair_timeline(table(spark, ACCOUNTS, repaired)), repaired)


def test_merge_account_updates_is_idempotent(spark, broken_bank):
    updates_df = read_source(spark, broken_bank, "account_updates")
    merged = collect_rows(
        merge_account_updates(
            read_source(spark, broken_bank, "accounts"), updates_df
        ).select(ACCOUNTS.names)
    )
    assert_rows(
        merge_account_updates(table(spark, ACCOUNTS, merged), updates_df).select(
            ACCOUNTS.names
        ),
        merged,
    )


def test_row_numbers_are_sequential_across_partitions(spark, many_slices):
    numbered_df = with_row_number(
        spark.range(5000).repartition(5), [F.desc("id")], "place"
    )
    assert collect_rows(numbered_df) == [
        (5000 - row_number, row_number) for row_number in range(1, 5001)
    ]
    assert numbered_df.select(F.spark_partition_id()).distinct().count() == 8


def test_running_totals_accumulate_across_partitions_per_group(spark, many_slices):
    rng = Random(4)
    kinds = [None] * 20 + [1] * 30 + list(range(2, 12))
    rows = [
        (n, rng.choice(kinds), Decimal(rng.randrange(-(10**20), 10**20)) / 10**8)
        for n in range(3000)
    ]
    expected = []
    for kind in set(kinds):
        group = [row for row in rows if row[1] == kind]
        totals = accumulate(row[2] for row in group)
        expected += [
            (*row, total, n)
            for n, (row, total) in enumerate(zip(group, totals, strict=True), start=1)
        ]
    assert_rows(
        with_running_total(
            table(spark, VALUE_SCHEMA, rows),
            ["kind"],
            ["id"],
            "value",
            "total",
            "place",
        ),
        expected,
    )


def test_percentiles_are_exact_with_ties_and_beyond_double_precision(
    spark, many_slices
):
    rng = Random(5)
    groups = {
        None: [Decimal(rng.randrange(10**12)) / 10**4 for _ in range(60_001)],
        1: [Decimal(rng.choice([0, 0, 0, -1, 5])) for _ in range(5000)],
        2: [10**14 + Decimal(rng.randrange(1000)) / 10**8 for _ in range(100)],
        3: [Decimal(7)],
    }
    rows = [
        (0, kind, value) for kind, values in groups.items() for value in [*values, None]
    ]
    percentiles = (1, 10, 50, 99, 100)
    expected = [
        (
            kind,
            len(ranked),
            ranked[0],
            ranked[-1],
            *(ranked[math.ceil(len(ranked) * n / 100) - 1] for n in percentiles),
        )
        for kind, ranked in zip(groups, map(sorted, groups.values()), strict=True)
    ]
    assert_rows(
        exact_percentiles(
            table(spark, VALUE_SCHEMA, rows), ["kind"], "value", percentiles
        ),
        expected,
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    repeated_df = repeat_rows(
        table(spark, build_schema(times=LONG), [(0,), (None,), (2,), (400_001,)]),
        F.col("times"),
    )
    copy_stats_df = repeated_df.groupBy("times").agg(
        F.count("*"), F.count_distinct("copy_no"), F.max("copy_no")
    )
    assert_rows(copy_stats_df, [(2, 2, 2, 2), (400_001,) * 4])
    assert (
        repeated_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 400_001 / 3
    )


def test_join_group_stats_distributes_hot_key_and_keeps_null_keys(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(9000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, -1, nullif(id, 1)) AS key"
    )
    joined_df = join_group_stats(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "count"
    )
    assert_rows(
        joined_df.select("id", "count"),
        [(n, 3000 if n % 3 == 0 else None if n == 1 else 1) for n in range(9000)],
    )
    assert (
        max(
            size
            for _, size in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 1000
    )


def test_hot_key_filter_matches_only_hot_keys(spark):
    keys_df = spark.range(60_000).selectExpr("IF(id % 3 = 0, 7, id) AS key")
    assert collect_rows(
        keys_df.where(build_hot_key_filter(keys_df, "key")).distinct()
    ) == [(7,)]
    assert build_hot_key_filter(spark.range(60_000), "id") is None


def test_intermediate_steps_reconcile_with_marts(spark, broken_bank):
    overlaps_df = workings.join_account_version(spark, broken_bank).where(
        "versions > 1"
    )
    stepwise_turnover_df = (
        workings.convert_to_rub(spark, broken_bank)
        .join(
            workings.filter_nonzero_turnover(spark, broken_bank), MART_KEY, "left_semi"
        )
        .join(overlaps_df, MART_KEY, "left_anti")
    )
    assert_rows(
        stepwise_turnover_df.select(TURNOVER.names),
        compute_turnover_mart(Ledger.read(spark, broken_bank), MONTH),
    )

    stepwise_balance_df = (
        workings.lookup_previous_rub(spark, broken_bank)
        .join(workings.signed_movement(spark, broken_bank), MART_KEY)
        .selectExpr(
            *MART_KEY, "brought_forward_rub + CAST(movement_rub AS DECIMAL(24,8))"
        )
    )
    assert_rows(
        stepwise_balance_df,
        workings.running_balance(spark, broken_bank).drop("balance_out"),
    )
