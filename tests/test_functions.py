from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from daybook import Period
from daybook.functions.dates import seconds_between, time_bucket
from daybook.functions.money import (
    AMOUNT_TYPE,
    RATE_TYPE,
    TOTAL_TYPE,
    subtract_totals,
    add_totals,
    cast_to_amount,
    multiply_by_count,
    to_rub,
    total_to_rub,
)
from daybook.period import group_consecutive_days
from daybook.sources.schemas import LONG, TIME, build_schema
from tests.results import collect_rows
from tests.tables import jan, table

DECIMAL_QUANTUM = Decimal("0.00000001")


def decimals(integer_digits):
    max_unscaled = 10 ** (integer_digits + 8) - 1
    return st.integers(-max_unscaled, max_unscaled).map(
        lambda unscaled: Decimal(f"{unscaled}e-8")
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            decimals(15), decimals(21), decimals(6) | st.none(), st.integers(0, 10**7)
        ),
        min_size=40,
    )
)
@example(
    [
        (sign * DECIMAL_QUANTUM, sign * (10**19 + DECIMAL_QUANTUM), Decimal("0.5"), 3)
        for sign in (1, -1)
    ]
)
@example([(DECIMAL_QUANTUM, DECIMAL_QUANTUM, Decimal("0.49999999"), 10**15)])
def test_money_arithmetic_is_exact(spark, rows):
    amount, total = F.col("amount"), F.col("total")
    result_df = table(
        spark,
        build_schema(amount=AMOUNT_TYPE, total=TOTAL_TYPE, rate=RATE_TYPE, count=LONG),
        rows,
    ).select(
        to_rub(amount, "rate"),
        total_to_rub(total, "rate"),
        add_totals(total, amount),
        subtract_totals(total, amount),
        multiply_by_count(total, F.col("count")),
    )

    def apply_rate(value, rate):
        return (value * (1 if rate is None else rate)).quantize(
            DECIMAL_QUANTUM, ROUND_HALF_UP
        )

    with localcontext(prec=60):
        assert collect_rows(result_df) == [
            (apply_rate(a, r), apply_rate(t, r), t + a, t - a, t * n)
            for a, t, r, n in rows
        ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_to_amount_accepts_max_value_and_raises_on_overflow(
    spark, configure, ansi
):
    def cast_amounts(*amounts):
        return [
            row[0]
            for row in table(spark, build_schema(x=TOTAL_TYPE), zip(amounts))
            .select(cast_to_amount("x"))
            .collect()
        ]

    configure({"spark.sql.ansi.enabled": ansi})
    max_amount = 10**15 - DECIMAL_QUANTUM
    assert cast_amounts(max_amount, -max_amount, None) == [
        max_amount,
        -max_amount,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="x reaches 10"):
        cast_amounts(-(10**15))


def test_wall_clock_arithmetic_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    # DST started in this time zone on 2018-03-11, so clocks jumped from 02:00 to 03:00.
    dst_df = table(
        spark,
        build_schema(start=TIME, end=TIME),
        [("2018-03-11 02:30", "2018-03-11 03:30:00.000001")],
    )
    start = F.col("start")
    end = F.col("end")
    hour = timedelta(hours=1)
    result_df = dst_df.select(
        seconds_between(start, end), time_bucket(end, hour) - time_bucket(start, hour)
    )
    assert collect_rows(result_df) == [(Decimal("3600.000001"), 1)]


def test_period_behaves_as_collection_of_dates(spark):
    period = Period(jan(30), date(2018, 2, 1))
    reversed_period = Period(jan(2), jan(1))
    assert (
        list(period)
        == [day for (day,) in collect_rows(period.calendar(spark))]
        == [jan(30), jan(31), period.last]
    )
    assert jan(31) in period and period.eve not in period and None not in period
    assert not list(reversed_period) and reversed_period.calendar(spark).isEmpty()
    assert period.from_earliest([period.last, jan(31)]) == Period(jan(31), period.last)
    assert not period.from_earliest([])


def test_groups_consecutive_days_into_periods():
    assert group_consecutive_days([jan(5), jan(1), jan(2), jan(2)]) == [
        Period(jan(1), jan(2)),
        Period.of(jan(5)),
    ]
