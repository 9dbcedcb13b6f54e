"""Golden dataset: a ledger small enough to verify by hand, with one row for each business rule of the marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook import Ledger, Period
from daybook.functions.sides import ASSET_CODE, LIABILITY_CODE
from daybook.sources import schemas
from tests.tables import Rows, jan, table, cast_rows

SEED_DATE = date(2017, 12, 31)
PERIOD = Period(jan(1), jan(4))
LONG_AGO = date(2017, 1, 1)
FAR_OFF = date(2050, 12, 31)

RATES = [
    (10, 50, LONG_AGO, jan(1)),
    (10, 60, jan(2), jan(2)),  # expired by Jan 3, but still the latest rate
    (10, None, jan(4), FAR_OFF),  # a null latest exchange rate defaults to 1
    (
        20,
        "0.5",
        LONG_AGO,
        None,
    ),  # null end date: applies to turnover but not to opening balances
]
ACCOUNTS = [
    (1, 10, ASSET_CODE, LONG_AGO, FAR_OFF),
    (2, 30, LIABILITY_CODE, LONG_AGO, FAR_OFF),  # currency with no exchange rates
    (3, 20, ASSET_CODE, LONG_AGO, jan(1)),
    (3, 20, ASSET_CODE, jan(3), FAR_OFF),  # balance resets after a validity gap
    (4, 10, LIABILITY_CODE, LONG_AGO, None),  # has turnover but no daily balance
    (5, 30, "A", LONG_AGO, jan(2)),  # Latin "A" is not a valid side code
    (5, 30, LIABILITY_CODE, jan(3), FAR_OFF),
    (6, 30, ASSET_CODE, jan(2), jan(2)),
    (
        6,
        30,
        LIABILITY_CODE,
        jan(3),
        jan(3),
    ),  # balance carries over from asset to liability
]
OPENING = [
    (SEED_DATE, 1, 10, 100),
    (SEED_DATE, 2, 30, 200),
    (SEED_DATE, 3, 20, 10),
    (SEED_DATE, 4, 10, 1),
    (SEED_DATE, 5, 30, 70),
]
POSTINGS = [
    (jan(1), 2, 1, 500, 10),
    (jan(1), 2, 1, 500, 10),  # duplicates are counted
    (jan(1), 9, 3, 7, "1.00000001"),  # unknown account and a rounding tie
    (jan(2), 1, 3, 5, 4),
    (jan(2), 4, 6, 2, 120),
    (jan(3), 5, 1, 30, 1),
    (jan(3), 2, None, 8, 8),
    (jan(3), 2, 9, -8, None),  # offsets the row above
    (jan(3), 6, 3, 20, 2),
    (jan(4), 1, 1, 3, 3),
    (jan(5), 1, 2, 999, 999),  # outside the period
]

TURNOVER = cast_rows(
    schemas.TURNOVER,
    [
        (jan(1), 1, 0, 0, 20, 1000),
        (jan(1), 2, 1000, 1000, 0, 0),
        (jan(1), 3, 0, 0, "1.00000001", "0.50000001"),
        (jan(1), 9, 7, 7, 0, 0),
        (jan(2), 1, 5, 300, 0, 0),
        (jan(2), 3, 0, 0, 4, 4),
        (jan(2), 4, 2, 120, 0, 0),
        (jan(2), 6, 0, 0, 120, 120),
        (jan(3), 1, 0, 0, 1, 60),
        (jan(3), 3, 0, 0, 2, 1),
        (jan(3), 5, 30, 30, 0, 0),
        (jan(3), 6, 20, 20, 0, 0),
        (jan(4), 1, 3, 3, 3, 3),
    ],
)
BALANCE = cast_rows(
    schemas.BALANCE,
    [
        (SEED_DATE, 1, 100, 5000),
        (jan(1), 1, 120, 6000),
        (jan(2), 1, 115, 5700),
        (jan(3), 1, 116, 5760),
        (jan(4), 1, 116, 5760),
        (SEED_DATE, 2, 200, 200),
        *((day, 2, 1200, 1200) for day in PERIOD),
        (SEED_DATE, 3, 10, 10),
        (jan(1), 3, "11.00000001", "10.50000001"),
        (jan(3), 3, 2, 1),
        (jan(4), 3, 2, 1),
        (SEED_DATE, 4, 1, 50),
        (SEED_DATE, 5, 70, 70),
        (jan(1), 5, None, None),
        (jan(2), 5, None, None),
        (jan(3), 5, 30, 30),
        (jan(4), 5, 30, 30),
        (jan(2), 6, 120, 120),
        (jan(3), 6, 140, 140),
    ],
)


def ledger(
    spark: SparkSession,
    postings: Rows = POSTINGS,
    accounts: Rows = ACCOUNTS,
    rates: Rows = RATES,
) -> Ledger:
    return Ledger.of(
        table(spark, schemas.POSTING_BODY, postings),
        table(spark, schemas.ACCOUNTS, accounts),
        table(spark, schemas.RATES, rates),
    )


def make_opening_df(spark: SparkSession, rows: Rows = OPENING) -> DataFrame:
    return table(spark, schemas.OPENING_BALANCES, rows)
