"""Check controls and reports against hand-calculated results for small edge-case inputs.

The exchange rate is 1 unless an example provides rates.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

import pytest

from daybook.catalog import QUERIES
from daybook.functions.sides import ASSET_CODE, LIABILITY_CODE
from tests.golden import FAR_OFF, LONG_AGO, SEED_DATE
from tests.results import assert_rows, collect_rows
from tests.tables import jan, write_sources

FEBRUARY = date(2018, 2, 1)


@dataclass
class Example:
    sources: dict[str, list[tuple]]
    columns: str
    expected: list[tuple]
    where: str = "true"


def at(day, hour=12):
    return datetime(2018, 1, day, hour)


def make_payment(day, payer, payee, amount, credit_amount=..., arrived=None):
    on_date = jan(day) if isinstance(day, int) else day
    return (
        on_date,
        payee,
        payer,
        amount if credit_amount is ... else credit_amount,
        amount,
        arrived or at(31),
    )


def version(account, start=LONG_AGO, end=FAR_OFF, side=ASSET_CODE, currency=10):
    return account, currency, side, start, end


def opens(account, balance, currency=10):
    return SEED_DATE, account, currency, balance


BOTH_SIDES_SOURCES = {
    "accounts": [
        version(1),
        version(2, side=LIABILITY_CODE),
        version(3, side="A", currency=None),
    ],
    "rates": [(10, 2, LONG_AGO, jan(30)), (10, 3, jan(31), None)],
    "opening": [opens(1, 100), opens(2, 30), opens(3, 7)],
    "postings": [make_payment(31, 1, 9, 10)],
}

EXAMPLES = {
    "accounts_as_of": Example(
        {
            "accounts": [
                version(1, jan(16), jan(16)),
                version(2, end=None),
                version(3, None),
                version(4, end=jan(15)),
            ],
            "postings": [
                make_payment(16, 1, None, None),
                make_payment(16, 1, 1, 0),
                make_payment(15, 2, 2, 5),
            ],
        },
        "account_rk gets_balance posted",
        [(1, True, True), (2, False, False)],
    ),
    "account_version_defects": Example(
        {
            "accounts": [
                *[version(1, jan(1), jan(3))] * 2,
                version(1, jan(3), jan(5)),
                version(1, jan(8), None),
                version(1, jan(7), jan(6)),
                version(2, jan(1), jan(3)),
                version(2, jan(4), jan(4)),
            ]
        },
        "*",
        [(1, 5, 1, 1, 3, 2, jan(1), jan(6))],
    ),
    "opening_reconciliation": Example(
        {
            "accounts": [*map(version, (1, 1, 3, 4, 5)), version(6, currency=None)],
            "opening": [
                opens(2, 1),
                opens(4, None, 20),
                opens(5, 1, None),
                opens(6, 0, None),
            ],
        },
        "account_rk finding",
        [
            (1, "repeated"),
            (2, "no_account"),
            (3, "no_opening"),
            (4, "null_balance"),
            (5, "currency_differs"),
        ],
    ),
    "daily_rate_calendar": Example(
        {
            "rates": [
                (10, 2, jan(1), jan(2)),
                (10, 4, jan(1), None),
                (10, 0, jan(2), jan(2)),
                (10, None, jan(3), None),
            ]
        },
        "on_date latest_course applied_course day_ratio interval_rows interval_course",
        [
            (jan(1), 4, 4, 4.0, 1, 2),
            (jan(2), 0, 0, 0.0, 2, 2),
            (jan(3), None, 1, None, 0, None),
        ],
        "day(on_date) <= 3",
    ),
    "rate_fallback_exposure": Example(
        {
            "accounts": [version(1), version(2, currency=None)],
            "rates": [(10, 2, jan(2), jan(3)), (10, None, jan(5), None)],
            "postings": [
                *(make_payment(day, 1, None, day) for day in range(1, 6)),
                make_payment(1, 2, 3, 7),
            ],
        },
        "reason turnover_rows gross_amount_rub",
        [
            ("no_rate", 1, 1),
            ("current", 2, 10),
            ("expired", 1, 8),
            ("null_rate", 1, 5),
            ("no_currency", 1, 7),
            ("no_version", 1, 7),
        ],
    ),
    "turnover_reconciliation": Example(
        {
            "accounts": [version(3)] * 2,
            "postings": [
                make_payment(1, 1, None, 5),
                make_payment(1, 3, 2, 7),
                make_payment(1, 1, 2, None),
            ],
        },
        "side posting_count posted_amount no_account_amount mart_amount difference",
        [("credit", 3, 12, 5, 7, 0), ("debet", 3, 12, 0, 5, 7)],
        "posting_count > 0",
    ),
    "turnover_without_balance": Example(
        {
            "accounts": [version(1), version(2, side="A"), version(4, jan(2), None)],
            "postings": [
                make_payment(day, payer, 1, day)
                for day in (1, 2)
                for payer in (2, 3, 4)
            ],
        },
        "account_rk reason turnover_days debet_amount_rub",
        [
            (2, "unknown_side", 2, 3),
            (3, "unknown_account", 2, 3),
            (4, "not_valid", 1, 1),
            (4, "open_ended", 1, 2),
        ],
    ),
    "balance_carry_breaks": Example(
        {
            "accounts": [
                version(1, end=jan(5)),
                version(1, jan(7)),
                version(2, side="A"),
                version(3, end=jan(5)),
            ],
            "opening": [opens(1, 10), opens(2, 20), opens(3, 0)],
        },
        "*",
        [
            (jan(5), 1, 10, 10, "no_row", jan(7)),
            (SEED_DATE, 2, 20, 20, "null_balance", None),
        ],
    ),
    "double_entry_check": Example(
        {
            "accounts": [version(1), version(2)],
            "postings": [
                make_payment(1, 8, 9, 1000, 990),
                make_payment(1, 8, 9, 1000, "989.99999999"),
                make_payment(1, 8, 9, 1, 2),
                make_payment(1, 1, 2, 1, 2),
                make_payment(None, None, 2, None),
                make_payment(1, None, 2, None),
                make_payment(1, 1, 2, None, 1),
            ],
        },
        "fault imbalance_rub",
        [
            ("value_differs", Decimal("10.00000001")),
            ("amounts_differ", -1),
            *((fault, None) for fault in ("no_date", "no_account", "no_amount")),
        ],
    ),
    "duplicate_postings": Example(
        {
            "postings": [
                *(make_payment(None, 1, None, 5, None, at(day)) for day in (1, 1, 3)),
                make_payment(None, 1, None, 5, 5),
            ]
        },
        "copies arrivals first_loaded_at last_loaded_at excess_credit excess_debet",
        [(3, 2, at(1), at(3), None, 10)],
    ),
    "reversal_matching": Example(
        {
            "postings": [
                make_payment(5, 1, 2, 8),
                make_payment(3, 1, 2, -8),
                make_payment(9, 1, 2, -8),
                make_payment(6, 1, 2, -4),
                make_payment(6, 1, 2, -8, 8),
            ]
        },
        "debet_amount reversal_no reversal_date original_date days_after",
        [
            (-8, 1, jan(3), jan(5), -2),
            (-8, 2, jan(9), None, None),
            (-4, 1, jan(6), None, None),
        ],
    ),
    "posting_lateness": Example(
        {
            "postings": [
                *[make_payment(2, 1, 2, 1, arrived=at(2, 23))] * 99,
                make_payment(2, 1, 1, 1, arrived=at(9)),
                *[make_payment(3, 1, 2, 1, arrived=at(2))] * 98,
                make_payment(3, 1, 2, 1, arrived=at(4, 0)),
            ]
        },
        "*",
        [(jan(2), 100, 0, 1, 0, 7, 1), (jan(3), 99, 98, 1, 1, 1, 2)],
    ),
    "load_log_report": Example(
        {
            "load_log": [
                (1, "t", None, "completed", at(1), "2018-01-01 12:00:01.5", 4, None),
                (2, "t", None, "completed", at(2), None, 6, None),
                (4, "t", None, "error", at(3), at(4), 50, "later id"),
                (3, "t", None, "error", at(3), None, None, "earlier id"),
                (5, "t", None, "Completed", at(5), at(6), 70, None),
            ]
        },
        "*",
        [("t", jan(1), 5, 2, 2, 0, 10, 1.5, 1.5, "later id")],
    ),
    "source_quality_checks": Example(
        {
            "accounts": [version(1, jan(2), jan(2), "A"), version(2, side=None)],
            "rates": [(10, 0, jan(2), jan(1))],
            "postings": [*[make_payment(1, 9, 9, -1)] * 3, make_payment(1, 1, 2, 0)],
        },
        "*",
        [
            ("accounts", "unknown_side", 1, 2),
            ("accounts", "null_char_type", 1, 2),
            ("rates", "course_not_positive", 1, 1),
            ("rates", "end_before_start", 1, 1),
            ("postings", "repeated_row", 2, 4),
            *(
                ("postings", rule, 3, 4)
                for rule in ("self_posting", "negative_amount", "unknown_account")
            ),
        ],
        "failed_rows > 0",
    ),
    "check_mart_keys": Example(
        {
            "accounts": [
                version(1),
                version(1, jan(2), jan(3)),
                version(2),
                version(2, end=None),
            ],
            "opening": [opens(1, 1), opens(1, 2), opens(None, 1)],
            "postings": [
                make_payment(2, 1, 2, 5),
                make_payment(3, 1, None, 5),
                make_payment(3, 1, None, -5),
            ],
        },
        "*",
        [
            ("seed", SEED_DATE, 1, 2),
            ("seed", SEED_DATE, None, 1),
            *(("turnover", jan(2), account, 2) for account in (1, 2)),
            *(("balance", jan(day), 1, 2) for day in (2, 3)),
        ],
    ),
    "account_month_summary": Example(
        {
            "accounts": [version(1, end=jan(2))],
            "opening": [opens(1, 30)],
            "postings": [make_payment(2, 1, 9, 2)],
        },
        "*",
        [
            (1, 30, 2, 0, None, 1, 2, 30, 32, 2.0),
            (9, None, 0, 2, None, 1, 0, None, None, None),
        ],
    ),
    "negative_balance_episodes": Example(
        {
            "accounts": [version(1)],
            "postings": [
                make_payment(2, 9, 1, 1),
                make_payment(3, 9, 1, 4),
                make_payment(5, 1, 9, 5),
                make_payment(31, 9, 1, 2),
            ],
        },
        "*",
        [
            (1, jan(2), jan(4), 3, -5, jan(3), True),
            (1, jan(31), jan(31), 1, -2, jan(31), False),
        ],
    ),
    "balance_intervals": Example(
        {
            "accounts": [
                version(1, end=jan(5)),
                version(1, jan(7), jan(20)),
                version(1, jan(21), side=None),
            ],
            "postings": [make_payment(3, 1, 1, 4), make_payment(10, 1, 9, 2)],
        },
        "valid_from valid_to balance_out",
        [
            (jan(1), jan(5), 0),
            (jan(7), jan(9), 0),
            (jan(10), jan(20), 2),
            (jan(21), jan(31), None),
        ],
    ),
    "trial_balance": Example(
        BOTH_SIDES_SOURCES,
        "side account_count debet_rub credit_rub balance_rub net_rub",
        [
            ("asset", 1, 30, 0, 230, 230),
            ("liability", 1, 0, 0, 60, -60),
            ("unknown", 1, 0, 0, 0, 0),
            (None, 3, 30, 0, 290, 170),
        ],
        "day(on_date) = 31 AND grain != 'currency'",
    ),
    "currency_position": Example(
        BOTH_SIDES_SOURCES,
        "*",
        [(jan(1), 10, 100, 30, 70, 140, None), (jan(31), 10, 110, 30, 80, 240, 10)],
        "day(on_date) IN (1, 31)",
    ),
    "currency_revaluation": Example(
        BOTH_SIDES_SOURCES,
        "*",
        [
            (1, "asset", 10, 110, 230, 3, 330, 100),
            (2, "liability", 10, 30, 60, 3, 90, -30),
        ],
    ),
    "balance_concentration": Example(
        {
            "accounts": [*map(version, range(5))],
            "opening": [*map(opens, range(5), (25, 50, 25, 0, -9))],
        },
        "account_rk place running_rub running_share",
        [(1, 1, 50, 0.5), (0, 2, 75, 0.75), (2, 3, 100, 1.0)],
    ),
    "top_accounts_daily": Example(
        {
            "postings": [
                *(make_payment(1, account, None, 4) for account in range(1, 26)),
                make_payment(2, 25, 99, 3, -3),
            ]
        },
        "*",
        [
            (jan(1), 20, 20, 4, 0.04, None),
            (jan(2), 1, 25, 3, None, 25),
            (jan(2), 2, 99, -3, None, None),
        ],
        "account_rk >= 20",
    ),
    "turnover_spikes": Example(
        {
            "postings": [
                *(
                    make_payment(day, account, None, 2)
                    for day in range(1, 6)
                    for account in (1, 2, 3)
                ),
                make_payment(15, 1, None, 21),
                make_payment(15, 2, None, 20),
                make_payment(16, 3, None, 999),
            ]
        },
        "*",
        [(jan(15), 1, 21, 5, 10, 10.5)],
    ),
    "posting_running_totals": Example(
        {
            "postings": [
                make_payment(1, 1, None, 10, arrived=at(9)),
                make_payment(2, 1, None, 5, arrived=at(2)),
                make_payment(2, None, 1, 3, arrived=at(2)),
                make_payment(2, 1, None, None, arrived=at(3)),
                make_payment(None, 1, 1, 99),
            ]
        },
        "amount running_net day_net",
        [(10, 10, 10), (5, 12, 2), (3, 12, 2), (None, 12, 2)],
    ),
    "fifo_aging": Example(
        {
            "postings": [
                make_payment(1, None, 1, 14),
                *(make_payment(day, 1, None, 10) for day in (2, 3, 31, FEBRUARY)),
                make_payment(1, 2, None, 5),
                make_payment(2, None, 2, 5),
            ]
        },
        "*",
        [(1, jan(3), "debet", 10, 6, 28), (1, jan(31), "debet", 10, 10, 0)],
    ),
    "dormant_accounts": Example(
        {
            "accounts": [
                version(1),
                version(1, end=None),
                version(2),
                version(3),
                version(4, end=jan(30)),
            ],
            "postings": [
                make_payment(10, 1, 1, 5),
                make_payment(11, 2, 2, 5),
                make_payment(20, 3, 3, 0, None),
                make_payment(FEBRUARY, 3, 3, 5),
            ],
        },
        "*",
        [(1, jan(10), 21), (3, None, None)],
    ),
    "pass_through_accounts": Example(
        {
            "postings": [
                *(
                    make_payment(day, account, account, 100, 95)
                    for day in (1, 2, 3)
                    for account in (1, 2)
                ),
                *(make_payment(day, 3, 3, 100, "94.99999999") for day in (1, 2, 3)),
                *(make_payment(day, 1, 2, 1) for day in (4, 5, 6)),
                make_payment(7, 1, 2, 0, 1),
            ]
        },
        "*",
        [(1, 6, 3, 285, jan(1), jan(3))],
    ),
    "counterparty_netting": Example(
        {
            "accounts": [version(2)],
            "rates": [(10, 3, LONG_AGO, None)],
            "postings": [
                make_payment(1, 1, 2, 10, 99),
                make_payment(2, 2, 1, -1),
                make_payment(3, 1, 2, None),
                make_payment(4, 1, 1, 5),
            ],
        },
        "*",
        [(1, 2, 3, jan(3), 10, -3, 13)],
    ),
    "currency_flow_matrix": Example(
        {
            "accounts": [version(1), version(2), version(2)],
            "postings": [
                make_payment(1, 1, 2, 1, 4),
                make_payment(7, 1, None, 3, 6),
                make_payment(8, 1, 1, 0, 5),
                make_payment(8, 1, 1, None, 5),
            ],
        },
        "*",
        [(jan(1), 10, None, 2, 4, 10, 2.5), (jan(8), 10, 10, 1, 0, 5, None)],
    ),
    "approx_heavy_accounts": Example(
        {
            "postings": [
                *(make_payment(1, account, None, 1) for account in range(1996)),
                *[make_payment(None, -1, None, None)] * 4,
            ]
        },
        "*",
        [("debet", -1, 4, 2000)],
    ),
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by query name."""

    def run_example(name, data_dir):
        example = EXAMPLES[name]
        result = QUERIES[name](spark, write_sources(data_dir, example.sources))
        return collect_rows(
            result.where(example.where).select(*example.columns.split())
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "answers" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(answers, name):
    assert_rows(answers[name].result(), EXAMPLES[name].expected)
