"""Generate a small synthetic banking dataset with dirty but schema-conforming data.

Values have low cardinality, so ties, offsetting amounts, reversals and boundary cases are
common. The data is skewed: one hot account appears in a third of all postings.
"""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from daybook.functions.sides import ASSET_CODE, LIABILITY_CODE
from daybook.sources.warehouse import BALANCE_TABLE, TURNOVER_TABLE

SEED_DATE = date(2017, 12, 31)
HOT_ACCOUNT = 13631
KNOWN_ACCOUNTS = [HOT_ACCOUNT, 0, -5, 2**40, 2**63 - 1, *range(100, 125)]
IDLE_ACCOUNTS = [500, 501, 502]
UNKNOWN_ACCOUNTS = [900, 901]
QUOTED_CURRENCIES = [0, 7, -3, 2**62 + 1]
SIDE_CODES = (
    [ASSET_CODE] * 6
    + [LIABILITY_CODE] * 8
    + ["A", LIABILITY_CODE.lower(), f"{ASSET_CODE} ", "", None]
)
AMOUNTS = [
    "0",
    "0.00000001",
    "1",
    "19",
    "20",
    "20",
    "100.5",
    "1234.56789012",
    "250000",
    "10000000000.00000001",
]


def generate_dirty_sources(seed: int, bad_keys: bool) -> dict[str, list[tuple]]:
    """Generate all eight sources. Without ``bad_keys``, the seed date and January load without quarantine."""
    rng = Random(seed)
    accounts = _generate_accounts(rng, bad_keys)
    rates = _generate_rates(rng, bad_keys)
    return {
        "postings": _postings(rng),
        "accounts": accounts,
        "rates": rates,
        "opening": _generate_opening_balances(rng, bad_keys),
        "load_log": _generate_load_log(rng),
        "posting_lines": _generate_posting_lines(rng),
        "account_updates": _generate_account_updates(rng, accounts),
        "rate_updates": _generate_rate_updates(rng, rates),
    }


def _day_from_seed(offset: int) -> date:
    return SEED_DATE + timedelta(days=offset)


def _maybe_null(rng: Random, value: object, chance: float = 0.03) -> object:
    return None if rng.random() < chance else value


def _generate_account_version(
    rng: Random, account: int | None, start: date | None, end: date | None
) -> tuple:
    currency = rng.choice([*QUOTED_CURRENCIES, 100, 100, 100, None])
    return account, currency, rng.choice(SIDE_CODES), start, end


def _generate_accounts(rng: Random, bad_keys: bool) -> list[tuple]:
    rows = []
    for account in KNOWN_ACCOUNTS + IDLE_ACCOUNTS:
        start = rng.choice([-20, -20, -20, 1, 9])
        for end_offset in sorted(
            rng.sample(range(10, 33, 3), rng.choice([0, 0, 1, 2, 4]))
        ):
            rows.append(
                _generate_account_version(
                    rng, account, _day_from_seed(start), _day_from_seed(end_offset)
                )
            )
            start = end_offset + rng.choice([1, 1, 1, 2, 3])
        end = rng.choice(
            [date(2050, 12, 31), date.max, date.max, date.max, None, _day_from_seed(31)]
        )
        rows.append(_generate_account_version(rng, account, _day_from_seed(start), end))
    for _ in range(120):
        start = rng.randrange(-120, -80)
        account = rng.choice([HOT_ACCOUNT, *KNOWN_ACCOUNTS[:12], None])
        end = _day_from_seed(start + rng.choice([-1, 0, 1, 2, 3, 7, 16, 50]))
        rows += [
            _generate_account_version(
                rng, account, _maybe_null(rng, _day_from_seed(start)), end
            )
        ] * rng.choice([1, 1, 1, 2])
    rows += [
        _generate_account_version(rng, account, _day_from_seed(34), _day_from_seed(34))
        for account in (HOT_ACCOUNT, HOT_ACCOUNT)
    ]
    rows += [
        _generate_account_version(
            rng, IDLE_ACCOUNTS[0], _day_from_seed(36), _day_from_seed(36)
        )
    ] * 2
    rows.append(_generate_account_version(rng, 101, date.min, date(1500, 3, 1)))
    if bad_keys:
        for account in [None, None, *rng.sample(KNOWN_ACCOUNTS, 8)]:
            start = rng.randrange(-3, 30)
            rows.append(
                _generate_account_version(
                    rng,
                    account,
                    _day_from_seed(start),
                    _maybe_null(rng, _day_from_seed(start + 3), 0.3),
                )
            )
        rows += [rows[1]] * 40
    return rows


def _generate_rates(rng: Random, bad_keys: bool) -> list[tuple]:
    rate_values = ["0.5", "0.49999999", "57.60020001", "68.8668", "1", "0", None]
    rows = [
        (None, "3", _day_from_seed(-5), _day_from_seed(50)),
        (7, "4", None, _day_from_seed(50)),
        (7, "9", date(18, 1, 1), date(18, 1, 2)),
    ]
    rows.append((0, "2", date(9018, 1, 1), None))
    for currency in QUOTED_CURRENCIES:
        if currency != -3:
            rows.append(
                (
                    currency,
                    rng.choice(rate_values[:4]),
                    _day_from_seed(-2),
                    _day_from_seed(0),
                )
            )
        for start in rng.choices(range(3, 36), k=14):
            end = _maybe_null(rng, _day_from_seed(start + rng.randrange(-1, 4)), 0.2)
            rows.append((currency, rng.choice(rate_values), _day_from_seed(start), end))
    if bad_keys:
        rows += [(7, "5", _day_from_seed(0), _day_from_seed(1)), rows[-1]]
    return rows


def _generate_opening_balances(rng: Random, bad_keys: bool) -> list[tuple]:
    def make_row(day: date | None, account: int | None) -> tuple:
        balance = Decimal(rng.choice(AMOUNTS)) * rng.choice([1, 1, 1, -1])
        return (
            day,
            account,
            rng.choice([*QUOTED_CURRENCIES, 100, None]),
            _maybe_null(rng, balance, 0.1),
        )

    rows = [
        make_row(SEED_DATE, account)
        for account in KNOWN_ACCOUNTS[:-3] + IDLE_ACCOUNTS + UNKNOWN_ACCOUNTS[:1]
    ]
    rows += [
        make_row(_day_from_seed(offset), account)
        for offset in (-31, 5, 34, 60)
        for account in (HOT_ACCOUNT, 900)
    ]
    if bad_keys:
        rows += [
            make_row(None, 100),
            make_row(SEED_DATE, None),
            make_row(None, None),
            make_row(SEED_DATE, 101),
            rows[3],
        ]
    return rows


def _postings(rng: Random) -> list[tuple]:
    def pick_account() -> int:
        return HOT_ACCOUNT if rng.random() < 1 / 3 else rng.choice(KNOWN_ACCOUNTS)

    def pick_load_time(day: date) -> datetime:
        delay = timedelta(
            days=rng.choice([0] * 12 + [-1, 1, 3, 20]), minutes=5 * rng.randrange(12)
        )
        return (
            datetime.combine(day, time())
            + delay
            + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        )

    rows = []
    for _ in range(900):
        day, amount = _day_from_seed(rng.randrange(-1, 39)), Decimal(
            rng.choice(AMOUNTS)
        )
        fields = [
            day,
            pick_account(),
            pick_account(),
            amount,
            amount if rng.random() < 0.8 else Decimal(rng.choice(AMOUNTS)),
        ]
        loaded_at = pick_load_time(day)
        rows.append((*(_maybe_null(rng, value) for value in fields), loaded_at))
        if rng.random() < 0.1:
            reversal_loaded_at = loaded_at + rng.choice(
                [timedelta(), timedelta(hours=72), timedelta(hours=72, microseconds=1)]
            )
            reversal = (
                day + timedelta(days=rng.choice([0, 0, 2, -1])),
                *fields[1:3],
                -fields[3],
                -fields[4],
                reversal_loaded_at,
            )
            rows += [reversal] * rng.choice([1, 1, 3])
        if rng.random() < 0.05:
            rows += [rows[-1], (*rows[-1][:5], pick_load_time(day))]
    rows += [
        (
            _day_from_seed(17),
            HOT_ACCOUNT,
            100,
            "333333.33",
            "333333.33",
            pick_load_time(_day_from_seed(17)),
        )
    ] * 150
    for day in (
        date(18, 1, 16),
        date(2008, 1, 16),
        date(9018, 1, 16),
        _day_from_seed(10),
        _day_from_seed(11),
    ):
        rows.append(
            (
                day,
                IDLE_ACCOUNTS[day.day % 2],
                pick_account(),
                "7",
                "7",
                pick_load_time(_day_from_seed(16)),
            )
        )
    for offset in (3, 4, 20):
        rows.append(
            (
                _day_from_seed(offset),
                700,
                UNKNOWN_ACCOUNTS[0],
                "20",
                "20",
                pick_load_time(_day_from_seed(offset)),
            )
        )
        rows.append(
            (
                _day_from_seed(offset),
                pick_account(),
                700,
                "19",
                "19",
                pick_load_time(_day_from_seed(offset)),
            )
        )
    # Add a chain that forms its own connected component, an isolated account, and a timestamp in a DST gap.
    rows += [
        (
            _day_from_seed(12),
            account + 1,
            account,
            "1",
            "1",
            pick_load_time(_day_from_seed(12)),
        )
        for account in range(800, 806)
    ]
    rows.append(
        (
            _day_from_seed(16),
            UNKNOWN_ACCOUNTS[1],
            None,
            "1",
            "1",
            datetime(2018, 3, 11, 2, 30),
        )
    )
    rng.shuffle(rows)
    return rows


def _generate_load_log(rng: Random) -> list[tuple]:
    rows = []
    for offset in range(1, 10):
        start = datetime(2018, 3, 1, offset)
        rows += [
            (table_name, _day_from_seed(offset), "completed", start, start, 1, None)
            for table_name in (TURNOVER_TABLE, BALANCE_TABLE)
        ]
    for _ in range(150):
        day = _day_from_seed(rng.randrange(1, 38))
        start = datetime.combine(
            day + timedelta(days=rng.choice([0, 1, 25])), time(0, 30)
        )
        end = start + timedelta(
            seconds=rng.randrange(100_000), microseconds=rng.randrange(10**6)
        )
        table_name = rng.choice(
            [TURNOVER_TABLE, BALANCE_TABLE, BALANCE_TABLE.upper(), "postings"]
        )
        status = rng.choice(
            ["completed"] * 4 + ["error", "error", "started", "Completed"]
        )
        row_count = _maybe_null(rng, rng.randrange(99), 0.2)
        message = _maybe_null(rng, f'"failed"\non {day}', 0.3)
        rows.append(
            (
                table_name,
                _maybe_null(rng, day),
                status,
                start,
                _maybe_null(rng, end, 0.2),
                row_count,
                message,
            )
        )
    return [(3 * index, *row) for index, row in enumerate(rows)]


def _generate_posting_lines(rng: Random) -> list[tuple]:
    # These lines are synthetic test data, and many are intentionally malformed.
    dates = ["2018-02-08", "09.02.2018", " 2016-02-29 ", ""] * 6
    dates += [
        "2018-02-30",
        "2018-2-8",
        "8.2.2018",
        "0000-01-01",
        "2018-02-08T00",
        "\t2018-02-08",
        "OPER_date",
    ]
    accounts = ["1", "007", "9" * 18, ""] * 8 + [
        "9" * 19,
        "-1",
        "+1",
        "1.0",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ]
    amounts = ["1", "-0,5", "9" * 15 + ".99999999", " 2.50", ""] * 8
    amounts += ["1.", ".5", "1e3", "9" * 16, "0.123456789", "1 000", "1\n", "1\r"]
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    lines = [
        None,
        "",
        "  ",
        "\r",
        "\r\r",
        bom,
        bom * 2,
        ";;;;",
        ";;;",
        ";" * 60_000,
        "oper_date",
        '"2018-02-08";;;;',
    ]
    lines += [
        f"{bom} Oper_Date \r",
        f" {bom}",
        "\r ",
        "oper_date\r;",
        "oper_date\n",
        "oper_dates;;;;",
    ]
    for _ in range(400):
        fields = [
            rng.choice(candidates)
            for candidates in (dates, accounts, accounts, amounts, amounts)
        ]
        lines.append(
            rng.choice(["", "", bom])
            + ";".join(fields)
            + rng.choice(["", "", "", "\r", "\r", ";"])
        )
    return [
        (f"branch_{index % 3}.csv", index // 3 + 1, line)
        for index, line in enumerate(lines)
    ]


def _to_update_feed(rng: Random, changes: list[tuple]) -> list[tuple]:
    rows = [
        (index, *change, datetime(2018, 2, rng.randrange(1, 28)))
        for index, change in enumerate(changes)
    ]
    rows += rng.sample(rows, len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_account_updates(rng: Random, accounts: list[tuple]) -> list[tuple]:
    changes = []
    for account, _, _, start, _ in (
        rng.choices(accounts, k=90) + [(999, None, None, _day_from_seed(3), None)] * 3
    ):
        start = start and start + timedelta(days=rng.choice([0, 0, 1, 5]))
        changes.append(
            _generate_account_version(
                rng,
                account,
                start,
                rng.choice([None, date.max, _day_from_seed(-90), _day_from_seed(20)]),
            )
        )
    return _to_update_feed(rng, changes)


def _generate_rate_updates(rng: Random, rates: list[tuple]) -> list[tuple]:
    changes = [
        (0, "11", _day_from_seed(-2), _day_from_seed(0)),
        (None, "2", _day_from_seed(4), None),
        (7, "2", None, None),
    ]
    for currency, _, start, end in rng.choices(rates[-30:], k=8) * 2:
        changes.append(
            (
                currency,
                rng.choice(["3.3", "1", None]),
                start + timedelta(rng.randrange(1, 3)),
                end,
            )
        )
    changes += [(currency, "6", start, end) for currency, _, start, end in rates[-6:-3]]
    return _to_update_feed(rng, changes)
