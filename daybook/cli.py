"""Command-line interface with one subcommand per job. A failed load prints its error and exits with status 1."""

import inspect
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from daybook.catalog import QUERIES
from daybook.controls import marts as mart_controls
from daybook.controls.sources import find_key_violations
from daybook.period import Period
from daybook.plans import balance_history, loads, merges, restatements
from daybook.plans.deliveries import Delivery, StoredSources, load_delivery
from daybook.plans.landing import LineIngestor, land_postings
from daybook.plans.marts import Marts
from daybook.plans.staging import LoadError
from daybook.reports import balances, positions, turnover
from daybook.session import build_session
from daybook.sources.files import FORMAT_OPTIONS, read_files, read_lines
from daybook.sources.folders import exists
from daybook.sources.ledger import Ledger
from daybook.sources.receipts import LoadRejectedError
from daybook.sources.schemas import SOURCE_SCHEMAS, SchemaError, conform_to_schema
from daybook.sources.warehouse import BALANCE_TABLE, IncompleteCommitError, Warehouse
from daybook.streaming.feeds import read_feed
from daybook.streaming.marts import maintain_balances


class UsageError(ValueError):
    """Raised when a source or warehouse cannot be found, or the query does not support an option."""


@dataclass
class RunContext:
    """The parsed options of one CLI invocation and the tables they refer to."""

    spark: SparkSession
    options: Namespace

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @cached_property
    def existing_warehouse(self) -> Warehouse:
        if not exists(self.spark, f"{self.options.warehouse}/{BALANCE_TABLE}"):
            raise UsageError(f"there is no warehouse in {self.options.warehouse}")
        return self.warehouse

    @cached_property
    def ledger(self) -> Ledger:
        return Ledger.of(*map(self._table, ("postings", "accounts", "rates")))

    @cached_property
    def marts(self) -> Marts:
        return Marts.stored(
            self.existing_warehouse, self.source("accounts"), self.period
        )

    @property
    def period(self) -> Period:
        return Period(self.options.first, self.options.last or self.options.first)

    def source(self, name: str) -> DataFrame:
        return conform_to_schema(self._table(name), SOURCE_SCHEMAS[name])

    def _table(self, name: str) -> DataFrame:
        catalog_tables = dict(self.options.table)
        if name in catalog_tables:
            return self.spark.table(catalog_tables[name])
        if self.options.sources is None:
            raise UsageError(f"give --sources or --table {name}=TABLE")
        path = f"{self.options.sources}/{name}.{self.options.format}"
        if not exists(self.spark, path):
            raise UsageError(f"{path} does not exist")
        return read_files(self.spark, path, self.options.format)


STORED_REPORTS: dict[str, Callable[[RunContext], DataFrame]] = {
    "carry-breaks": lambda run: mart_controls.carry_breaks(run.marts),
    "concentration": lambda run: positions.concentration(run.marts),
    "interest": lambda run: balances.accrued_interest(run.marts),
    "intervals": lambda run: balances.intervals(run.marts),
    "month-summary": lambda run: balances.month_summary(run.marts),
    "negative-episodes": lambda run: balances.negative_episodes(run.marts),
    "percentiles": lambda run: positions.compute_daily_percentiles(run.marts),
    "positions": lambda run: positions.compute_open_positions(
        run.marts, run.source("rates")
    ),
    "reconciliation": lambda run: mart_controls.reconcile_turnover(
        run.ledger.postings, run.marts.turnover, run.period
    ),
    "revaluation": lambda run: positions.revalue_balances(
        run.marts, run.source("rates")
    ),
    "rollforward-breaks": lambda run: mart_controls.find_rollforward_breaks(run.marts),
    "spikes": lambda run: turnover.detect_turnover_spikes(run.marts.turnover),
    "stranded-turnover": lambda run: mart_controls.stranded_turnover(run.marts),
    "top-accounts": lambda run: turnover.rank_daily_top_accounts(run.marts.turnover),
    "trial-balance": lambda run: positions.daily_trial_balance(run.marts),
}


def _run_check(run: RunContext) -> DataFrame:
    """List the null and repeated keys that would fail the seed or a load of the range."""
    return find_key_violations(
        run.ledger, run.source("opening"), run.options.seed_date, run.period
    )


def _run_seed(run: RunContext) -> None:
    """Seed the balance mart from the opening snapshot."""
    opening = run.source("opening")
    rates = run.source("rates")
    loads.seed_balances(
        run.warehouse,
        opening,
        rates,
        run.options.seed_date,
        quarantine=run.options.quarantine,
    )


def _run_turnover(run: RunContext) -> None:
    """Load the turnover mart for a day or date range."""
    loads.load_turnover(
        run.warehouse, run.ledger, run.period, quarantine=run.options.quarantine
    )


def _run_balances(run: RunContext) -> None:
    """Load the balance mart for a day or date range from the stored turnover."""
    loads.load_balances(
        run.warehouse,
        run.source("accounts"),
        run.period,
        quarantine=run.options.quarantine,
    )


def _run_load(run: RunContext) -> None:
    """Load both marts for a day or date range as a single unit."""
    loads.load_range(
        run.warehouse, run.ledger, run.period, quarantine=run.options.quarantine
    )


def _run_month(run: RunContext) -> None:
    """Seed the balances and load both marts for a date range, or resume an interrupted run."""
    job = loads.resume_month if run.options.resume else loads.load_month
    opening = run.source("opening")
    options = run.options
    job(
        run.warehouse,
        run.ledger,
        opening,
        options.seed_date,
        run.period,
        quarantine=options.quarantine,
    )


def _run_refresh(run: RunContext) -> None:
    """Reload the days that are missing, stale or withdrawn."""
    restatements.refresh_stale_days(
        run.warehouse, run.ledger, run.period, quarantine=run.options.quarantine
    )


def _run_restate(run: RunContext) -> DataFrame:
    """Restate a date range for postings that arrived after its close, and list the changed balances."""
    warehouse = run.existing_warehouse
    closed_at = run.options.closed_at
    quarantine = run.options.quarantine
    return restatements.restate_late_postings(
        warehouse, run.ledger, closed_at, run.period, quarantine=quarantine
    )


def _run_deliver(run: RunContext) -> None:
    """Ingest a delivery of postings, files, account updates and rates, restate the marts and load the new days."""
    options = run.options
    sources = StoredSources(run.spark, f"{options.warehouse}/sources")
    sources.start_from(run.ledger)
    paths = {
        name: getattr(options, name)
        for name in ("postings", "account_updates", "rate_updates")
    }
    inputs = {
        name: read_files(run.spark, path, options.format)
        for name, path in paths.items()
        if path
    }
    delivery = Delivery(
        options.delivery,
        posting_lines=options.files and read_lines(run.spark, options.files),
        **inputs,
    )
    load_delivery(
        run.warehouse,
        sources,
        delivery,
        run.source("opening"),
        options.seed_date,
        options.last,
    )


def _merge(run: RunContext) -> DataFrame:
    """Idempotently merge a batch of postings into both marts for a date range, and list the changed turnover."""
    options = run.options
    warehouse = run.existing_warehouse
    postings = read_files(run.spark, options.postings, options.format)
    batch = Ledger.of(postings, run.source("accounts"), run.source("rates"))
    return merges.merge_postings(
        warehouse, batch, options.batch, run.period, quarantine=options.quarantine
    ).changes


def _run_settle(run: RunContext) -> None:
    """Complete an interrupted commit and compact both marts."""
    merges.recover_and_compact(run.existing_warehouse)


def _run_history(run: RunContext) -> None:
    """Store every version of the daily balances in a date range, with its validity interval."""
    balance_history.load_balance_history(
        run.warehouse, run.ledger, run.source("opening"), run.period
    )


def _known(run: RunContext) -> DataFrame:
    """List the balances in a date range as known on a given date, or those restated since an earlier date."""
    options = run.options
    warehouse = run.existing_warehouse.require_settled()
    if options.since is None:
        return balance_history.read_balances_as_of(warehouse, options.on, run.period)
    return balance_history.find_restated_balances(
        warehouse, options.since, options.on, run.period
    )


def _run_withdraw(run: RunContext) -> None:
    """Delete a day or date range from both marts and log it as withdrawn."""
    loads.withdraw_days(run.existing_warehouse, run.period)


def _run_follow(run: RunContext) -> None:
    """Stream posting files from a directory to keep both marts up to date for a date range."""
    stream_ledger = Ledger(
        read_feed(run.spark, run.options.feed, "postings"),
        run.source("accounts"),
        run.source("rates"),
    )
    maintain_balances(
        run.warehouse,
        stream_ledger,
        run.source("opening"),
        run.period,
        run.options.every,
    ).awaitTermination()


def _run_ingest(run: RunContext) -> None:
    """Ingest text files of postings, quarantining malformed lines."""
    LineIngestor(run.spark, run.options.into).take_in(
        read_lines(run.spark, run.options.files)
    )


def _land(run: RunContext) -> None:
    """Append a delivery to the postings partitioned by business day, keeping earlier deliveries."""
    land_postings(
        run.source("postings"),
        run.options.into,
        run.options.delivery,
        replace=run.options.replace,
    )


def _run_register(run: RunContext) -> None:
    """Register the marts as tables in a catalog database, or refresh the existing tables."""
    run.existing_warehouse.register(run.options.database)


def _run_listing(run: RunContext) -> DataFrame:
    """List the whole balance mart, ordered by day and account."""
    return balances.build_numbered_listing(
        run.existing_warehouse.require_settled().balance.read()
    )


def _run_statement(run: RunContext) -> DataFrame:
    """List one account's balances by day."""
    return balances.get_account_statement(
        run.existing_warehouse.require_settled().balance.read(), run.options.account
    )


def _run_log(run: RunContext) -> DataFrame:
    """List the load log, latest first."""
    return run.existing_warehouse.log.read().orderBy("id", ascending=False)


def _run_quarantined(run: RunContext) -> DataFrame:
    """List the keys that loads have quarantined."""
    return run.existing_warehouse.quarantined()


def _run_report(run: RunContext) -> DataFrame:
    """Run a report or control on the stored marts."""
    return STORED_REPORTS[run.options.name](run)


def _run_query(run: RunContext) -> DataFrame:
    """Run a predefined query directly on a directory of Parquet sources."""
    query = QUERIES[run.options.name]
    options = run.options
    overrides = {
        "period": options.first and run.period,
        "day": options.day,
        "account_rk": options.account,
    }
    query_kwargs = {
        name: value for name, value in overrides.items() if value is not None
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise UsageError(f"{options.name} takes no {' or '.join(sorted(unsupported))}")
    return query(run.spark, options.sources, **query_kwargs)


def _parse_source_table(text: str) -> tuple[str, str]:
    name, _, table = text.partition("=")
    if name not in SOURCE_SCHEMAS or not table:
        raise ArgumentTypeError(
            f"expected SOURCE=TABLE with one of the sources {', '.join(SOURCE_SCHEMAS)}"
        )
    return name, table


def _build_parser() -> ArgumentParser:
    (
        source_args,
        warehouse_args,
        period_args,
        seed_args,
        quarantine_args,
        output_args,
    ) = (ArgumentParser(add_help=False) for _ in range(6))
    source_args.add_argument(
        "--sources",
        help="folder that holds postings.parquet, accounts.parquet and so on",
    )
    source_args.add_argument(
        "--format",
        choices=FORMAT_OPTIONS,
        default="parquet",
        help="format and suffix of those files",
    )
    source_args.add_argument(
        "--table",
        type=_parse_source_table,
        action="append",
        default=[],
        help="SOURCE=TABLE in the catalog",
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the marts and the load log"
    )
    period_args.add_argument(
        "--first",
        type=date.fromisoformat,
        required=True,
        help="first day, as yyyy-mm-dd",
    )
    period_args.add_argument(
        "--last", type=date.fromisoformat, help="last day; the first by default"
    )
    seed_args.add_argument(
        "--seed-date",
        type=date.fromisoformat,
        required=True,
        help="date of the opening snapshot",
    )
    quarantine_args.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad keys aside instead of failing",
    )
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--show", type=int, default=50, help="rows to print if there is no --output"
    )

    parser = ArgumentParser(
        prog="daybook",
        description="Daily turnover and balance marts for a double-entry ledger.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        job: Callable[[RunContext], DataFrame | None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    load_args = (source_args, warehouse_args, period_args, quarantine_args)
    add_command("check", _run_check, source_args, period_args, seed_args, output_args)
    add_command("month", _run_month, *load_args, seed_args).add_argument(
        "--resume", action="store_true", help="skip finished days"
    )
    add_command(
        "seed", _run_seed, source_args, warehouse_args, seed_args, quarantine_args
    )
    add_command("turnover", _run_turnover, *load_args)
    add_command("balances", _run_balances, *load_args)
    add_command("load", _run_load, *load_args)
    add_command("refresh", _run_refresh, *load_args)
    deliver_parser = add_command(
        "deliver", _run_deliver, source_args, warehouse_args, seed_args
    )
    deliver_parser.add_argument(
        "--last", type=date.fromisoformat, required=True, help="last day to load"
    )
    deliver_parser.add_argument(
        "--delivery",
        required=True,
        help="name under which exactly this content is taken in, once",
    )
    deliver_parser.add_argument("--files", help="text files of postings")
    for option in ("--postings", "--account-updates", "--rate-updates"):
        deliver_parser.add_argument(
            option, help="file or folder with this part of the delivery"
        )
    restate_parser = add_command("restate", _run_restate, *load_args, output_args)
    restate_parser.add_argument(
        "--closed-at",
        type=datetime.fromisoformat,
        required=True,
        help="time of the close",
    )
    merge_parser = add_command("merge", _merge, *load_args, output_args)
    merge_parser.add_argument(
        "--postings", required=True, help="file or folder with the batch"
    )
    merge_parser.add_argument(
        "--batch", required=True, help="name under which the batch is applied only once"
    )
    add_command("settle", _run_settle, warehouse_args)
    add_command("history", _run_history, source_args, warehouse_args, period_args)
    known_parser = add_command(
        "known", _known, warehouse_args, period_args, output_args
    )
    known_parser.add_argument(
        "--on",
        type=date.fromisoformat,
        required=True,
        help="day whose knowledge is wanted",
    )
    known_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="list only what has changed since this day",
    )
    add_command("withdraw", _run_withdraw, warehouse_args, period_args)
    follow_parser = add_command(
        "follow", _run_follow, source_args, warehouse_args, period_args
    )
    follow_parser.add_argument(
        "--feed", required=True, help="folder in which Parquet files of postings arrive"
    )
    follow_parser.add_argument(
        "--every", help="keep running, with a batch every '1 minute', say"
    )
    ingest_parser = add_command("ingest", _run_ingest)
    ingest_parser.add_argument(
        "--files", required=True, help="a text file, a folder or a pattern"
    )
    ingest_parser.add_argument(
        "--into",
        required=True,
        help="folder of the typed postings and the malformed lines",
    )
    land_parser = add_command("land", _land, source_args)
    land_parser.add_argument(
        "--into", required=True, help="folder of the landed postings"
    )
    land_parser.add_argument(
        "--delivery",
        help="name under which the postings are added only once; by default their checksum",
    )
    land_parser.add_argument(
        "--replace",
        action="store_true",
        help="drop the earlier postings of the delivered days",
    )
    add_command("register", _run_register, warehouse_args).add_argument(
        "--database", required=True
    )
    add_command("listing", _run_listing, warehouse_args, output_args)
    add_command("statement", _run_statement, warehouse_args, output_args).add_argument(
        "--account", type=int, required=True
    )
    add_command("log", _run_log, warehouse_args, output_args)
    add_command("quarantined", _run_quarantined, warehouse_args, output_args)
    add_command(
        "report", _run_report, source_args, warehouse_args, period_args, output_args
    ).add_argument("name", choices=STORED_REPORTS)
    query_parser = add_command("query", _run_query, output_args)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--sources", required=True, help="folder of the Parquet sources"
    )
    for option in ("--first", "--last", "--day"):
        query_parser.add_argument(
            option, type=date.fromisoformat, help="instead of the query's default"
        )
    query_parser.add_argument(
        "--account", type=int, help="instead of the query's default"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    try:
        result = options.job(RunContext(build_session(), options))
    except (
        LoadError,
        LoadRejectedError,
        SchemaError,
        IncompleteCommitError,
        UsageError,
    ) as error:
        print(f"daybook: {error}", file=sys.stderr)
        return 1
    if result is not None and options.output is not None:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.show, truncate=False)
    return 0
