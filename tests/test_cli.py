from argparse import Namespace

import pytest

from daybook import Warehouse
from daybook.cli import STORED_REPORTS, RunContext, main
from daybook.plans.landing import LineIngestor
from daybook.plans.marts import Marts
from daybook.sources import schemas
from tests import golden
from tests.results import assert_rows, collect_rows
from tests.tables import jan, table, write_parquet, write_sources

PERIOD_ARGS = ["--first", "2018-01-01", "--last", "2018-01-04"]
SEED_ARGS = ["--seed-date", "2017-12-31"]
TIMESTAMPED_POSTINGS = [(*posting, "2018-01-05 00:00") for posting in golden.POSTINGS]


def run_cli(*args):
    assert main([str(arg) for arg in args]) == 0


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    tables = {
        "postings": TIMESTAMPED_POSTINGS,
        "accounts": golden.ACCOUNTS,
        "rates": golden.RATES,
        "opening": golden.OPENING,
    }
    return write_sources(tmp_path_factory.mktemp("sources"), tables)


@pytest.fixture(scope="module")
def loaded(spark, sources, tmp_path_factory):
    root = tmp_path_factory.mktemp("warehouse")
    run_cli(
        "month", "--sources", sources, "--warehouse", root, *SEED_ARGS, *PERIOD_ARGS
    )
    return Warehouse(spark, str(root))


def test_month_builds_marts_and_resume_refresh_and_restate_are_noops(sources, loaded):
    options = ["--sources", sources, "--warehouse", loaded.root, *PERIOD_ARGS]
    run_cli("month", *options, *SEED_ARGS, "--resume")
    run_cli("refresh", *options)
    run_cli("restate", *options, "--closed-at", "2018-02-01")
    assert_rows(loaded.turnover.read(), golden.TURNOVER)
    assert_rows(loaded.balance.read(), golden.BALANCE)
    assert loaded.log.last_id() == 8


def test_results_are_printed_or_written(spark, loaded, tmp_path, capsys):
    run_cli("statement", "--warehouse", loaded.root, "--account", 3)
    assert "11.00000001" in capsys.readouterr().out
    run_cli("log", "--warehouse", loaded.root)
    assert capsys.readouterr().out.count("completed") == 8
    run_cli("listing", "--warehouse", loaded.root, "--output", tmp_path / "listing")
    assert_rows(
        spark.read.parquet(str(tmp_path / "listing")).drop("line_no"), golden.BALANCE
    )


@pytest.mark.parametrize("name", STORED_REPORTS)
def test_report_from_stored_marts_matches_report_from_sources(
    spark, sources, loaded, name, tmp_path
):
    run_cli(
        "report",
        name,
        "--sources",
        sources,
        "--warehouse",
        loaded.root,
        *PERIOD_ARGS,
        "--output",
        tmp_path / "report",
    )
    context = RunContext(
        spark,
        Namespace(
            sources=sources, table=[], format="parquet", first=jan(1), last=jan(4)
        ),
    )
    context.marts = Marts.from_folder(spark, sources, golden.PERIOD)
    assert_rows(
        spark.read.parquet(str(tmp_path / "report")), STORED_REPORTS[name](context)
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_individual_steps_read_non_parquet_formats_and_catalog_tables(
    spark, warehouse, tmp_path, file_format
):
    ledger = golden.ledger(spark)
    for name, df in {
        "postings": ledger.postings,
        "accounts": ledger.accounts,
        "rates": ledger.rates,
    }.items():
        df.write.option("header", True).save(
            str(tmp_path / f"{name}.{file_format}"), file_format
        )
    golden.make_opening_df(spark).createOrReplaceTempView("snapshot")
    options = [
        "--sources",
        tmp_path,
        "--format",
        file_format,
        "--table",
        "opening=snapshot",
    ]
    for step, date_args in (
        ("seed", SEED_ARGS),
        ("turnover", PERIOD_ARGS),
        ("balances", PERIOD_ARGS),
    ):
        run_cli(step, *options, "--warehouse", warehouse.root, *date_args)
    run_cli("withdraw", "--warehouse", warehouse.root, "--first", "2018-01-04")
    assert_rows(
        warehouse.balance.read(), [row for row in golden.BALANCE if row[0] != jan(4)]
    )


def test_deliver_adds_file_to_stored_sources_and_loads_both_marts(
    sources, warehouse, tmp_path
):
    (tmp_path / "late.csv").write_text("04.01.2018;2;;50;\n")
    options = [
        "--last",
        "2018-01-04",
        "--delivery",
        "monday",
        "--files",
        tmp_path / "late.csv",
    ]
    run_cli(
        "deliver",
        "--sources",
        sources,
        "--warehouse",
        warehouse.root,
        *SEED_ARGS,
        *options,
    )
    unchanged_rows = [row for row in golden.BALANCE if row[:2] != (jan(4), 2)]
    assert_rows(warehouse.balance.read(), [*unchanged_rows, (jan(4), 2, 1250, 1250)])


def test_follow_seeds_and_builds_marts_from_feed_despite_existing_log_entries(
    sources, warehouse, tmp_path
):
    warehouse.log.start({"dm_account_turnover_f": [jan(1)]})
    write_parquet(
        tmp_path / "feed" / "first.parquet", schemas.POSTINGS, TIMESTAMPED_POSTINGS
    )
    run_cli(
        "follow",
        "--sources",
        sources,
        "--feed",
        tmp_path / "feed",
        "--warehouse",
        warehouse.root,
        *PERIOD_ARGS,
    )
    assert_rows(warehouse.balance.read(), golden.BALANCE)


def test_ingest_reads_text_files(spark, tmp_path):
    # Synthetic input file; the last line is intentionally malformed.
    (tmp_path / "branch.csv").write_text(
        "oper_date;c;d;ca;da\r\n2018-02-08;1;2;3;4\r\nnonsense\r\n"
    )
    run_cli("ingest", "--files", tmp_path / "branch.csv", "--into", tmp_path / "intake")
    ingestor = LineIngestor(spark, str(tmp_path / "intake"))
    assert_rows(ingestor.postings.read().select("line_no", "debet_amount"), [(2, 4)])
    assert_rows(ingestor.malformed(), [("branch.csv", 3, "nonsense\r", "field_count")])


def test_failed_load_returns_exit_code_one_and_prints_error(
    broken_bank, warehouse, capsys
):
    options = [
        "--sources",
        broken_bank,
        "--warehouse",
        warehouse.root,
        "--first",
        "2018-01-01",
        "--last",
        "2018-01-31",
    ]
    assert main(["load", *options]) == 1
    assert "null or repeated keys" in capsys.readouterr().err
    run_cli("load", *options, "--quarantine")
    run_cli("quarantined", "--warehouse", warehouse.root)
    assert "repeated_key" in capsys.readouterr().out


def test_missing_paths_are_reported_and_read_does_not_create_warehouse(
    warehouse, tmp_path, capsys
):
    missing_path = tmp_path / "typo"
    assert main(["listing", "--warehouse", str(missing_path)]) == 1
    assert "no warehouse" in capsys.readouterr().err and not missing_path.exists()
    assert (
        main(
            [
                "load",
                "--sources",
                str(missing_path),
                "--warehouse",
                warehouse.root,
                *PERIOD_ARGS,
            ]
        )
        == 1
    )
    assert "postings.parquet does not exist" in capsys.readouterr().err


def test_landed_postings_are_loaded_and_late_batch_merge_is_idempotent(
    sources, warehouse, tmp_path
):
    on_time_dir = write_sources(
        tmp_path / "timely", {"postings": TIMESTAMPED_POSTINGS[3:]}
    )
    run_cli("land", "--sources", on_time_dir, "--into", tmp_path / "landed")
    write_parquet(tmp_path / "late.parquet", schemas.POSTINGS, TIMESTAMPED_POSTINGS[:3])
    options = ["--sources", sources, "--warehouse", warehouse.root, *PERIOD_ARGS]
    run_cli(
        "month",
        *options,
        *SEED_ARGS,
        "--table",
        f"postings=parquet.`{tmp_path / 'landed'}`",
    )
    for _ in range(2):
        run_cli(
            "merge",
            *options,
            "--postings",
            tmp_path / "late.parquet",
            "--batch",
            "late",
        )
    assert_rows(warehouse.turnover.read(), golden.TURNOVER)
    assert_rows(warehouse.balance.read(), golden.BALANCE)


def test_registered_marts_are_queryable_and_reregistering_drops_withdrawn_days(
    spark, warehouse
):
    warehouse.balance.append(table(spark, schemas.BALANCE, golden.BALANCE))
    query = "SELECT balance_out FROM dm.dm_account_balance_f WHERE account_rk = 6 ORDER BY on_date"
    run_cli("register", "--warehouse", warehouse.root, "--database", "dm")
    assert collect_rows(spark.sql(query)) == [(120,), (140,)]
    run_cli("withdraw", "--warehouse", warehouse.root, "--first", "2018-01-02")
    run_cli("register", "--warehouse", warehouse.root, "--database", "dm")
    assert collect_rows(spark.sql(query)) == [(140,)]


def test_query_accepts_date_and_account_overrides(spark, sources, tmp_path, capsys):
    run_cli(
        "query",
        "account_statement",
        "--sources",
        sources,
        *PERIOD_ARGS,
        "--account",
        1,
        "--output",
        tmp_path / "result",
    )
    assert_rows(spark.read.parquet(str(tmp_path / "result")), golden.BALANCE[:5])
    assert (
        main(["query", "posting_lateness", "--sources", sources, "--day", "2018-01-01"])
        == 1
    )
    assert "takes no day" in capsys.readouterr().err


def test_check_lists_keys_that_would_fail_the_load(spark, broken_bank, capsys):
    run_cli("check", "--sources", broken_bank, *SEED_ARGS, *PERIOD_ARGS)
    assert "|seed" in capsys.readouterr().out
