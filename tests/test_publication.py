"""Test that multi-table commits are atomic when the job fails or is killed at any step."""

import shutil
from itertools import count
from pathlib import Path

import pytest

from daybook.sources import publication
from daybook.sources.day_table import DayPartitionedTable
from daybook.sources.folders import move
from daybook.sources.publication import (
    WriteTransaction,
    recover_pending_commits,
    stopped,
)
from daybook.sources.receipts import ContentDigest
from daybook.sources.schemas import DAY, LONG, POSTINGS, build_schema
from tests.tables import jan, table

SAMPLE_SCHEMA = build_schema(on_date=DAY, value=LONG)
FILES_BEFORE_COMMIT = {
    "a/on_date=2018-01-01/old",
    "a/on_date=2018-01-02/old",
    "a/on_date=2018-01-09/old",
    "log/old",
}
FILES_AFTER_COMMIT = {
    "a/on_date=2018-01-01/new",
    "a/on_date=2018-01-03/new",
    "a/on_date=2018-01-09/old",
    "log/old",
    "log/new",
}


def touch(path):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).touch()


def files(root):
    relative_paths = (
        str(path.relative_to(root)) for path in root.rglob("*") if path.is_file()
    )
    return {path for path in relative_paths if not path.startswith("_")}


def run_transaction(spark, root):
    with WriteTransaction(spark, str(root)) as transaction:
        transaction.replace(
            DayPartitionedTable(spark, f"{root}/a", SAMPLE_SCHEMA),
            [jan(1), jan(3)],
            [jan(1), jan(2)],
        )
        touch(f"{transaction.additions(f'{root}/log')}/new")


@pytest.fixture
def attempt(spark, tmp_path, monkeypatch):
    """Return a function that commits empty files in a new directory with injected rename failures and returns (root, failed)."""
    monkeypatch.setattr(
        DayPartitionedTable,
        "replace",
        lambda self, days: [touch(f"{self.folder(day)}/new") for day in days],
    )

    def run_with_failures(failing_steps, error_type):
        root = tmp_path / str(failing_steps.start)
        call_counter = count()
        for path in FILES_BEFORE_COMMIT:
            touch(root / path)

        def flaky_move(*args):
            if next(call_counter) in failing_steps:
                raise error_type
            move(*args)

        with monkeypatch.context() as patch:
            patch.setattr(publication, "move", flaky_move)
            try:
                run_transaction(spark, root)
            except error_type:
                return root, True
        return root, False

    return run_with_failures


def test_rename_failure_at_any_step_rolls_back(spark, attempt):
    outcomes = [attempt(range(step, step + 1), OSError) for step in range(8)]
    assert [(failed, files(root)) for root, failed in outcomes] == [
        *[(True, FILES_BEFORE_COMMIT)] * 7,
        (False, FILES_AFTER_COMMIT),
    ]
    assert not any(
        stopped(spark, str(root)) or list(root.glob("_publications/staged/*"))
        for root, _ in outcomes
    )


@pytest.mark.parametrize("error", [SystemExit, OSError], ids=["killed", "storage gone"])
def test_commit_interrupted_at_any_step_is_recoverable_in_copied_directory(
    spark, attempt, error
):
    for step in range(7):
        root, _ = attempt(range(step, 99), error)
        copied_root = shutil.copytree(root, root.with_suffix(".copy"))
        for _ in range(2):
            recover_pending_commits(spark, str(copied_root))
            assert files(copied_root) == (
                FILES_AFTER_COMMIT if step else FILES_BEFORE_COMMIT
            )


def test_transaction_rejects_paths_outside_root(spark, tmp_path):
    with pytest.raises(ValueError, match="does not lie under"), WriteTransaction(
        spark, f"{tmp_path}/a"
    ) as transaction:
        transaction.additions(f"{tmp_path}/ab")


def test_checksum_ignores_row_order_but_reflects_duplicates_nulls_and_microseconds(
    spark,
):
    def compute_digest(*rows):
        return ContentDigest.of(table(spark, POSTINGS, rows))

    row_a = (jan(1), 1, None, 5, 5, "2018-01-05 00:00")
    row_b = (None, 1, 2, 5, 5, "2018-01-05 00:00")
    swapped_row = (jan(1), None, 1, *row_a[3:])
    later_row = (*row_a[:5], "2018-01-05 00:00:00.000001")
    assert compute_digest(row_a, row_b) == (
        compute_digest(row_b, row_a).checksum,
        {jan(1), None},
    )
    variants = [
        (),
        (row_a,),
        (row_a, row_a),
        (row_b, row_b),
        (swapped_row,),
        (later_row,),
    ]
    assert len({compute_digest(*rows).checksum for rows in variants}) == len(variants)
