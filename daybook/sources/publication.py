"""Transactional writes across multiple Parquet tables.

Spark commits each table write separately, but a job must update both marts, their quarantines and its log together.
New directories are therefore written to a staging area and then renamed into place. Replaced directories are also
renamed, never copied, so a rollback costs no more than a commit. All renames are recorded in a manifest up front:
if one fails they are rolled back, and if the process is killed the next job completes the rest.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from daybook.scratch import ScratchSpace
from daybook.sources.day_table import Day, DayPartitionedTable
from daybook.sources.folders import list_dir, exists, move, read_text, write_text

# Spark, like other engines, skips directories whose names start with an underscore.
_STAGED, _PENDING, _SUPERSEDED = (
    f"/_publications/{name}" for name in ("staged", "pending", "superseded")
)

# Paths are relative to the root, so a pending commit can also be recovered in a copy of that directory.
Move = tuple[str, str]
ProgressCallback = Callable[[str], object]


class WriteTransaction:
    """An all-or-nothing set of writes to tables under ``root``, committed when the ``with`` block exits.

    Tables are unchanged inside the block, so new rows may be computed from them. ``on_published`` is called with
    each table's path once it is updated. Replaced directories are retained under ``_publications/superseded``, where
    only an earlier ``Snapshot`` reads them; expiring them is left to the storage lifecycle policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_published: ProgressCallback | None = None,
    ) -> None:
        self._spark = spark
        self._root = root
        self._on_published = on_published
        self._name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        self._staging = create_staging_dir(spark, root)
        self._changes: dict[str, dict[str, str | None]] = {}
        self._additions: dict[str, str] = {}

    def replace(
        self, table: DayPartitionedTable, rows: DataFrame | None, days: Collection[Day]
    ) -> None:
        """Stage an overwrite of the partitions present in ``rows``, clearing any of ``days`` that have no new rows."""
        changes = self._changes.setdefault(table.path, {})
        changes.update(dict.fromkeys(map(table.folder, days)))
        if rows is not None:
            staging_table = table.at(self._aside(table.path))
            staging_table.replace(rows)
            changes.update(
                {
                    table.folder(day): staging_table.folder(day)
                    for day in staging_table.days()
                }
            )

    def additions(self, path: str) -> str:
        """Return a staging path whose contents are added to the directory at ``path`` on commit."""
        self._changes.setdefault(path, {})
        return self._additions.setdefault(path, self._aside(path))

    def additions_to(self, table: DayPartitionedTable) -> DayPartitionedTable:
        """Return an empty staging table whose rows are appended to ``table`` on commit."""
        return table.at(self.additions(table.path))

    def __enter__(self) -> Self:
        recover_pending_commits(self._spark, self._root)
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        try:
            if exc_type is None and self._changes:
                self._publish()
        finally:
            if self._name not in stopped(self._spark, self._root):
                self._staging.close()

    def _aside(self, path: str) -> str:
        return self._staging.new_path() + self._relative(path)

    def _relative(self, path: str) -> str:
        if not f"{path}/".startswith(f"{self._root}/"):
            raise ValueError(f"{path} does not lie under {self._root}")
        return path.removeprefix(self._root)

    def _publish(self) -> None:
        moves_by_table = {path: list(self._moves(path)) for path in self._changes}
        moves = [
            table_move
            for table_moves in moves_by_table.values()
            for table_move in table_moves
        ]
        staged_manifest = self._staging.new_path()
        write_text(self._spark, staged_manifest, json.dumps(moves))
        move(self._spark, staged_manifest, f"{self._root}{_PENDING}/{self._name}")
        try:
            for path, table_moves in moves_by_table.items():
                _make(self._spark, self._root, table_moves)
                if self._on_published is not None:
                    self._on_published(path)
            _archive_manifest(self._spark, self._root, self._name)
        except Exception:
            _make(
                self._spark,
                self._root,
                [(target, source) for source, target in reversed(moves)],
            )
            _archive_manifest(self._spark, self._root, self._name)
            raise

    def _moves(self, table: str) -> Iterator[Move]:
        for path, staged_path in self._changes[table].items():
            if exists(self._spark, path):
                yield self._relative(
                    path
                ), f"{_SUPERSEDED}/{self._name}{self._relative(path)}"
            if staged_path is not None:
                yield self._relative(staged_path), self._relative(path)
        if table in self._additions and exists(self._spark, self._additions[table]):
            yield from self._added(self._additions[table], table)

    def _added(self, staged_path: str, path: str) -> Iterator[Move]:
        if exists(self._spark, path):
            for name in sorted(set(list_dir(self._spark, staged_path)) - {"_SUCCESS"}):
                yield from self._added(f"{staged_path}/{name}", f"{path}/{name}")
        else:
            yield self._relative(staged_path), self._relative(path)


def create_staging_dir(spark: SparkSession, root: str) -> ScratchSpace:
    """Create a directory hidden from readers, from which files can be renamed into the tables under ``root``."""
    return ScratchSpace(spark, inside=root + _STAGED)


def stopped(spark: SparkSession, root: str) -> list[str]:
    """Return the names of the commits under ``root`` that have started but not finished."""
    return list_dir(spark, root + _PENDING)


def superseded(spark: SparkSession, root: str) -> set[str]:
    """For each publication that replaced anything, the folder that holds it, laid out like ``root``."""
    return {
        f"{root}{_SUPERSEDED}/{name}"
        for name in list_dir(spark, root + _SUPERSEDED)
        if not name.endswith(".json")
    }


def recover_pending_commits(spark: SparkSession, root: str) -> None:
    """Complete the renames left by a killed job. Every job that writes under ``root`` does this before reading."""
    for name in stopped(spark, root):
        _make(spark, root, json.loads(read_text(spark, f"{root}{_PENDING}/{name}")))
        _archive_manifest(spark, root, name)


def _make(spark: SparkSession, root: str, moves: Iterable[Move]) -> None:
    """Apply the moves in order, skipping those already applied."""
    for source, target in moves:
        if exists(spark, root + source) and not exists(spark, root + target):
            move(spark, root + source, root + target)


def _archive_manifest(spark: SparkSession, root: str, name: str) -> None:
    move(spark, f"{root}{_PENDING}/{name}", f"{root}{_SUPERSEDED}/{name}.json")
