"""Receipts for ingested batches, used to prevent duplicate loads and overwrites."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.day_table import Day
from daybook.sources.folders import list_dir, read_text, write_text
from daybook.sources.publication import WriteTransaction


class LoadRejectedError(ValueError):
    """Something was offered under a name that is unusable, or that already stands for other content."""


class ContentDigest(NamedTuple):
    """An order-independent, duplicate-sensitive checksum of rows, and the business days they cover."""

    checksum: str
    days: set[Day]

    @staticmethod
    def of(df: DataFrame) -> ContentDigest:
        """Compute the digest of a DataFrame in a single scan."""
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        hash_inputs = [
            column for name in df.columns for column in (F.isnull(name), F.col(name))
        ]
        hash_sums = (
            F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(38,0)"))
            for seed in (1, 2)
        )
        day_col = (
            F.col("oper_date")
            if "oper_date" in df.columns
            else F.lit(None).cast("date")
        )
        daily_stats = df.groupBy(day_col).agg(F.count("*"), *hash_sums).collect()
        row_count, hash1, hash2 = (
            sum(int(row[index]) for row in daily_stats) % 2**64 for index in (1, 2, 3)
        )
        return ContentDigest(
            f"{row_count}-{hash1:016x}{hash2:016x}", {row[0] for row in daily_stats}
        )


class LoadReceipt(NamedTuple):
    """A batch's name, the checksum of each of its tables, and the days of the postings it added."""

    name: str
    checksums: dict[str, str]
    days: set[date]


@dataclass(frozen=True)
class ReceiptStore:
    """A directory with one small JSON file per batch, numbered from 0 in arrival order."""

    spark: SparkSession
    path: str

    def __len__(self) -> int:
        return len(self._files())

    def has(self, name: str, checksums: Mapping[str, str]) -> bool:
        """Whether this content was taken in under this name. Raises ``RefusedError`` if other content was."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name, re.ASCII):
            raise LoadRejectedError(
                f"a batch name takes only letters, digits, '_', '.' and '-', not {name!r}"
            )
        existing = self.get(name)
        if existing is not None and existing.checksums != checksums:
            raise LoadRejectedError(
                f"{name!r} was taken in with other content; send the correction under a new name"
            )
        return existing is not None

    def get(self, name: str) -> LoadReceipt | None:
        """Return the receipt for the named batch, or None if there is none."""
        return next(
            (
                self._read(file_name)
                for file_name in self._files()
                if file_name.endswith(f"={name}.json")
            ),
            None,
        )

    def names(self) -> set[str]:
        """Return all batch names, using a single directory listing."""
        return {
            file_name.partition("=")[2].removesuffix(".json")
            for file_name in self._files()
        }

    def add(
        self,
        transaction: WriteTransaction,
        name: str,
        checksums: Mapping[str, str],
        days: Collection[Day],
    ) -> None:
        """Stage a receipt in the same transaction that writes the batch."""
        payload = {
            "name": name,
            "checksums": checksums,
            "days": sorted(str(day) for day in days if day is not None),
        }
        write_text(
            self.spark,
            f"{transaction.additions(self.path)}/{len(self):09}={name}.json",
            json.dumps(payload),
        )

    def read(self, offset: int = 0) -> list[LoadReceipt]:
        """Return the receipts in arrival order, starting at ``offset``."""
        return [self._read(file_name) for file_name in self._files()[offset:]]

    def _files(self) -> list[str]:
        return sorted(list_dir(self.spark, self.path))

    def _read(self, file_name: str) -> LoadReceipt:
        payload = json.loads(read_text(self.spark, f"{self.path}/{file_name}"))
        return LoadReceipt(
            payload["name"],
            payload["checksums"],
            set(map(date.fromisoformat, payload["days"])),
        )
