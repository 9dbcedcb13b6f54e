"""The source tables of the ledger."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import timestamp_ntz_lit
from daybook.sources.schemas import (
    ACCOUNTS,
    POSTING_BODY,
    POSTINGS,
    RATES,
    SOURCE_SCHEMAS,
    conform_to_schema,
)


def get_source_path(data_dir: str, name: str) -> str:
    """Return the path of the named source, which is a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source and conform it to its fixed schema, failing on a missing column."""
    return conform_to_schema(
        spark.read.parquet(get_source_path(data_dir, name)), SOURCE_SCHEMAS[name]
    )


@dataclass(frozen=True)
class Ledger:
    """Postings together with the account versions and exchange rates needed to value them."""

    postings: DataFrame
    accounts: DataFrame
    rates: DataFrame

    @classmethod
    def of(cls, postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> Ledger:
        """Conform DataFrames from any Spark source to the fixed schemas. The loads do not require ``loaded_at``."""
        posting_schema = (
            POSTINGS
            if "loaded_at" in map(str.lower, postings.columns)
            else POSTING_BODY
        )
        return cls(
            conform_to_schema(postings, posting_schema),
            conform_to_schema(accounts, ACCOUNTS),
            conform_to_schema(rates, RATES),
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Ledger:
        """Read the postings, accounts and rates from ``data_dir``."""
        return cls(
            *(
                read_source(spark, data_dir, name)
                for name in ("postings", "accounts", "rates")
            )
        )

    def where(self, condition: Column) -> Ledger:
        """Return a ledger with its postings filtered by ``condition``."""
        return replace(self, postings=self.postings.where(condition))

    def known_at(self, cutoff: datetime) -> Ledger:
        """Return a ledger with only the postings loaded before ``cutoff``."""
        return self.where(F.col("loaded_at") < timestamp_ntz_lit(cutoff))
