"""Maintain the latest state of account versions from a change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.operators.history import ACCOUNT_VERSION_KEY, get_latest_updates
from daybook.sources.revised_table import MergeOnReadTable
from daybook.sources.schemas import DAY, LONG, TEXT, build_schema
from daybook.streaming.feeds import start

LATEST_VERSIONS = build_schema(
    start_year=DAY,
    account_rk=LONG,
    data_actual_date=DAY,
    update_id=LONG,
    currency_rk=LONG,
    char_type=TEXT,
    data_actual_end_date=DAY,
)


class LatestVersionStore:
    """Stores the update with the highest id for each account and start date under ``root``.

    Keeping the highest id is order-independent and idempotent, so each batch only appends its
    own latest updates without reading existing state. The table is partitioned by start year,
    so compaction rarely rewrites old history.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        key_cols = ["start_year", *ACCOUNT_VERSION_KEY]
        self._versions = MergeOnReadTable(
            spark,
            f"{root}/versions",
            LATEST_VERSIONS,
            "start_year",
            ["account_rk"],
            key_cols,
            newest_by="update_id",
        ).create()

    def start(
        self, updates_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume applying a stream of account updates."""
        keyed_df = updates_df.dropna(subset=ACCOUNT_VERSION_KEY).withColumn(
            "start_year", F.trunc("data_actual_date", "year")
        )
        return start(
            keyed_df.select(*LATEST_VERSIONS.names),
            self._upsert,
            f"{self._root}/checkpoint",
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the latest state of every account version that has been updated."""
        return self._versions.read().drop("start_year")

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        self._versions.revise(
            get_latest_updates(updates_df, ACCOUNT_VERSION_KEY).withColumn(
                "removed", F.lit(False)
            )
        )
