"""Incremental mart updates from streaming postings, including late data. Only one stream per warehouse is supported."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daybook.period import Period
from daybook.plans.loads import resume_balances
from daybook.plans.merges import finalize_merges, merge_postings
from daybook.sources.ledger import Ledger
from daybook.sources.warehouse import Warehouse
from daybook.streaming.feeds import start


@dataclass(frozen=True)
class MartStream:
    """A running query that incrementally updates the marts. Each batch writes and logs only its changes."""

    query: StreamingQuery
    warehouse: Warehouse

    def awaitTermination(self) -> None:
        """Wait until the feed is drained or the query is stopped, then compact the marts.

        Raises ``LoadError`` if an amount is still 10^15 or more. Until then, such amounts are quarantined.
        """
        self.query.awaitTermination()
        finalize_merges(self.warehouse)


def maintain_turnover(
    warehouse: Warehouse, ledger: Ledger, trigger_interval: str | None = None
) -> MartStream:
    """Merge each batch of the ledger's streaming postings into the turnover mart, regardless of posting date.

    Rows whose debit and credit totals return to 0 are deleted, and rows with a duplicate key are quarantined.
    """

    def merge_batch(postings: DataFrame, batch_id: int) -> None:
        merge_postings(
            warehouse,
            replace(ledger, postings=postings),
            f"stream-{batch_id}",
            final=False,
        )

    return MartStream(
        start(
            ledger.postings, merge_batch, _checkpoint_path(warehouse), trigger_interval
        ),
        warehouse,
    )


def maintain_balances(
    warehouse: Warehouse,
    ledger: Ledger,
    opening_df: DataFrame,
    period: Period,
    trigger_interval: str | None = None,
) -> MartStream:
    """Incrementally update both marts for ``period``, propagating backdated postings to all later days.

    On the first start, opening balances are rolled forward through the period using the stored turnover. Each
    batch then corrects the balances of the accounts it affects. Rows with invalid keys are quarantined.
    """
    resume_balances(warehouse, ledger, opening_df, period.eve, period, quarantine=True)

    def merge_batch(postings: DataFrame, batch_id: int) -> None:
        merge_postings(
            warehouse,
            replace(ledger, postings=postings),
            f"stream-{batch_id}",
            period,
            final=False,
        )

    return MartStream(
        start(
            ledger.postings, merge_batch, _checkpoint_path(warehouse), trigger_interval
        ),
        warehouse,
    )


def _checkpoint_path(warehouse: Warehouse) -> str:
    # Store the checkpoint inside the warehouse so that batch IDs stay in sync with the marts.
    return f"{warehouse.root}/stream_checkpoint"
