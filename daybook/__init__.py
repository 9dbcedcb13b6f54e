"""Daily turnover and balance marts for a double-entry ledger, built with Spark."""

from daybook.period import Period
from daybook.sources.ledger import Ledger, read_source
from daybook.sources.warehouse import Warehouse

__all__ = ["Ledger", "Period", "Warehouse", "read_source"]
