"""Row frames for ordered windows. When the ordering has no ties, they are cheaper than the default range frame."""

from pyspark.sql import Window, WindowSpec


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return a frame over all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return a frame over all rows preceding the current row.

    To aggregate the following rows, reverse the sort order: Spark recomputes an unbounded following
    frame for every row.
    """
    return window.rowsBetween(Window.unboundedPreceding, -1)
