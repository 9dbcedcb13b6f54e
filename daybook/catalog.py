"""All ready-made queries by name. Each takes a session and the folder of the sources."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybook.controls import queries as controls
from daybook.graph import queries as graph
from daybook.models import queries as models
from daybook.plans import queries as plans
from daybook.plans import workings
from daybook.reports import queries as reports
from daybook.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, workings, controls, reports, graph, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
