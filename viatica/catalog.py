"""Registry of predefined queries by name. Each takes a SparkSession and a directory of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viatica.changes import queries as changes
from viatica.layers import queries as layers
from viatica.learning import queries as learning
from viatica.plans import queries as plans
from viatica.quality import queries as quality
from viatica.reports import queries as reports
from viatica.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, layers, reports, quality, changes, streaming, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
