"""Registry that maps query names to their functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierwise.queries import (
    feed,
    history,
    models,
    policy,
    preparation,
    quality,
    reporting,
    sales,
    scoring,
    streams,
    summaries,
)

QUERY_MODULES = (
    preparation,
    scoring,
    summaries,
    reporting,
    feed,
    quality,
    policy,
    history,
    sales,
    streams,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
