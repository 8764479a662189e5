"""Helpers for naming temporary columns and binding intermediate expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, transform


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row however often it is used."""
    return transform(array(value), func)[0]
