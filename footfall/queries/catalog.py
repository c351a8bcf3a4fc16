"""Registry of queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.queries import (
    demand,
    features,
    feed,
    models,
    monitoring,
    predictions,
    readings,
    streams,
    trials,
)

QUERY_MODULES = (
    feed,
    readings,
    features,
    models,
    trials,
    predictions,
    monitoring,
    demand,
    streams,
)
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
