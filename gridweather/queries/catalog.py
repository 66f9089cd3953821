"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridweather.queries import (
    energy,
    loads,
    marts,
    models,
    profiles,
    quality,
    raw,
    stations,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        raw,
        loads,
        marts,
        profiles,
        quality,
        energy,
        stations,
        models,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
