"""Predefined queries: functions that take `(spark, data_dir)` and run an operator or job on a directory of tables.

Queries use the settings in `tradelens.defaults` and never modify `data_dir`. Job output goes to a new subdirectory of
the shared checkpoint directory; to keep it, run the job from `tradelens.plans` or the command line with a target.

Queries that can be expressed in SQL have an accompanying `<NAME>_SQL` constant with a simple reference implementation
in DuckDB's dialect. The tests compare each query's output with that reference.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
