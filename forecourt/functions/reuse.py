"""Helpers that avoid re-evaluating expressions per row and rebuilding them per query plan."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, however many downstream filters and columns use it.

    Catalyst inlines a projected expression into every filter on it, so a parsed price with two
    bounds would be parsed three times. It cannot push the filter below a generator, and exploding
    a single-element array leaves rows unchanged. Use directly in ``select`` or ``withColumn``.
    """
    return explode(array(expr))


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize a function that builds an expression from column names and constants.

    Each expression node costs several JVM calls, which adds up in short jobs and in streams.
    Expressions are bound to one JVM, so they are cached per SparkContext.
    """

    @lru_cache(maxsize=256)
    def build_cached(_context: SparkContext, *args, **kwargs) -> Column:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        if any(isinstance(value, Column) for value in (*args, *kwargs.values())):
            return build(*args, **kwargs)
        return build_cached(SparkContext._active_spark_context, *args, **kwargs)

    return wrapper
