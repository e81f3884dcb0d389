"""Memoization of column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext

Arguments = ParamSpec("Arguments")
Expression = TypeVar("Expression")


def reusable(build: Callable[Arguments, Expression]) -> Callable[Arguments, Expression]:
    """Memoize the expressions that `build` returns, keyed by its arguments and the SparkContext.

    Every operator in an expression costs several Py4J calls, which can take longer in total than running a
    small query. Columns are immutable and hold no data, so they can be shared between plans.
    """

    @lru_cache(maxsize=256)
    def cached_build(
        _context: SparkContext, *args: Arguments.args, **kwargs: Arguments.kwargs
    ) -> Expression:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Expression:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
