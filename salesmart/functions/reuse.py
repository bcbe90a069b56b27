"""Memoization of column expressions, which take several JVM calls per node to build."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder by its arguments, for the lifetime of the SparkContext.

    Expressions hold no data. Caching them saves about a third of a second per query or streaming micro-batch.
    """
    cached_build = lru_cache(lambda context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
