"""Cache large expressions that a stream would otherwise rebuild for every micro-batch."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext


def built_once(build: Callable) -> Callable:
    """Memoize a column builder by its arguments and the SparkContext whose JVM owns the columns."""

    @lru_cache(maxsize=256)
    def build_cached(spark_context: SparkContext, *args):
        return build(*args)

    return wraps(build)(lambda *args: build_cached(SparkContext.getOrCreate(), *args))
