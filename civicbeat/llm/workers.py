"""Objects that live as long as a Python worker."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class ByValue:
    """Arrives as the function it was made from, with all code of this library that it needs."""

    def __init__(self, function: Callable):
        self.data = cloudpickle.dumps(function)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self.data,)


def per_worker(spark: SparkSession, make: Callable, *args: Any) -> Broadcast:
    """Broadcast ``make(*args)``, to be had in tasks by ``.value()``; ``args`` must have a bounded size.

    It is made on first use in each Python worker, then kept for the worker's later tasks.
    """
    made: list = []

    def get() -> Any:
        if not made:
            made.append(make(*args))
        return made[0]

    return spark.sparkContext.broadcast(ByValue(get))
