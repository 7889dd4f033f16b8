"""Kernels that process one bounded block of rows: a batch of texts, a shard, a bucket, a histogram or a sample.

They are pickled by value and shipped with each task, so executors do not need this package installed.
"""

from __future__ import annotations

import pickle
import sys

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _PickleByValue:
    """Unpickles as the wrapped value. Broadcasts use plain pickle, which would serialize its class by reference."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object from this package together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
