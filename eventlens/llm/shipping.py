"""Sends Python objects to workers that don't have this package installed."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def ship(spark: SparkSession, value: object) -> Callable[[], object]:
    """A function that returns ``value`` inside tasks.

    A plain broadcast names the object's class by its module, which the worker
    then has to import.  Here the class travels along.  Each worker unpacks the
    object once and keeps it with the broadcast, so what the object remembers
    lasts from task to task.
    """
    shared = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def received() -> object:
        packed = shared.value
        if getattr(shared, "unpacked", None) is None:
            shared.unpacked = pickle.loads(packed)
        return shared.unpacked

    return received


cloudpickle.register_pickle_by_value(sys.modules[__name__])
