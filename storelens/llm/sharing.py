"""Broadcast a model to every Python worker."""

from __future__ import annotations

import pickle
from typing import NamedTuple

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickledPayload(NamedTuple):
    data: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.data,)


def broadcast_with_code[T](spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast an object together with its class, which a plain broadcast expects the executors to have installed.

    Each worker deserializes the object once and reuses it across tasks.
    """
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(model)))
