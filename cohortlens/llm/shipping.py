"""Sending models to the executors, which need not have the package installed."""

from __future__ import annotations

import pickle
import sys
from typing import Any

from pyspark import Broadcast, SparkContext, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ship(context: SparkContext, model: Any) -> Broadcast:
    """Broadcast a model together with the code of its class."""
    return context.broadcast({"pickled": cloudpickle.dumps(model)})


def shipped(parcel: Broadcast) -> Any:
    """The model of a parcel, unpacked once in each worker process."""
    held = parcel.value
    if "model" not in held:
        held["model"] = pickle.loads(held["pickled"])
    return held["model"]
