"""Mostrador: Spark data pipelines for an online shop."""

import sys

from pyspark import cloudpickle

from mostrador.session import build_session
from mostrador.sources.shop import Shop

__all__ = ["Shop", "build_session"]

# Pickle the few functions that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
