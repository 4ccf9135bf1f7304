"""Shipping worker-side code with the tasks.

Functions that run inside Python workers (``mapInPandas`` bodies) are pickled
by value, so executors need not have this package installed; only pandas,
pyarrow and the standard library must be present there.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when sent to executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
