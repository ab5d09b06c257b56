"""Ship Python code that runs inside Spark tasks together with the task.

Functions handed to ``applyInPandas``-style operators are pickled by
reference to their module by default, which requires the package to be
installed on every executor.  Registering a module for pickling by value
sends the functions' code with the task instead, so a job also works when
only the driver has the package on its path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle functions of ``module_name`` by value when Spark sends them to Python workers."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
