"""Python code that runs inside Spark tasks travels with the tasks.

Functions handed to `mapInPandas` or `applyInPandasWithState` are pickled
together with the code of the module that defines them, so executors need
no installed copy of this package: only numpy and pandas, which PySpark's
Arrow path needs anyway.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of `module_name` by value when Spark ships them."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
