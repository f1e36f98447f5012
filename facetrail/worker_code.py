"""Ship this package's worker-side functions by value.

Functions that run in Python workers (codecs, pandas functions, stream
state updates) are pickled by reference by default, which needs the package
installed on every executor.  Registering their modules for pickling by
value sends the code with the task instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle functions of ``module_name`` by value from now on."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
