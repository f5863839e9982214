"""Make the library's Python-stage code available to Python workers.

Functions run by ``mapInPandas`` are pickled on the driver. Registering the
package with cloudpickle's pickle-by-value mode sends the code itself, so
workers run it whether or not the package is installed on them.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_package() -> None:
    """Pickle this package's functions and classes by value (idempotent)."""
    package = sys.modules[__name__.split(".")[0]]
    try:
        cloudpickle.register_pickle_by_value(package)
    except ValueError:
        pass
