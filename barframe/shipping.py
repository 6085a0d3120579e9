"""Ship Python helpers to executors that do not have this package installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Register a module's functions to be pickled by value rather than by reference.

    Those functions may depend on their own module and on third-party packages, but not on any
    other module in this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
