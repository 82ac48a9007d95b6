"""Clean, load, audit and report on music track lists with Apache Spark."""

import sys

from pyspark import cloudpickle

from cratebook.catalog import Catalog
from cratebook.session import build_session

__all__ = ["Catalog", "build_session"]

# Pickle this package by value so executors need NumPy and Arrow installed, but not cratebook.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
