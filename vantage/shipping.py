"""Make executor-side Python code independent of how the package is installed.

Functions passed to ``mapInArrow``, ``applyInArrow`` or ``foreachBatch`` are
normally pickled by reference, which requires this package to be importable on
every executor.  Modules that define such functions register themselves here so
that cloudpickle ships their code by value with each task instead.
"""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark ships them to executors."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
