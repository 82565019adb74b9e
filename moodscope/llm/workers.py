"""Letting Spark's Python workers import this package."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

import moodscope


def import_path_for_workers(spark: SparkSession) -> None:
    """Add the folder this package was imported from to the workers' path.

    The calling program may have found the package through its own ``sys.path``,
    which workers do not inherit. On a cluster that got the package with
    ``--py-files`` the extra folder is simply absent.
    """
    folder = os.path.dirname(os.path.dirname(os.path.abspath(moodscope.__file__)))
    environment = spark.sparkContext.environment
    known = environment.get("PYTHONPATH", "")
    if folder not in known.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, (known, folder)))
