"""Maps over Arrow batches whose functions live in this package."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import mrrlens

SHIPPED = "mrrlens-package"


def ship_package(spark: SparkSession) -> None:
    """Give the Python workers of a session this package, once, wherever they run."""
    sc = spark.sparkContext
    if not any(SHIPPED in f for f in sc.listFiles):
        source = os.path.dirname(os.path.abspath(mrrlens.__file__))
        base = os.path.join(tempfile.mkdtemp(prefix="mrrlens-ship-"), SHIPPED)
        sc.addPyFile(shutil.make_archive(base, "zip", os.path.dirname(source),
                                         os.path.basename(source)))


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with the package at hand in every worker."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)
