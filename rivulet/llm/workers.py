"""Make this package importable in Spark's Python workers."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the executors once per application.

    Functions that run in tasks are then found wherever the session was started.
    A package that was itself submitted as an archive is there already.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped or not _PACKAGE.is_dir():
        return
    _shipped.add(app)
    name = f"{tempfile.mkdtemp(prefix='rivulet-')}/{_PACKAGE.name}"
    spark.sparkContext.addPyFile(shutil.make_archive(name, "zip", _PACKAGE.parent, _PACKAGE.name))
