"""Python workers that can import this library, however the session was started."""

from __future__ import annotations

import os
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parent.parent
shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send the package to the executors, once per application.

    A job started from a source folder has the package on the driver's path only.
    """
    context = spark.sparkContext
    if context.applicationId in shipped:
        return
    target = os.path.realpath(tempfile.mkdtemp(prefix="library-"))
    archive = shutil.make_archive(f"{target}/{PACKAGE.name}", "zip", PACKAGE.parent, PACKAGE.name)
    context.addPyFile(archive)
    shipped.add(context.applicationId)
