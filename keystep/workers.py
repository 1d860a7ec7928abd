"""Making this package importable by the Python workers that run its Arrow and pandas code."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the session's Python path, once per application.

    A deployment that already installs the package on every node loses nothing:
    the installed copy and the shipped one are the same code.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="keystep-pyfiles-"), "keystep.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
