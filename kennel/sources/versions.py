"""Sets of tables that are replaced together.

Each run writes its tables to a version folder of its own. Only when all are complete does one empty
file, whose name ends in the version's, make them the current ones; creating a file either happens or
does not. Readers thus find all old tables or all new ones, also during and after a run that fails.
Tables of earlier versions stay, for readers that still use them, until someone removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _published(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/published")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _names(spark: SparkSession, folder: str) -> list[str]:
    files, path = _published(spark, folder)
    return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The folder of the version published last, None before the first."""
    names = _names(spark, folder)
    return f"{folder}/versions/{names[-1].partition('-')[2]}" if names else None


def publish_version(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Let `write` store tables in a new version folder, then make that the current one; returns it.

    An error in `write` leaves the current version as it is. Of two runs at once, the one that ends last
    is current.
    """
    version = uuid.uuid4().hex
    path = f"{folder}/versions/{version}"
    write(path)
    names = _names(spark, folder)
    number = int(names[-1].partition("-")[0]) + 1 if names else 1
    files, published = _published(spark, folder)
    files.mkdirs(published)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(published, f"{number:012d}-{version}")
    if not files.createNewFile(marker):
        raise FileExistsError(marker.toString())
    return path
