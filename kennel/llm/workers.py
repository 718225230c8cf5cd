"""Running Python functions of this package over Arrow data on the executors."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType

_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _reach(df: DataFrame) -> None:
    # Executors on this machine find the package where this process found it, even if it isn't
    # installed; those on other machines need it installed or sent with addPyFile.
    environment = df.sparkSession.sparkContext.environment
    paths = environment.get("PYTHONPATH", "")
    if _ROOT not in paths.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [paths, _ROOT]))


def map_batches(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """df.mapInArrow with a function of this package."""
    _reach(df)
    return df.mapInArrow(function, schema)


def map_groups(df: DataFrame, keys: list[str], function: Callable, schema: str) -> DataFrame:
    """df.groupBy(keys).applyInArrow with a function of this package."""
    _reach(df)
    grouped: GroupedData = df.groupBy(*keys)
    return grouped.applyInArrow(function, schema)
