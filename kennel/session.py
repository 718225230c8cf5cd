"""Session settings and the shared working folder for intermediate tables."""

from __future__ import annotations

import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that suit every job here: adaptive re-planning (coalescing, skew-join splits and
# runtime broadcast of sides measured small), UTC dates, and no web UI.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "kennel",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    Without shuffle_partitions, a local session has eight and a cluster keeps its own setting.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions or master.startswith("local"):
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or 8)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Intermediate tables that cut lineage live here, because every executor can read it and it
    outlives a lost executor. The setting is read from the session. On a cluster it is an error to
    leave it unset; a session with a local master gets a temporary folder, as its only machine
    shares that with itself.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kennel-shared-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return base.rstrip("/")


# Each thread has its own open scopes, so jobs that run at once never remove each other's folders.
_local = threading.local()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job.

    Inside `scratch_scope`, the folder is recorded so the scope can remove it on exit.
    """
    path = f"{shared_dir(spark)}/kennel/{name}-{uuid.uuid4().hex[:12]}"
    if getattr(_local, "scopes", None):
        _local.scopes[-1].append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession):
    """Remove, on leaving, the working folders that jobs created inside the scope.

    Use it around steps whose results are stored elsewhere, once nothing reads the
    intermediate tables any more. Only folders made by `work_dir` in this scope, by the same thread,
    are removed.
    """
    created: list[str] = []
    _local.scopes = [*getattr(_local, "scopes", []), created]
    try:
        yield created
    finally:
        _local.scopes = _local.scopes[:-1]
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in created:
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(conf).delete(hpath, True)
