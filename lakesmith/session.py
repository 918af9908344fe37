"""Shared storage for jobs that must persist state between steps.

Jobs that write tables, cut lineage or keep streaming checkpoints put their
files under one shared folder: the one the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent (a laptop or a
test) does :func:`storage_root` choose a folder itself, under the session's
warehouse directory, and register it as the checkpoint directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_FALLBACK_SUBDIR = "_lakesmith"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder for job state, as configured on the session."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/{_FALLBACK_SUBDIR}"
    spark.sparkContext.setCheckpointDir(root)
    return root


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query that starts and ends in this block.

    Otherwise they stay until the driver happens to collect its garbage, so a
    job of many steps holds the shuffles of all of them on disk.
    """
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


class Workspace:
    """A catalog database whose tables live under the shared storage root.

    Each job run that stores tables gets its own database, so reruns and
    concurrent runs never see each other's Bronze appends or staging tables.
    Pass ``name`` to reopen a known database (for example to append a second
    batch to an existing Bronze table).
    """

    def __init__(self, spark: SparkSession, name: str | None = None, prefix: str = "lake"):
        self.spark = spark
        self.name = name or f"{prefix}_{uuid.uuid4().hex[:12]}"
        self.location = f"{storage_root(spark)}/warehouse/{self.name}.db"
        self._versions: set[str] = set()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION '{self.location}'")

    def qualified(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    def path(self, *parts: str) -> str:
        """A folder under this workspace for files that are not catalog tables."""
        return "/".join([self.location, "files", *parts])

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.name}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def new_version_path(self, table: str) -> str:
        """A fresh folder for the next version of ``table``, owned by this workspace."""
        path = f"{self.location}/{table}__v{uuid.uuid4().hex[:12]}"
        self._versions.add(path)
        return path

    def own_version(self, path: str) -> str:
        """Note a folder that this workspace has just written, so that it may be forgotten later."""
        self._versions.add(path)
        return path

    def owns(self, path: str) -> bool:
        """Whether this workspace object wrote the folder."""
        return path.removeprefix("file:") in {p.removeprefix("file:") for p in self._versions}

    def forget_version(self, path: str) -> None:
        """Remove a version folder that this workspace wrote and no table uses any more."""
        if not self.owns(path):
            return
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
        self._versions.discard(path)
