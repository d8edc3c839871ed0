"""Session settings and shared scratch folders.

Jobs that cut lineage, keep streaming checkpoints or write intermediate tables
put them under the folder named by ``spark.checkpoint.dir``.  On a cluster that
setting points at shared storage; it is only filled in here when it is unset,
as in a local test session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day and hour boundaries, and JSON objects
# whose repeated member names resolve to the last occurrence.
_REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def _ship_package() -> None:
    """Send this package's Python functions to workers by value, so Python
    workers need not have it installed."""
    try:
        from pyspark import cloudpickle

        import eventflow
        cloudpickle.register_pickle_by_value(eventflow)
    except Exception:
        pass


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators need; keep the caller's other choices."""
    _ship_package()
    for key, value in _REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in _DEFAULT_CONF.items():
        current = spark.conf.get(key, None)
        if current is None or (key == "spark.sql.session.timeZone" and current != "UTC"):
            spark.conf.set(key, value)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a private folder; a cluster
    session must name shared storage, since executors may be lost and tasks
    rerun on other machines.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="eventflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job under the scratch root."""
    path = f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
    return path


def table_path(folder: str, table: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def materialize(df):
    """Compute ``df`` once into a Parquet table in the shared folder and return
    the stored copy.

    Used after expensive row-wise parsing: later filters on parsed columns
    then read stored values instead of being pushed below the parse, where
    they would repeat it once per referenced field, and each report reads only
    the columns that it needs.
    """
    return Workspace(df.sparkSession, "stored").keep(df, "rows")


class Workspace:
    """Intermediate tables of one run, written as Parquet under the shared
    folder, so that later steps read only the columns they need and a lost
    executor costs one step."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = run_folder(spark, name)
        self._kept: set[str] = set()

    def keep(self, df, name: str):
        """Compute ``df`` once and return the stored copy."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self._kept.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this workspace stored and no plan reads any more."""
        if name in self._kept:
            jvm = self.spark.sparkContext._jvm
            hpath = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
            self._kept.remove(name)
