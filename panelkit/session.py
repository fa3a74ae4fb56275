"""Session settings and the shared storage folder used by jobs that write tables.

Jobs that persist tables (clean readings, daily weather, split lists, models)
write below the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir`` setting. Each job call writes into its own fresh run
folder, so no job ever removes or overwrites data that an earlier run left.
"""

from __future__ import annotations

import gc
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "panelkit", **conf: str) -> SparkSession:
    """Create or fetch a session with the settings the jobs assume.

    Adaptive execution stays on so shuffle partitions are coalesced and skewed
    joins split at run time; the session time zone is UTC because all dates in
    the panel are UTC calendar days.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. In local mode, when it is unset,
    a fresh folder is created and registered so local runs and tests work.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not (master == "local" or master.startswith("local[")):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="panelkit-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs.

    It keeps them until the driver's JVM collects garbage, which may take long on an
    idle driver, so ask for that.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


class RunFolder:
    """A fresh folder for the tables written by one job call."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        base = root or checkpoint_root(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(base)
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        self.path = f"{base.rstrip('/')}/panelkit/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
        self.spark = spark

    def table(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table of this run and read it back.

        The shuffle files of the write are deleted at once; by default Spark keeps them
        until the driver's JVM collects garbage, and several passes over a
        large table would pile them up.
        """
        conf, key = self.spark.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        before = conf.get(key, "false")
        conf.set(key, "true")
        try:
            df.write.parquet(self.table(name))
        finally:
            conf.set(key, before)
        return self.spark.read.parquet(self.table(name))

    def release(self, *names: str) -> None:
        """Delete tables of this run that nothing reads any more, and the shuffle files of finished queries."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.table(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        free_shuffle_files(self.spark)
