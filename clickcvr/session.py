"""Session helpers: the shared work folder and lineage cuts.

Jobs that must survive a lost executor, or whose plans grow long, cut lineage
by writing to the folder the cluster names in ``spark.checkpoint.dir``.  That
folder is read from the session; only a local session without one gets a
private folder made here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    When the session names none, a local-mode session gets a new private
    folder (also registered with the SparkContext); a cluster session must be
    configured, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CONF_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return str(root).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="clickcvr-")
    sc.setCheckpointDir(root)
    spark.conf.set(_CONF_KEY, root)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/clickcvr/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "cut") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and continue from the files.

    Columnar files are cheaper to write and re-read than a serialised RDD
    checkpoint, later scans read only the columns they need, and the planner
    sees the real size.  A lost executor re-reads the files instead of
    recomputing the lineage.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def write_and_reload(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    Reading back gives the planner the real file size, so a small result is
    broadcast by the size threshold rather than by a guess.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
