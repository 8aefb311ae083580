"""Session settings and storage locations shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every date in this library is a UTC date."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. When it is
    unset and the session runs in local mode (tests, a laptop), a fresh temporary
    folder is made and registered instead.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="threadworks-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder, for a job's own tables."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/threadworks/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def cut_lineage(df):
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The plan runs once (a DataFrame checkpoint would run it a second time to save it),
    the result survives lost executors, and later plans start from the stored table.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "state")
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class AlternatingState:
    """Two folders an iterative job stores its state in by turns.

    Round ``k`` writes the folder round ``k - 2`` used, so an iteration of any length
    keeps at most two states on storage. A round reads only the latest state, which
    lives in the other folder, so nothing being read is overwritten.
    """

    def __init__(self, spark: SparkSession, name: str):
        base = fresh_dir(spark, name)
        self._paths = (f"{base}/a", f"{base}/b")
        self._turn = 0

    def store(self, df):
        path = self._paths[self._turn % 2]
        self._turn += 1
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
