"""Session helpers: the shared work folder and reliable checkpoints.

Jobs that must cut lineage or stage intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``.  Only when a local session has no
such folder (tests, a laptop) does the library create one for itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up locally if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnlake-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one run's tables, under the checkpoint folder."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/txnlake-work/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder and read it back.

    What follows starts from the written rows and reads only the columns it
    needs; a lost executor costs a reread and not the steps before.
    """
    path = work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))

