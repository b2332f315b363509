"""Session settings and the shared work folder.

Jobs that materialize intermediate results (checkpoints, quarantine
tables, streaming checkpoints, landed tables) write under the folder the
cluster names in ``spark.checkpoint.dir``. Each run takes a fresh subfolder,
so runs never share or clean up each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators assume (UTC session time, AQE)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A single-machine session (``local`` master) without one gets a fresh
    temporary folder, set as its checkpoint folder. Any other session must
    name a shared folder: a machine-local folder is not safe on a cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job state")
        root = tempfile.mkdtemp(prefix="trendflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared work folder for one run of ``name``."""
    return f"{checkpoint_root(spark)}/trendflow/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage by checkpointing it to the shared folder.

    Later reads, and recovery after a lost executor, use the written copy
    instead of recomputing the plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, write it to the shared folder as Parquet and read it back.

    Takes far less room than ``materialize`` where values repeat, and Spark knows its size when it plans joins.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
