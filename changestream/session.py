"""Where jobs keep the tables, checkpoints and stream progress they write.

Everything a job writes goes under one shared folder. On a cluster that is the
folder named by ``spark.checkpoint.dir`` (it must be on storage every executor
and the Spark driver can reach). A local session without the setting gets a
fresh temporary folder, so tests and laptops work unchanged; a cluster session
without it is an error, because a machine-local folder would lose data when an
executor goes away.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LOCAL_ROOT_CONF = "changestream.localRoot"


def shared_root(spark: SparkSession) -> str:
    """The session's shared work folder, set up on first use for local sessions."""
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(LOCAL_ROOT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set: jobs need a shared folder for their tables and checkpoints"
            )
        root = tempfile.mkdtemp(prefix="changestream-")
        spark.conf.set(LOCAL_ROOT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, so runs never share output by accident."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it with a short plan."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
