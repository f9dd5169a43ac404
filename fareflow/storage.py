"""Where jobs keep intermediate state: the cluster's checkpoint folder.

Lineage cuts (``DataFrame.checkpoint``), streaming checkpoints and streaming
outputs of the bundled jobs live under the shared folder named by the
session's ``spark.checkpoint.dir``. A job reads that setting from the session
it is given; only a local session without one gets a private temporary folder
(a cluster must name a shared one, since executors can be lost at any time).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up for ``checkpoint()``."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_CONF} to a folder shared by the cluster; "
                "checkpoints and streaming state must survive executor loss."
            )
        root = tempfile.mkdtemp(prefix="fareflow-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/fareflow/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and drop its lineage, so a
    long iteration neither re-plans an ever-growing plan nor recomputes from
    the start when an executor is lost."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the checkpoint folder and read it back.

    Loops that join what they join again need this rather than
    ``cut_lineage``: a checkpoint keeps Spark's size estimate, which each join
    multiplies, so that after some turns the estimate itself fills the memory.
    """
    folder = run_folder(df.sparkSession, "tables")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
