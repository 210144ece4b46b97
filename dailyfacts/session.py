"""Where jobs keep their outputs and checkpoints.

Jobs write their datasets under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
fresh folder of its own; a cluster session without it is an error, because a
machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, read from the session's checkpoint setting."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="dailyfacts-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, under the shared work root."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
