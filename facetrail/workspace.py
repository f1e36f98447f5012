"""Where jobs put intermediate and output folders.

Jobs that must write files (Avro snapshots, sequence files, streaming
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage on a cluster.  Each
call takes a new, uniquely named sub-folder, so runs never clash and nothing
has to be deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared scratch folder named by ``spark.checkpoint.dir``.

    In local mode with no setting, a fresh temporary folder is created and
    registered, which is what tests do.  On a cluster the setting is
    required, since a machine-local folder would not be seen by executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running file-writing jobs")
    root = tempfile.mkdtemp(prefix="facetrail-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, label: str) -> str:
    """A path under the shared root that no other run uses (not yet created)."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/facetrail/{label}-{uuid.uuid4().hex}"
