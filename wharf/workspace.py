"""Where jobs keep the files they write.

Every job that persists data (staged datasets, warehouse tables, stream checkpoints)
takes an explicit folder.  When a caller does not pass one, the folder is derived from
the session's ``spark.checkpoint.dir``, which on a cluster names shared storage that
every executor can reach.  A machine-local temporary folder is only created for a
``local[...]`` session that has no checkpoint folder configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ROOT_NAME = "wharf"


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a Spark Connect session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions if missing."""
    sc = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root:
        if sc is None or not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an object-store or HDFS folder) before running jobs"
            )
        root = tempfile.mkdtemp(prefix="wharf-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the checkpoint root, e.g. ``workspace(spark, 'staging')``."""
    return "/".join([checkpoint_root(spark), ROOT_NAME, *parts])


def fresh_workspace(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root that no earlier run has used."""
    return workspace(spark, *parts, uuid.uuid4().hex[:12])
