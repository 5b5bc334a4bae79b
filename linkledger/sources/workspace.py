"""Where jobs write intermediate and versioned data.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting falls back to a fresh temporary
folder, so tests and notebooks work out of the box; a cluster session without
it is refused, because a machine-local folder does not survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint folder."""
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a session without a local SparkContext handle (Spark Connect)
    root = (sc.getCheckpointDir() if sc else None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = sc.master if sc else spark.conf.get("spark.master", "")
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="linkledger-")
        if sc:
            sc.setCheckpointDir(root)
            return sc.getCheckpointDir().rstrip("/")
        spark.conf.set("spark.checkpoint.dir", root)
        return root
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder path, unique to this call, under the shared root (not created yet)."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
