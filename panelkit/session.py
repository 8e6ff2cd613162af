"""Where jobs keep the tables, checkpoints and stream progress they write.

Everything a job writes goes below one shared folder that every executor
can reach: the folder the cluster names in ``spark.checkpoint.dir``.  Only a
local session without that setting (a laptop or a test run) gets a fresh
temporary folder of its own; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

_PREFIX = "panelkit"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder for this session's written tables.

    Reads ``spark.checkpoint.dir`` (or the folder already given to
    ``SparkContext.setCheckpointDir``).  When neither is set and the master is
    local, a new temporary folder is created and registered as the checkpoint
    folder, so ``DataFrame.checkpoint`` works too.  A cluster session without
    the setting is an error: a machine-local folder would not be visible to
    the executors and would not survive their loss.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        sc = spark.sparkContext
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running jobs that write tables"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix=f"{_PREFIX}-"))
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder of ``job`` for one input ``source``.

    The same job over the same source always lands in the same folder, so a
    rerun overwrites its own earlier output and leaves the same table.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_folder(spark)}/{_PREFIX}/{job}/{digest}"
