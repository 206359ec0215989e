"""Storage for intermediate results that survives executor loss.

All data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from txnsentry.errors import InputError

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_init_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory on shared storage, initializing it if needed."""
    sc = spark.sparkContext
    with _init_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
                or get_fallback_dir(sc.master)
            )
    return sc.getCheckpointDir()


def get_fallback_dir(master: str) -> str:
    """Create a fallback checkpoint directory, deleted at exit. Local mode only, as clusters need shared storage."""
    if master != "local" and not master.startswith("local["):
        raise InputError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="txnsentry-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, so all downstream reads see the same rows."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
