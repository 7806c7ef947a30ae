"""Session helpers: the shared checkpoint folder and run folders under it."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session (or the directory already
    set on the context) and makes it the context's checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder all executors share "
            "(for example an HDFS or object-store path)"
        )
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/burstlens-runs/{job}-{uuid.uuid4().hex}"


def ship_code() -> None:
    """Let Python tasks run this library's functions even where the package
    is not installed on the executors: its modules are pickled by value
    along with each task instead of being imported there."""
    from pyspark import cloudpickle

    import burstlens

    cloudpickle.register_pickle_by_value(burstlens)
