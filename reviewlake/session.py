"""Session construction and the shared folder that jobs write to."""

from __future__ import annotations

import logging
import os
import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app: str = "reviewlake", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the UI off.

    On a cluster pass no master; the deployment decides it. Shuffle partitions
    default to Spark's own setting unless given.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for checkpoints and written tables.

    It comes from ``spark.checkpoint.dir``. A local session without one gets a
    fresh private folder. On a cluster that would put every executor's files on
    its own disk, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    # Spark makes a new folder below the given one each time it is set, so it is set once.
    if not sc.getCheckpointDir():
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d:
            if not re.match(r"local($|\[)", sc.master):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            d = tempfile.mkdtemp(prefix="reviewlake-")
            log.warning("spark.checkpoint.dir is unset; using local folder %s", d)
        sc.setCheckpointDir(d)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A folder no earlier run has used, under ``out_dir`` or the shared
    folder. Each run writes complete tables into its own folder, so a rerun
    after a stop never appends to or mixes with a partial earlier attempt."""
    root = (out_dir or f"{shared_dir(spark)}/tables").rstrip("/")
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: later steps
    start from the files, also after an executor is lost, and read only the
    columns they use."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}" if "://" in base else os.path.join(base, name)
