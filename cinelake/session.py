"""Spark session settings and the shared work folder.

The film model is built from plain DataFrame plans, so the settings that
matter are the ones that let Catalyst and adaptive execution do their job:
adaptive query execution (runtime broadcast decisions from measured sizes,
partition coalescing, skew-join splitting) and a fixed UTC session zone so
that calendar days never depend on the machine running the job.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings applied by :func:`build_session`. Every value is a public Spark
#: configuration key; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "cinelake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the model jobs expect.

    ``shuffle_partitions`` should be sized so that one shuffle partition of
    the largest table (site ratings) fits comfortably in executor memory;
    adaptive execution then coalesces small partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor and the
    driver can reach. When it is unset and Spark runs in local mode (tests,
    a laptop), a fresh local folder is created and registered; on a cluster
    an unset value is an error, because a machine-local folder would not
    survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir must name a shared folder when running on a cluster"
            )
        root = tempfile.mkdtemp(prefix="cinelake-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    The folder is not created here; Spark writers create it. Each call gives
    a different path, so concurrent or repeated runs never share files.
    """
    name = f"{purpose}-{uuid.uuid4().hex}"
    root = checkpoint_root(spark)
    if "://" in root:
        return f"{root}/{name}"
    return os.path.join(root, name)
