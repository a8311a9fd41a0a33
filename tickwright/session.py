"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LOCAL_ROOT_KEY = "tickwright.local.root"  # a local session's own folder, chosen once


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every date and hour in this library is a UTC one."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def keep_code_compilable(spark: SparkSession) -> SparkSession:
    """Let Spark split generated code that the JVM would otherwise only interpret.

    The JVM never compiles a method of more than 8,000 bytes, and decoding fuses into one
    of twice that size.  Above this limit Spark runs the steps one by one, in small methods.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints that jobs write.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting gets a folder of its own, so a
    cluster job never writes to a machine-local path.  The RDD checkpoint
    folder is pointed inside it when unset.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; a cluster job needs a shared folder for its tables"
            )
        root = spark.conf.get(LOCAL_ROOT_KEY, None) or tempfile.mkdtemp(prefix="tickwright-")
        spark.conf.set(LOCAL_ROOT_KEY, root)
    root = root.rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
