"""Session settings and the shared work folder.

Jobs that must cut lineage or stage a table write under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors, so a lost executor never takes
staged data with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every tripstar job relies on: ANSI casts (malformed text is an error, not a NULL),
# adaptive execution (partition coalescing and skew-join splitting at run time) and a UTC
# session zone for any zoned value a user adds.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "tripstar", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with tripstar's settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Raises when the session names none: a machine-local fallback would lose data with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise RuntimeError("spark.checkpoint.dir is not set; tripstar needs a shared folder for staged data")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/tripstar/{name}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
