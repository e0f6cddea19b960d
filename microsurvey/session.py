"""Session helpers: a configured SparkSession and shared output folders."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Setting that names the folder where jobs write their tables.
OUTPUT_DIR_KEY = "microsurvey.output.dir"


def build_session(
    master: str | None = None,
    app_name: str = "microsurvey",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with adaptive execution and UTC timestamps.

    ``master`` is only set when given, so on a cluster the launcher's choice
    wins. Shuffle partitions default to Spark's value unless given; adaptive
    execution coalesces small partitions and splits skewed ones at runtime.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: The JVM never optimises a compiled method of more than 8000 bytes. Steps over rows
#: of some 50 columns make such methods when Spark joins them into one; with this
#: limit it runs them one by one instead, which is several times faster.
WIDE_ROWS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Use ``settings`` for the jobs that run inside the block, then restore what
    the session had."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the cluster, if one is configured."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def output_dir(spark: SparkSession, name: str, scope: str | None = None) -> str:
    """Folder for a job's written tables.

    Uses the ``microsurvey.output.dir`` setting when present, else the
    session's warehouse folder, which a cluster points at shared storage.
    ``scope`` (typically the input folder) adds a short digest to the path,
    so runs over different inputs never share output folders.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    parts = [root, "microsurvey"]
    if scope:
        parts.append(hashlib.sha1(scope.encode()).hexdigest()[:12])
    parts.append(name)
    return "/".join(p.rstrip("/") for p in parts)


def state_dir(spark: SparkSession, name: str, scope: str | None = None) -> str:
    """Folder for restart state (streaming checkpoints): under the cluster's
    shared ``spark.checkpoint.dir`` when set, else beside the job outputs."""
    base = checkpoint_dir(spark)
    if not base:
        return output_dir(spark, f"_state/{name}", scope)
    parts = [base, "microsurvey"]
    if scope:
        parts.append(hashlib.sha1(scope.encode()).hexdigest()[:12])
    parts.append(name)
    return "/".join(p.rstrip("/") for p in parts)
