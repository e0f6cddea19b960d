"""Writing job outputs as Parquet tables and reading them back.

A written table is the durable hand-over between jobs: reading it back cuts
the lineage, so a lost executor re-reads files instead of recomputing the
whole plan. Partitioned writes use dynamic partition overwrite, so a job that
rewrites some years leaves the other years' files untouched, and a rerun
replaces exactly what it wrote before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from microsurvey.session import output_dir


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), dynamic: bool = True) -> None:
    """Overwrite ``path`` (or, with ``partition_by`` and ``dynamic``, only the
    partitions present in ``df``)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def saved(spark: SparkSession, df: DataFrame, name: str, scope: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the job output ``name`` (replacing an earlier one) and
    return the written table."""
    path = output_dir(spark, name, scope)
    write_parquet(df, path, partition_by, dynamic=False)
    return spark.read.parquet(path).select(*df.columns)


def existing_partitions(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of ``column`` that have a partition folder under ``path``.

    Lists folder names only (one per partition value), through the cluster's
    file system client.
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return set()
    prefix = f"{column}="
    found = set()
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            found.add(name[len(prefix):])
    return found


def materialised(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the cluster's checkpoint folder.

    Used where several branches of one plan read the same derived rows: the
    join that builds them runs once and the lineage is cut, so a lost
    executor re-reads the checkpoint instead of recomputing the join. Without
    a configured ``spark.checkpoint.dir`` the rows are left as a plan.
    """
    from microsurvey.session import checkpoint_dir

    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df
