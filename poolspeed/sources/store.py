"""Writing result tables and looking at stored folders.

``write_table`` replaces a result table (or only the partitions it writes),
so a rerun replaces and never appends.  Keyed tables that are upserted
(pool states, stream records) are stored as change partitions, one per
upsert or micro-batch, each written by ``write_table`` and visible only
after its job commits; readers take the newest change per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                replace: str = "all", fmt: str = "parquet", rebalance: bool = True) -> None:
    """Write ``df`` to ``path``, replacing all of it or only its partitions.

    ``replace="all"`` replaces the whole table; ``replace="partitions"``
    replaces only the partitions present in ``df`` (dynamic overwrite).
    With ``partition_by``, rows are rebalanced on the partition columns
    first: AQE sizes the write tasks at run time, splitting a large table
    partition over several tasks and merging small ones, so each table
    partition gets few files.  ``rebalance=False`` leaves out this shuffle for
    rows that are already dealt and sorted by those columns.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite").format(fmt)
    w = w.option("partitionOverwriteMode", "dynamic" if replace == "partitions" else "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def committed(spark: SparkSession, path: str, key: str) -> list[int]:
    """Numbers N of the folders ``key=N`` under ``path`` whose write was completed."""
    return sorted(int(name.split("=", 1)[1]) for name in list_names(spark, path)
                  if name.startswith(f"{key}=") and path_exists(spark, f"{path}/{name}/_SUCCESS"))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if absent)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]
