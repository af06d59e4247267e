"""Session settings and shared locations for jobs that write results.

Jobs that write tables put them under the session's warehouse folder
(``spark.sql.warehouse.dir``), which on a cluster names shared storage.  Jobs
that cut lineage use ``spark.checkpoint.dir`` from the session; a local
default is set only when the session has none (tests and local runs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "poolspeed"


def builder(app: str = "poolspeed", master: str | None = None, cpus: int | None = None):
    """A SparkSession builder with the settings these jobs assume.

    AQE re-plans joins and shuffle sizes at run time; timestamps are read in
    UTC so zone-free columns never shift; the web UI is off.
    """
    b = SparkSession.builder.appName(app)
    if master or cpus:
        b = b.master(master or f"local[{cpus}]")
    return (b.config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.ui.enabled", "false")
             .config("spark.sql.streaming.stateStore.providerClass",
                     "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
             .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))


def warehouse_dir(spark: SparkSession) -> str:
    path = spark.conf.get("spark.sql.warehouse.dir", None) or "spark-warehouse"
    return path.rstrip("/")


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None,
               source: str | None = None) -> str:
    """Folder where ``job`` writes its tables: ``out_dir`` or the warehouse.

    Under the warehouse, outputs of different input folders (``source``) get
    separate subfolders, so a resumed job never mixes two inputs' state.
    """
    if out_dir:
        return out_dir.rstrip("/")
    base = f"{warehouse_dir(spark)}/{_PREFIX}/{job}"
    if source:
        import hashlib
        base += "/src-" + hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return base


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    Only when the session names none is one set, under the warehouse folder,
    which is shared storage wherever the warehouse is.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            current = f"{warehouse_dir(spark)}/{_PREFIX}/_checkpoints"
        sc.setCheckpointDir(current)
    return current


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the reliable checkpoint folder.

    Used where a job reuses an expensive intermediate across many actions;
    the data survives lost executors because it lives in shared storage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when its counted rows are within ``max_rows``.

    Above the bound it is returned unmarked and the join shuffles, so a
    table that grows with the data is never broadcast unchecked.
    """
    from pyspark.sql import functions as F
    return F.broadcast(df) if df.count() <= max_rows else df
