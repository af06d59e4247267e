"""Model registry jobs: validate configs, register versions, resolve latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.functions import speeds as S
from poolspeed.operators import models as M
from poolspeed.operators import projection as PR
from poolspeed.plans.context import Book
from poolspeed.session import output_dir, small_side
from poolspeed.sources.store import write_table


def model_validate(spark: SparkSession, root: str) -> DataFrame:
    """Status per distinct model config row."""
    return M.model_validate(Book(spark, root).tables.model_configs)


def model_registry_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Register each (model_id, model_version) once, keeping released versions frozen.

    Writes the registry (every key with its standing config and status) and
    the rejected keys with a detail message; returns the registry.
    """
    out = output_dir(spark, "model_registry_load", out_dir, root)
    reg = Book(spark, root).registry_all
    write_table(reg.drop("detail"), f"{out}/registry")
    write_table(reg.where(F.col("status") != "OK"), f"{out}/rejected")
    return spark.read.parquet(f"{out}/registry")


def frozen_version_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Model versions entered more than once with different settings."""
    return M.frozen_version_conflicts(Book(spark, root).tables.model_configs)


def model_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid version of each model."""
    return M.model_latest_version(Book(spark, root).registry)


def cpr_to_smm(spark: SparkSession, root: str) -> DataFrame:
    """SMM of each registered constant-CPR model."""
    return M.registry_cpr_to_smm(Book(spark, root).registry)


def released_speed_regression(spark: SparkSession, root: str, out_dir: str | None = None,
                              tolerance: float = 1e-12) -> DataFrame:
    """Recompute the speeds stored at each model version's release and report changes.

    Every differing month is written to ``<out>/changed_cells`` with both
    values.  A month that cannot be recomputed, or that holds no number,
    differs.  The stored speeds are only read.
    """
    key = ["model_id", "model_version"]
    book = Book(spark, root)
    cases = book.tables.released_speeds.dropDuplicates(["case_id"])
    registry = small_side(book.registry.select(*key, "model_type", "param", *M.SCURVE_FIELDS), M.MAX_REGISTRY_ROWS)
    rate = F.get("mortgage_rate", F.col("t"))
    recomputed = S.cpr_to_smm(PR.model_cpr(
        F.col("model_type"), F.col("param"), *[F.col(c) for c in M.SCURVE_FIELDS],
        S.loan_month("age", "t"), F.coalesce("wac", F.lit(0.0)) - F.col("rate")))
    usable = S.valid_age("age") & ((F.col("model_type") != "REFI_SCURVE") | ~F.isnan(F.coalesce("rate", F.lit(float("nan")))))
    gap = F.abs(F.col("recomputed") - F.col("stored"))
    cells = (cases.select("case_id", *key, "age", "wac", "mortgage_rate", F.posexplode("smm").alias("t", "stored"))
             .join(registry, key, "left").withColumn("rate", rate)
             .withColumn("recomputed", F.when(usable, recomputed))
             .withColumn("gap", F.when(~F.isnan(gap), gap))
             .withColumn("differs", F.coalesce(F.col("gap") > tolerance, F.lit(True))))
    out = output_dir(spark, "released_speed_regression", out_dir, root)
    write_table(cells.where("differs").select("case_id", *key, "t", "stored", "recomputed"), f"{out}/changed_cells")
    counts = cells.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_cells"), F.count_if("differs").alias("n_diff"),
        F.max(F.when(F.col("differs"), F.col("gap"))).alias("max_abs_diff"))
    zero = F.lit(0).cast("long")
    return (cases.groupBy(*key).agg(F.count(F.lit(1)).alias("n_cases"))
            .join(registry.select(*key, F.lit(True).alias("known")), key, "full")
            .join(counts, key, "left")
            .select(*key, F.when(F.col("known").isNull(), "NOT_REGISTERED")
                    .when(F.coalesce("n_cells", zero) == 0, "NOT_STORED")
                    .when(F.col("n_diff") > 0, "CHANGED").otherwise("SAME").alias("status"),
                    *[F.coalesce(c, zero).alias(c) for c in ("n_cases", "n_cells", "n_diff")], "max_abs_diff"))
