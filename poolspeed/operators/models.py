"""Model configuration checks and the model registry.

A model config is a type (CONST_CPR, PSA or REFI_SCURVE), a parameter and
five S-curve fields, stamped with (model_id, model_version).  A released
version must never change: the registry keeps, per key, the config entered
first and counts later, different entries as conflicts.  Config tables are
small and fixed in size, so the registry may be collected to build plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.functions.text import norm_code

MODEL_TYPES = ("CONST_CPR", "PSA", "REFI_SCURVE")
SCURVE_FIELDS = ["scurve_floor", "scurve_ceiling", "scurve_midpoint", "scurve_steepness",
                 "scurve_seasoning_months"]
CONFIG_FIELDS = ["model_type", "param"] + SCURVE_FIELDS
KEY = ["model_id", "model_version"]

# Refuse to collect a registry larger than this to the driver.
MAX_REGISTRY_ROWS = 10_000


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def model_status(model_type="model_type"):
    """(status, detail) for a normalized model_type and its fields."""
    mt = F.col(model_type) if isinstance(model_type, str) else model_type
    p = F.col("param")
    fl, ce, mi, st, se = (F.col(c) for c in SCURVE_FIELDS)
    p_ok = p.isNotNull() & ~F.isnan(p)
    all_finite = _finite(fl) & _finite(ce) & _finite(mi) & _finite(st) & _finite(se)
    scurve_ok = all_finite & (fl >= 0) & (fl <= ce) & (ce <= 1) & (st >= 0)
    ok = (F.when(mt == "CONST_CPR", p_ok & (p >= 0) & (p <= 1))
           .when(mt == "PSA", p_ok & (p >= 0))
           .when(mt == "REFI_SCURVE", scurve_ok)
           .otherwise(F.lit(False)))
    ok = F.coalesce(ok, F.lit(False))
    detail = (F.when(mt.isNull(), F.lit("model_type is missing"))
               .when(~mt.isin(*MODEL_TYPES), F.concat(F.lit("unknown model_type "), mt))
               .when((mt != "REFI_SCURVE") & ~p_ok, F.lit("param is null or NaN"))
               .when(mt == "CONST_CPR", F.lit("annual CPR must be in [0, 1]"))
               .when(mt == "PSA", F.lit("PSA speed must be >= 0"))
               .when(~all_finite, F.lit("S-curve fields must be present and finite"))
               .otherwise(F.lit("S-curve needs 0 <= floor <= ceiling <= 1 and steepness >= 0")))
    status = F.when(ok, F.lit("OK")).otherwise(F.lit("INVALID_ARG"))
    return status, F.when(ok, F.lit(None).cast("string")).otherwise(detail)


def normalized_configs(configs: DataFrame) -> DataFrame:
    """Distinct config rows with model_type trimmed and upper-cased."""
    return configs.distinct().withColumn("model_type", norm_code("model_type"))


def model_validate(configs: DataFrame) -> DataFrame:
    """Status per distinct config row: 'OK' or 'INVALID_ARG' with a detail."""
    status, detail = model_status()
    return (normalized_configs(configs)
            .select(*KEY, "model_type", "param", "created_at",
                    status.alias("status"), detail.alias("detail")))


def _config_versions(configs: DataFrame) -> DataFrame:
    """One row per (key, distinct config) with its earliest created_at."""
    return (normalized_configs(configs)
            .groupBy(*KEY, *CONFIG_FIELDS)
            .agg(F.min("created_at").alias("created_at")))


def model_registry(configs: DataFrame) -> DataFrame:
    """One row per (model_id, model_version) with its standing config.

    The standing config is the one entered first; when different configs
    share that first created_at the key is INVALID_ARG with null fields.
    ``conflicts`` counts distinct configs beyond the first.
    """
    per = _config_versions(configs)
    w = Window.partitionBy(*KEY)
    per = (per.withColumn("_first", F.min("created_at").over(w))
              .withColumn("n_configs", F.count(F.lit(1)).over(w)))
    firsts = per.where(F.col("created_at") == F.col("_first"))
    firsts = firsts.withColumn("_n_first", F.count(F.lit(1)).over(w))
    status, detail = model_status()
    tie = F.col("_n_first") > 1
    out = firsts.select(
        *KEY,
        *[F.when(tie, F.lit(None)).otherwise(F.col(c)).alias(c) for c in CONFIG_FIELDS],
        F.when(tie, F.lit("INVALID_ARG")).otherwise(status).alias("status"),
        F.when(tie, F.lit("different configs entered at the same first time"))
         .otherwise(detail).alias("detail"),
        (F.col("n_configs") - 1).alias("conflicts"),
    ).dropDuplicates(KEY)
    return out.select(*KEY, F.col("model_type").cast("string"), F.col("param").cast("double"),
                      *[F.col(c).cast("double") for c in SCURVE_FIELDS],
                      "status", "detail", F.col("conflicts").cast("long"))


def registry_ok(configs: DataFrame) -> DataFrame:
    """The registry: keys whose standing config is valid."""
    return model_registry(configs).where(F.col("status") == "OK")


def frozen_version_conflicts(configs: DataFrame) -> DataFrame:
    """Keys entered more than once with different configs."""
    per = _config_versions(configs).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_configs"))
    rows = (configs.distinct().groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min("created_at").alias("standing_created_at")))
    return (per.where(F.col("n_configs") >= 2).join(rows, KEY)
            .select(*KEY, "n_configs", "n_rows", "standing_created_at"))


def model_latest_version(registry: DataFrame) -> DataFrame:
    """Latest valid version of each model, used by requests without a version."""
    return (registry.groupBy("model_id")
            .agg(F.max("model_version").alias("latest_version"),
                 F.max_by("model_type", "model_version").alias("model_type"),
                 F.count(F.lit(1)).alias("n_versions")))


def registry_cpr_to_smm(registry: DataFrame) -> DataFrame:
    """SMM of every registered constant-CPR model."""
    from poolspeed.functions.speeds import cpr_to_smm
    return (registry.where(F.col("model_type") == "CONST_CPR")
            .select(*KEY, F.col("param").alias("cpr"))
            .withColumn("smm", cpr_to_smm("cpr")))


def registry_key(registry: DataFrame, model_id: str, model_version: int) -> dict:
    """One registered (valid) model by key; raises when absent or invalid."""
    rows = (registry.where((F.col("model_id") == model_id)
                           & (F.col("model_version") == int(model_version)))
            .limit(2).collect())
    if not rows:
        raise ValueError(f"no valid registered model ({model_id!r}, {model_version})")
    return rows[0].asDict()
