"""Projection jobs over the pool batch.

The pool batch is the valid conformed tape records of the book month.  Each
job projects it month by month under one model, or under every registered
model and every valid scenario.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.functions import speeds as S
from poolspeed.operators import projection as PR
from poolspeed.plans.context import Book


def month_grid(spark: SparkSession, root: str, horizon: int = 360) -> DataFrame:
    """Every pool of the batch expanded to H months with its loan month."""
    return PR.month_grid(Book(spark, root).pool_batch, horizon).select("pool_id", "t", "loan_month")


def project_const_cpr(spark: SparkSession, root: str, cpr: float = 0.06,
                      horizon: int = 360) -> DataFrame:
    """A flat annual CPR for every pool and month."""
    out = PR.project_const_cpr(Book(spark, root).pool_batch, PR.ConstCpr(cpr), horizon)
    return out.select("pool_id", "t", "smm", "cpr")


def project_psa(spark: SparkSession, root: str, speed: float = 1.5,
                horizon: int = 360) -> DataFrame:
    """PSA-ramp speeds for every pool and month, aware of each pool's age."""
    out = PR.project_psa(Book(spark, root).pool_batch, PR.Psa(speed), horizon)
    return out.select("pool_id", "t", "loan_month", "smm", "cpr")


def seasoning_ramp(spark: SparkSession, root: str, months: float = 30.0,
                   horizon: int = 360) -> DataFrame:
    """The seasoning factor of every pool-month."""
    grid = PR.month_grid(Book(spark, root).pool_batch, horizon)
    return PR.seasoning_ramp(grid, months).select("pool_id", "t", "loan_month", "season")


def smm_matrix(spark: SparkSession, root: str, speed: float = 1.5,
               horizon: int = 360) -> DataFrame:
    """Each pool's whole SMM path as one array."""
    return PR.smm_matrix(Book(spark, root).pool_batch, PR.Psa(speed), horizon)


def smm_to_cpr(spark: SparkSession, root: str, speed: float = 1.5,
               horizon: int = 360) -> DataFrame:
    """Each pool's SMM path annualized element by element."""
    m = smm_matrix(spark, root, speed, horizon)
    return m.select("pool_id", S.smm_array_to_cpr("smm").alias("cpr"))


# --- scenario-driven projections -----------------------------------------

REFI_KEY = ("refi", 1)


def refi_incentive(spark: SparkSession, root: str, horizon: int = 12) -> DataFrame:
    """Each pool-month lined up with each valid scenario's rate."""
    book = Book(spark, root)
    out = PR.refi_incentive(PR.alike(book.pool_batch, "age", "wac"), book.rates(horizon), horizon)
    return PR.each_pool(out).select("pool_id", "scenario_id", "t", "mortgage_rate", "incentive")


def project_refi_scurve(spark: SparkSession, root: str, horizon: int = 12,
                        model_key: tuple[str, int] = REFI_KEY) -> DataFrame:
    """S-curve speeds per pool, valid scenario and month."""
    book = Book(spark, root)
    model = book.model(*model_key)
    out = PR.project_refi_scurve(PR.alike(book.pool_batch, "age", "wac"), book.rates(horizon), model, horizon)
    return PR.each_pool(out).select("pool_id", "scenario_id", "t", "incentive", "smm", "cpr")


# --- every registered model in one pass --------------------------------------

def _model_struct(registry: DataFrame) -> DataFrame:
    """Each model of a registry as the struct ``_m``."""
    return registry.select(F.struct(
        "model_id", F.col("model_version").cast("long").alias("model_version"), "model_type", "param",
        *[F.col(f"scurve_{c}").alias(c) for c in ("floor", "ceiling", "midpoint", "steepness")],
        F.col("scurve_seasoning_months").alias("seasoning")).alias("_m"))


def _models_cpr(loan_month: Column, incentive: Column) -> Column:
    """CPR of the exploded model ``_m`` for a pool-month."""
    def m(c):
        return F.col(f"_m.{c}")
    return PR.model_cpr(m("model_type"), m("param"), m("floor"), m("ceiling"), m("midpoint"),
                        m("steepness"), m("seasoning"), loan_month, incentive)


def project_models_frame(pools: DataFrame, models: DataFrame, rates: DataFrame,
                         horizon: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pool-level speeds of every model: rate-free ones once, S-curves per scenario.

    One pass over the pools: each pool-month is paired with every model
    (a broadcast join of the registry), then a broadcast left join on
    (t, model kind) adds the scenario rates to S-curve rows only.  Rate-free
    rows match no rate and keep a null scenario_id; S-curve rows without a
    valid scenario are dropped.

    Columns: model_id, model_version, model_type, scenario_id, pool_id, t,
    smm, cpr, plus ``keep`` pool columns.
    """
    out_cols = ["model_id", "model_version", "model_type", "scenario_id", "pool_id", "t",
                "smm", "cpr", *keep]
    models = models.where(F.col("model_type").isin("CONST_CPR", "PSA", "REFI_SCURVE"))
    base = ["pool_id", "age", "wac", *keep]
    grid = PR.month_grid(pools.select(*dict.fromkeys(base)), horizon)
    g = PR.paired(grid, _model_struct(models)).withColumn("_kind", F.col("_m.model_type"))
    r = (PR.scenario_rates(rates, horizon)
         .select("scenario_id", "t", "mortgage_rate")
         .withColumn("_kind", F.lit("REFI_SCURVE")))
    g = PR.join_rates(g, r, on=["t", "_kind"], how="left")
    g = g.where((F.col("_kind") != "REFI_SCURVE") | F.col("scenario_id").isNotNull())
    g = (g.withColumn("_incentive", F.col("wac") - F.col("mortgage_rate"))
          .withColumn("cpr", _models_cpr(F.col("loan_month"), F.col("_incentive")))
          .withColumn("smm", S.cpr_to_smm("cpr")))
    return g.select(F.col("_m.model_id").alias("model_id"),
                    F.col("_m.model_version").alias("model_version"),
                    F.col("_m.model_type").alias("model_type"),
                    *[c for c in out_cols if c not in ("model_id", "model_version", "model_type")])


def project_models(spark: SparkSession, root: str, horizon: int = 12) -> DataFrame:
    """The pool batch under every registered model (S-curves per valid scenario)."""
    book = Book(spark, root)
    pools = PR.alike(book.pool_batch, "age", "wac")
    out = project_models_frame(pools, book.registry, book.rates(horizon), horizon, keep=("pools",))
    return PR.each_pool(out)


def weighted_speed(df: DataFrame, keys: list[str], weight: str = "balance",
                   smm: str = "smm", n_name: str = "n_pools") -> DataFrame:
    """Per ``keys``: pools, weight-averaged SMM (null if weights sum to 0), CPR.

    Rows stand for one pool each, or for the ``n`` pools of a group.
    """
    agg = (df.groupBy(*keys)
           .agg(F.sum("n" if "n" in df.columns else F.lit(1)).cast("long").alias(n_name),
                F.sum(F.col(weight) * F.col(smm)).alias("_ws"),
                F.sum(weight).alias("_w")))
    return (agg.withColumn("smm_avg", F.when(F.col("_w") != 0, F.col("_ws") / F.col("_w")))
               .withColumn("cpr", S.smm_to_cpr("smm_avg"))
               .drop("_ws", "_w"))


# A stored row has the speeds, month by month, of all its pools under one model and scenario.
RESULT_SCHEMA = ("model_id string, pools array<struct<pool_id: bigint>>, balance double, smm array<double>,"
                 " cpr array<double>, model_version bigint, scenario_id bigint")


def write_model_speeds(book: Book, path: str, horizon: int) -> DataFrame:
    """Store the pool batch's speeds under every registered model, and read them back.

    They are those of ``project_models``, partitioned by model_version and
    scenario_id.  Pools of equal age and coupon share a row, ``balance`` being
    their sum; ``stored_speeds`` gives each pool and month a row.
    """
    from poolspeed.sources.store import write_table
    models = _model_struct(book.registry.where(F.col("model_type").isin("CONST_CPR", "PSA", "REFI_SCURVE")))
    paths = PR.speed_paths(PR.alike(book.pool_batch, "age", "wac", balance=True), models, book.rates(horizon), horizon,
                           lambda t: _models_cpr(S.loan_month("age", F.lit(t)), F.col("wac") - F.col("rates")[t]))
    write_table(paths, path, ["model_version", "scenario_id"], rebalance=False)
    return book.spark.read.schema(RESULT_SCHEMA).parquet(path)


def stored_speeds(spark: SparkSession, path: str) -> DataFrame:
    """Stored speeds with a row for each model, scenario, pool and month."""
    stored = spark.read.schema(RESULT_SCHEMA).parquet(path).drop("balance")
    return PR.each_pool(PR.each_month(stored))


def audit_stamp(spark: SparkSession, root: str, out_dir: str | None = None,
                horizon: int = 12) -> DataFrame:
    """Write every model's results partitioned by stamp, then list the stamps.

    Results go to ``<out>/results`` partitioned by model_version and
    scenario_id; the listing is read back from that table, so each stamp's
    row count, a row being a month of a pool, is what was stored.
    """
    from poolspeed.session import output_dir
    out = output_dir(spark, "audit_stamp", out_dir, root)
    stored = write_model_speeds(Book(spark, root), f"{out}/results", horizon)
    return (stored.groupBy("model_id", "model_version", "scenario_id")
            .agg(F.sum(F.size("pools") * F.size("smm").cast("long")).alias("n_rows"),
                 F.sum(F.size("pools")).alias("n_pools"),
                 (F.max(F.size("smm")) - 1).alias("max_t")))


def model_book_projection(spark: SparkSession, root: str, out_dir: str | None = None,
                          horizon: int = 12) -> DataFrame:
    """Book under every valid model and scenario: write stamped results, return averages.

    Invalid models and scenarios are rejected before projecting (only the
    registry and checked scenarios are used).  Pool-level results, stamped
    with model_id, model_version and scenario_id, replace the stored run.
    """
    from poolspeed.session import output_dir
    out = output_dir(spark, "model_book_projection", out_dir, root)
    stored = write_model_speeds(Book(spark, root), f"{out}/results", horizon).withColumn("n", F.size("pools"))
    return weighted_speed(PR.each_month(stored.drop("pools")), ["model_id", "model_version", "scenario_id", "t"]).select(
        "model_id", "model_version", "scenario_id", "t", "n_pools", "smm_avg", "cpr")


# --- the stamped PSA run -----------------------------------------------------

PSA_RUN_KEY = ("psa150", 2)


def psa_projection_run(spark: SparkSession, root: str, out_dir: str | None = None,
                       horizon: int = 12, model_key: tuple[str, int] = PSA_RUN_KEY) -> DataFrame:
    """Ingest the book month's tapes, quarantine invalid pools, project at 150 PSA.

    Only the book month is ingested, and its clean and quarantine tables are
    replaced.  Results are stamped with the model key and replace
    the run's partition (model_version) on rerun.
    """
    from poolspeed.operators.pools import pool_batch
    from poolspeed.plans.tapes import read_clean, tape_ingest_write
    from poolspeed.session import output_dir
    from poolspeed.sources.store import write_table
    book = Book(spark, root)
    out = output_dir(spark, "psa_projection_run", out_dir, root)
    clean_path = tape_ingest_write(book, f"{out}/ingest", month=book.book_month)
    clean = read_clean(spark, clean_path)
    pools = pool_batch(clean, book.book_month)
    model = book.model(*model_key)
    if not isinstance(model, PR.Psa):
        raise ValueError(f"{model_key} is not a PSA model")
    res = (PR.project_psa(pools, model, horizon)
           .select("pool_id", "t", "loan_month", "smm", "cpr")
           .withColumn("model_id", F.lit(model.model_id)))
    # The run's own partition is replaced as a whole, even when no rows are left.
    path = f"{out}/results/model_version={model.model_version}"
    write_table(res, path)
    return (spark.read.schema(res.schema).parquet(path)
            .withColumn("model_version", F.lit(model.model_version).cast("long")))

