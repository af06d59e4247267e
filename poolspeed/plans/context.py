"""Shared intermediates of the named jobs.

``Book`` reads the input tables of one folder and builds, lazily and once per
job, the derived tables that many jobs start from: the current tape records,
the conformed pools, the pool batch of a month, the model registry and the
long scenario table.  Nothing here runs an action except where a plan needs
the (small, fixed-size) model registry on the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.operators import models as M
from poolspeed.operators import pools as P
from poolspeed.operators import projection as PR
from poolspeed.operators import scenarios as SC
from poolspeed.operators import tapes as TP
from poolspeed.sources.tables import Tables

POOL_FIELDS = ("age", "original_term", "balance", "wac", "note_rate")

# The reporting month whose valid pools form "the pool batch".
BOOK_MONTH = "2026-12-01"


class Book:
    def __init__(self, spark: SparkSession, root: str, book_month: str = BOOK_MONTH):
        self.spark = spark
        self.root = root
        self.book_month = book_month
        self.tables = Tables(spark, root)

    # --- tapes ---------------------------------------------------------
    @cached_property
    def records(self) -> DataFrame:
        """Current tape record per (pool_id, as_of)."""
        return TP.tape_dedup_latest(self.tables.pool_tapes)

    def current(self, *columns: str) -> DataFrame:
        """Current tape records with only the named columns (narrow scan)."""
        return TP.current_records(self.tables.pool_tapes, list(columns))

    @cached_property
    def conformed(self) -> DataFrame:
        """Tape records conformed to the pool schema (defaults filled)."""
        return P.pool_ingest(self.current("issuer", *POOL_FIELDS))

    def batch(self, month: str | None = None) -> DataFrame:
        """Valid conformed pools of a reporting month (the book by default)."""
        return P.pool_batch(self.conformed, month or self.book_month)

    @cached_property
    def pool_batch(self) -> DataFrame:
        return self.batch()

    # --- models --------------------------------------------------------
    @cached_property
    def registry_all(self) -> DataFrame:
        return M.model_registry(self.tables.model_configs)

    @cached_property
    def registry(self) -> DataFrame:
        return self.registry_all.where(F.col("status") == "OK")

    def model(self, model_id: str, model_version: int):
        """A registered model as a typed, validated Python object."""
        return as_model(M.registry_key(self.registry, model_id, model_version))

    # --- scenarios -----------------------------------------------------
    @cached_property
    def long_rates(self) -> DataFrame:
        return SC.scenario_ingest(self.tables.rate_paths, self.tables.rate_curves)

    def rates(self, horizon: int) -> DataFrame:
        """Rates (t < H) of scenarios whose path is OK for horizon H."""
        return SC.valid_rates(self.long_rates, horizon)


def as_model(row: dict):
    """Build the typed model of a registry row."""
    mt = row["model_type"]
    common = dict(model_version=int(row["model_version"]), model_id=row["model_id"])
    if mt == "CONST_CPR":
        return PR.ConstCpr(cpr=row["param"], **common)
    if mt == "PSA":
        return PR.Psa(speed=row["param"], **common)
    if mt == "REFI_SCURVE":
        return PR.RefiSCurve(floor=row["scurve_floor"], ceiling=row["scurve_ceiling"],
                             midpoint=row["scurve_midpoint"], steepness=row["scurve_steepness"],
                             seasoning_months=row["scurve_seasoning_months"], **common)
    raise ValueError(f"unknown model type {mt!r}")
