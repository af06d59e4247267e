"""Auditing past projections: what a request gave then, and what it gives now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.functions import speeds as S
from poolspeed.functions.text import norm_code
from poolspeed.operators import history as H
from poolspeed.operators import models as M
from poolspeed.operators import projection as PR
from poolspeed.operators.pools import pool_ingest
from poolspeed.plans.context import Book
from poolspeed.plans.projections import weighted_speed
from poolspeed.plans.runs import BROADCAST_RUNS, request_status
from poolspeed.session import cut_lineage, small_side

#: A time after every delivery: what is known then is what is known today.
TODAY = "9999-12-31"
ASKED = ["run_id", "side"]


def resolved_requests(requests: DataFrame, models: DataFrame, rates: DataFrame) -> DataFrame:
    """Requests with the model, status and rates known at their ``time``.

    ``rates`` becomes an array of (t, mortgage_rate) inside the horizon; it is
    null where the model needs none.  ``model`` is null where none was valid.
    """
    fields = F.struct("model_version", "model_type", "param", *M.SCURVE_FIELDS)
    known = small_side(models.select(F.col("model_id").alias("_id"), fields.alias("_model"), "known_from",
                                     "known_until"), M.MAX_REGISTRY_ROWS)
    wanted = (F.col("model_id") == F.col("_id")) & H.known_at(F.col("time")) & (
        F.col("model_version").isNull() | (F.col("model_version") == F.col("_model.model_version")))
    # Without a version, the latest valid one counts: the greatest struct.
    chosen = requests.join(known, wanted).groupBy(*ASKED).agg(F.max("_model").alias("model"))
    asked = requests.join(chosen, ASKED, "left").withColumn("model_type", F.col("model.model_type"))

    driven = asked.where("model_type = 'REFI_SCURVE' AND scenario_id IS NOT NULL")
    rate, inside = F.col("mortgage_rate"), (F.col("t") >= 0) & (F.col("t") < F.col("horizon"))
    months = (rates.join(small_side(driven.select(*ASKED, "scenario_id", "time", "horizon"), BROADCAST_RUNS),
                         "scenario_id")
              .where(H.known_at(F.col("time")))
              .groupBy(*ASKED, "t", inside.alias("inside"))
              .agg(F.min(rate).alias("mortgage_rate"),
                   F.max((rate.isNull() | F.isnan(rate)).cast("int")).alias("bad"),
                   F.count_distinct(rate).alias("n")))
    cover = months.groupBy(*ASKED).agg(
        F.count_if("inside").alias("_months"),
        F.max(F.when(F.col("inside") & ((F.col("bad") == 1) | (F.col("n") > 1)), 1).otherwise(0)).alias("_inv"),
        F.collect_list(F.when(F.col("inside"), F.struct("t", "mortgage_rate"))).alias("rates"),
        F.lit(1).alias("_sid"))
    status, detail = request_status()
    return asked.join(cover, ASKED, "left").select(
        *requests.columns, "model", "rates", status.alias("status"), detail.alias("detail"))


def projected_requests(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Average speeds per request and month, over the records current at its ``time``.

    A pool's speed depends on its age and coupon only, so equal pools of a
    request become one row before the months multiply them.
    """
    asked = small_side(requests.select(*ASKED, "time", F.col("as_of").alias("_month"),
                                       norm_code("issuer").alias("_issuer")), BROADCAST_RUNS)
    of_request = ((F.col("as_of") == F.col("_month")) & H.known_at(F.col("time"))
                  & (F.col("_issuer").isNull() | (F.col("issuer") == F.col("_issuer"))))
    alike = (pool_ingest(records.where(S.valid_age("age")).join(asked, of_request), tuple(ASKED))
             .groupBy(*ASKED, "age", "wac").agg(F.sum("balance").alias("balance"), F.count("*").alias("n")))
    plans = requests.select(*ASKED, "model", F.explode(F.sequence(F.lit(0), F.col("horizon") - 1)).alias("t"),
                            F.map_from_entries("rates").alias("_rates"))
    plans = plans.withColumn("mortgage_rate", F.col("_rates")[F.col("t")]).drop("_rates")
    month = alike.join(small_side(plans, PR.BROADCAST_RATE_ROWS), ASKED).withColumn("loan_month", S.loan_month("age", "t"))
    cpr = PR.model_cpr(*[F.col(f"model.{c}") for c in ["model_type", "param", *M.SCURVE_FIELDS]],
                       F.col("loan_month"), F.col("wac") - F.col("mortgage_rate"))
    return weighted_speed(month.withColumn("smm", S.cpr_to_smm(cpr)), [*ASKED, "t"])


def runs_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Each request's result from the data known when it was made, beside today's.

    Tape records, models and published curves count only if they existed at
    the request's time; which record is current, which version is the latest
    and whether the request is valid are all decided anew from them.
    """
    tables = Book(spark, root).tables
    requests = tables.projection_runs.dropDuplicates(["run_id"])
    sides = requests.withColumn("side", F.lit("then")).withColumn("time", F.col("requested_at")).unionByName(
        requests.withColumn("side", F.lit("now")).withColumn("time", F.to_timestamp_ntz(F.lit(TODAY))))
    resolved = cut_lineage(resolved_requests(
        sides, H.registry_versions(tables.model_configs),
        H.rate_versions(tables.rate_paths, tables.rate_curves)).where("status = 'OK'"))
    months = small_side(resolved.select("as_of").distinct(), BROADCAST_RUNS)
    tapes = tables.pool_tapes.join(months, "as_of", "left_semi")
    records = H.record_versions(tapes, ["issuer", "age", "original_term", "balance", "wac", "note_rate"])
    found = projected_requests(resolved, records)

    def of(side: str, column: str):
        return F.max(F.when(F.col("side") == side, F.col(column)))

    return found.groupBy("run_id", "t").agg(
        F.coalesce(of("then", "n_pools"), F.lit(0)).alias("n_pools_then"),
        F.coalesce(of("now", "n_pools"), F.lit(0)).alias("n_pools_now"),
        of("then", "smm_avg").alias("smm_then"), of("now", "smm_avg").alias("smm_now"))
