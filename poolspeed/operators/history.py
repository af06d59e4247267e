"""Tables as they were known at an earlier time.

Deliveries, model entries and published curves each replace what was known
before.  Here every row gets the interval ``[known_from, known_until)`` in
which it is the current one, so a question about any time is an interval
join, however many times are asked about.  Rows that are still current have
no ``known_until``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolspeed.functions.text import norm_code
from poolspeed.operators.models import KEY, registry_ok
from poolspeed.operators.tapes import ORDER_COLUMNS, delivered_lines


def known_at(time: Column) -> Column:
    """Whether a row with its interval was the current one at ``time``."""
    return (F.col("known_from") <= time) & (F.col("known_until").isNull() | (time < F.col("known_until")))


def record_versions(tapes: DataFrame, columns: list[str]) -> DataFrame:
    """Every record a pool-month ever had, with ``columns`` and its interval.

    At any time the current record is the latest delivery by then, ties to
    the greatest file_name, then line_no.  Of deliveries that arrive together
    only that one is ever current; the others are left out.
    """
    lines = delivered_lines(tapes, ["pool_id", "as_of", "received_at", *columns])
    later = Window.partitionBy("pool_id", "as_of").orderBy(*ORDER_COLUMNS)
    out = (lines.withColumn("known_from", F.col("received_at"))
           .withColumn("known_until", F.lead("received_at").over(later))
           .where(F.col("known_until").isNull() | (F.col("known_from") < F.col("known_until"))))
    if "issuer" in columns:
        out = out.withColumn("issuer", norm_code("issuer"))
    return out.select("pool_id", "as_of", *columns, "known_from", "known_until")


def registry_versions(configs: DataFrame) -> DataFrame:
    """The valid models of the registry with their interval.

    A key keeps the config entered first, so it is known from then on.
    """
    entered = configs.groupBy(*KEY).agg(F.min("created_at").alias("known_from"))
    return (registry_ok(configs).join(entered, KEY)
            .withColumn("known_until", F.lit(None).cast("timestamp_ntz")))


def rate_versions(paths: DataFrame, curves: DataFrame) -> DataFrame:
    """Long (scenario_id, t, mortgage_rate) rows with their interval.

    Paths delivered as rows carry no time and are always known; a curve is
    current until its next revision.
    """
    always = paths.select("scenario_id", "t", "mortgage_rate").distinct().select(
        "*", F.to_timestamp_ntz(F.lit("0001-01-01")).alias("known_from"),
        F.lit(None).cast("timestamp_ntz").alias("known_until"))
    revisions = Window.partitionBy("scenario_id").orderBy("published_at")
    revised = (curves.dropDuplicates(["scenario_id", "published_at"])
               .withColumn("known_until", F.lead("published_at").over(revisions))
               .select("scenario_id", F.posexplode("mortgage_rate").alias("t", "mortgage_rate"),
                       F.col("published_at").alias("known_from"), "known_until"))
    return always.unionByName(revised)
