"""Scenario jobs: one long rate table, coverage checks and the scenario load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poolspeed.operators import reduction as RD
from poolspeed.operators import scenarios as SC
from poolspeed.plans.context import Book
from poolspeed.session import cut_lineage, output_dir
from poolspeed.sources.store import write_table


def scenario_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Rate paths from rows and arrays as one long table."""
    return Book(spark, root).long_rates


def scenario_check(spark: SparkSession, root: str, horizon: int = 360) -> DataFrame:
    """Status per scenario for a horizon, plus requested scenarios that are missing."""
    book = Book(spark, root)
    return SC.scenario_check(book.long_rates, horizon, book.tables.projection_runs)


def scenario_load(spark: SparkSession, root: str, out_dir: str | None = None,
                  horizon: int = 360) -> DataFrame:
    """Write the long scenario table and per-scenario status; return the summary."""
    from poolspeed.session import output_dir
    from poolspeed.sources.store import write_table
    book = Book(spark, root)
    out = output_dir(spark, "scenario_load", out_dir, root)
    write_table(book.long_rates, f"{out}/rates", ["source"])
    long_rates = spark.read.parquet(f"{out}/rates").select(
        "scenario_id", F.col("t").cast("int"), "mortgage_rate", "source")
    summary = SC.scenario_summary(book.tables.rate_paths, book.tables.rate_curves,
                                  long_rates, horizon)
    write_table(summary, f"{out}/status")
    return spark.read.parquet(f"{out}/status")


def scenario_reduction(spark: SparkSession, root: str, out_dir: str | None = None, most: int = 10,
                       horizon: int = 360) -> DataFrame:
    """At most ten weighted paths in place of each scenario set, with the error that makes.

    The chosen paths are written to ``<out>/rate_paths.parquet`` in the form of
    the input table, with their weights, so that projections can read them.
    """
    book = Book(spark, root)
    out = output_dir(spark, "scenario_reduction", out_dir, root)
    sets = book.tables.rate_paths.select("set_name", "scenario_id").distinct()
    rates = (book.rates(horizon).groupBy("scenario_id")
             .agg(F.array_sort(F.collect_list(F.struct("t", "mortgage_rate")))["mortgage_rate"].alias("path")))
    paths = cut_lineage(sets.join(rates, "scenario_id").select("set_name", "scenario_id", "path"))
    counts = (RD.represented(paths, RD.reduced_sets(paths, most)).groupBy("set_name", F.col("chosen_id").alias("scenario_id"))
              .agg(F.count("*").alias("n"), F.sum("distance").alias("far")))
    of_set = Window.partitionBy("set_name")  # at most ``most`` rows
    chosen = cut_lineage(counts.withColumn("n_scenarios", F.sum("n").over(of_set)).select(
        "set_name", F.row_number().over(of_set.orderBy(F.desc("n"), "scenario_id")).alias("path_no"), "scenario_id",
        (F.col("n") / F.col("n_scenarios")).alias("weight"), "n_scenarios",
        (F.sum("far").over(of_set) / F.col("n_scenarios")).alias("error")))
    write_table(paths.join(chosen, ["set_name", "scenario_id"]).select(
        "scenario_id", F.posexplode("path").alias("t", "mortgage_rate"), "set_name", "weight"), f"{out}/rate_paths.parquet")
    return chosen
