"""Declared schemas and readers for the input tables.

Schemas are fixed, never inferred: a delivered file is read with the schema
below, so a malformed file fails loudly instead of silently changing types.
Timestamps are zone-free (``timestamp_ntz``); monthly values sit at 00:00 on
the first day of the month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()

POOL_TAPES = T.StructType([
    T.StructField("pool_id", T.LongType()),
    T.StructField("as_of", _NTZ),
    T.StructField("pool_code", T.StringType()),
    T.StructField("issuer", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("original_term", T.LongType()),
    T.StructField("balance", T.DoubleType()),
    T.StructField("wac", T.DoubleType()),
    T.StructField("note_rate", T.DoubleType()),
    T.StructField("scheduled_principal", T.DoubleType()),
    T.StructField("unscheduled_principal", T.DoubleType()),
    T.StructField("received_at", _NTZ),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("servicer_note", T.StringType()),
])

MODEL_CONFIGS = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("model_version", T.LongType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("param", T.DoubleType()),
    T.StructField("scurve_floor", T.DoubleType()),
    T.StructField("scurve_ceiling", T.DoubleType()),
    T.StructField("scurve_midpoint", T.DoubleType()),
    T.StructField("scurve_steepness", T.DoubleType()),
    T.StructField("scurve_seasoning_months", T.DoubleType()),
    T.StructField("created_at", _NTZ),
    T.StructField("description", T.StringType()),
])

RATE_PATHS = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("t", T.IntegerType()),
    T.StructField("mortgage_rate", T.DoubleType()),
    T.StructField("set_name", T.StringType()),
])

RATE_CURVES = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("curve_name", T.StringType()),
    T.StructField("published_at", _NTZ),
    T.StructField("mortgage_rate", T.ArrayType(T.DoubleType())),
])

PROJECTION_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("requested_at", _NTZ),
    T.StructField("requested_by", T.StringType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("model_version", T.LongType()),
    T.StructField("scenario_id", T.LongType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("as_of", _NTZ),
    T.StructField("issuer", T.StringType()),
])

MARKET_RATES = T.StructType([
    T.StructField("rate_date", _NTZ),
    T.StructField("rate_30y", T.DoubleType()),
    T.StructField("rate_15y", T.DoubleType()),
    T.StructField("published_at", _NTZ),
])

RELEASED_SPEEDS = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("model_version", T.LongType()),
    T.StructField("age", T.LongType()),
    T.StructField("wac", T.DoubleType()),
    T.StructField("mortgage_rate", T.ArrayType(T.DoubleType())),
    T.StructField("smm", T.ArrayType(T.DoubleType())),
    T.StructField("stored_at", _NTZ),
])

BEHAVIOR_CONFIGS = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("model_version", T.LongType()),
    T.StructField("burnout_rate", T.DoubleType()),
    T.StructField("seasonality", T.ArrayType(T.DoubleType())),
    T.StructField("entered_at", _NTZ),
])

SCHEMAS = {
    "behavior_configs": BEHAVIOR_CONFIGS,
    "released_speeds": RELEASED_SPEEDS,
    "pool_tapes": POOL_TAPES,
    "model_configs": MODEL_CONFIGS,
    "rate_paths": RATE_PATHS,
    "rate_curves": RATE_CURVES,
    "projection_runs": PROJECTION_RUNS,
    "market_rates": MARKET_RATES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """Read the files of table ``name`` in folder ``path`` as a stream.

    Each new file in the folder is a new delivery; ``max_files_per_trigger``
    bounds how many files one micro-batch takes and ``file_glob`` limits
    which file names belong to the table.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


class Tables:
    """Lazy access to the input tables of one folder, read once per job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
