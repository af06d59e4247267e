"""Conforming and validating pool records.

The projection formulas read a fixed pool schema: ``age`` is required and
``original_term``, ``balance``, ``wac`` and ``note_rate`` have defaults (360
months and 0.0).  ``pool_ingest`` fills the defaults, ``pool_validate`` tags
each record so bad rows are quarantined instead of failing the batch, and
``pool_batch`` picks the valid records of one reporting month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed.functions.months import ts
from poolspeed.functions.speeds import AGE_MAX, valid_age

# Defaults for the optional pool fields (months, currency, annual decimals).
POOL_DEFAULTS = {
    "original_term": 360,
    "balance": 0.0,
    "wac": 0.0,
    "note_rate": 0.0,
}

POOL_TYPES = {
    "age": "bigint",
    "original_term": "bigint",
    "balance": "double",
    "wac": "double",
    "note_rate": "double",
}


def pool_ingest(records: DataFrame, keys: tuple[str, ...] = ("pool_id", "as_of", "issuer")) -> DataFrame:
    """Conform records to the pool schema.

    ``age`` is required as a column but copied as is (it may be null or out of
    range; validation decides).  A missing or null optional field takes its
    default; NaN stays NaN.  Columns named in ``keys`` pass through first.
    """
    if "age" not in records.columns:
        raise KeyError("records have no column 'age', which every pool needs")
    cols = [F.col(k) for k in keys if k in records.columns]
    cols.append(F.col("age").cast(POOL_TYPES["age"]).alias("age"))
    for name, default in POOL_DEFAULTS.items():
        typ = POOL_TYPES[name]
        if name in records.columns:
            cols.append(F.coalesce(F.col(name).cast(typ), F.lit(default).cast(typ)).alias(name))
        else:
            cols.append(F.lit(default).cast(typ).alias(name))
    return records.select(*cols)


def pool_status(age="age"):
    """(status, detail) columns: only the age decides validity."""
    a = F.col(age) if isinstance(age, str) else age
    status = F.when(valid_age(a), F.lit("OK")).otherwise(F.lit("INVALID_ARG"))
    detail = (F.when(a.isNull(), F.lit("age is missing"))
              .when(a < 0, F.concat(F.lit("age is negative: "), a.cast("string")))
              .when(a > F.lit(AGE_MAX), F.concat(F.lit("age exceeds 4294967295: "), a.cast("string"))))
    return status, detail


def pool_validate(pools: DataFrame) -> DataFrame:
    """Add ``status`` ('OK' or 'INVALID_ARG') and ``detail`` (null when OK)."""
    status, detail = pool_status()
    return pools.withColumn("status", status).withColumn("detail", detail)


def pool_batch(conformed: DataFrame, as_of) -> DataFrame:
    """The valid conformed pools reported for month ``as_of``."""
    as_of_col = ts(as_of) if not hasattr(as_of, "_jc") else as_of
    return conformed.where((F.col("as_of") == as_of_col) & valid_age("age"))
