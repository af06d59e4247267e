"""Reading every document together with the one that follows it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed.llm.shared import blocks_for

#: Bytes of text in one stretch of the order.
STRETCH_BYTES = 16 << 20
_FIRST = -(1 << 63)


def with_followers(docs: DataFrame) -> DataFrame:
    """doc_id and text in stretches of ascending doc_id, each with its follower.

    The rows of a ``stretch`` lie together in one partition in order.  After
    them, marked ``follower``, comes the first row of the next stretch; the
    first stretch follows the last.  So each row's successor is the next row,
    without sorting the whole corpus in one task.  Rows without a doc_id come
    first, and rows that share one are ordered by text.
    """
    ids = docs.select(F.coalesce("doc_id", F.lit(_FIRST)).alias("at"))
    stretches = blocks_for(docs, "text", STRETCH_BYTES)
    cuts = ids.agg(F.percentile_approx("at", [k / stretches for k in range(1, stretches)] or [0.5], 100_000)).first()[0]
    edges = np.unique(np.array(cuts or [], np.int64))

    @F.pandas_udf("int")
    def stretch(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, at.to_numpy(), "right").astype(np.int32))

    # One row for each stretch.
    firsts = ids.groupBy(stretch("at").alias("stretch")).agg(F.min("at").alias("at")).orderBy("stretch").collect()
    before = {r["at"]: firsts[k - 1]["stretch"] for k, r in enumerate(firsts)}

    @F.pandas_udf("array<struct<stretch: int, follower: boolean>>")
    def places(at: pd.Series) -> pd.Series:
        own = np.searchsorted(edges, at.to_numpy(), "right")
        return pd.Series([[{"stretch": int(k), "follower": False}]
                          + ([{"stretch": before[x], "follower": True}] if x in before else [])
                          for k, x in zip(own, at, strict=True)])

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("place", F.explode(places(F.coalesce("doc_id", F.lit(_FIRST)))))
            .select("place.*", "doc_id", "text").repartition(max(1, len(firsts)), "stretch")
            .sortWithinPartitions("stretch", "follower", "doc_id", "text"))
