"""Number of tokens of every document, without storing token ids."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed.llm.pretokens import PretokenEncoder
from poolspeed.llm.shared import chunks


def token_counts(docs: DataFrame, tokenizer: str, limit: int,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row of ``docs``.

    ``tokenizer`` is the text of a ``tokenizers`` file.  The pieces of each
    distinct pre-token are counted once per task and joined there to
    each document's pre-token frequencies, so nothing is shuffled and no ids
    are kept.  A null text counts as empty; repeated rows stay repeated; other
    columns of ``docs`` are ignored.
    """
    def count(batches):
        known = PretokenEncoder(tokenizer)
        for batch in chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(known.counts(batch.column(1)), pa.int64())],
                ["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long")
            .select(F.col("key").alias(key), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))
