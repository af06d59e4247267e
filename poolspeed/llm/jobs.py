"""The text operators applied to the tables of one folder.

Each job takes (spark, folder), reads the folder's ``documents`` (and
``benchmark`` where named) and returns one row per document or finding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.llm.fingerprints import fingerprinted
from poolspeed.llm.language import fit, identified
from poolspeed.llm.lattice import vocabulary
from poolspeed.llm.leakage import leaks
from poolspeed.llm.near_copies import near_copies
from poolspeed.llm.packing import pack
from poolspeed.llm.periodic import with_runs
from poolspeed.llm.pretokens import tokenizer_file
from poolspeed.llm.repeats import without_repeats
from poolspeed.llm.scoring import scored
from poolspeed.llm.sharding import shard
from poolspeed.llm.shared import shared_path
from poolspeed.llm.token_counts import token_counts
from poolspeed.llm.token_files import read_token_files, token_checksums, write_token_files
from poolspeed.llm.url_rules import Rule, judged
from poolspeed.sources.tables import table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary, flagging over 1,024."""
    return token_counts(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), limit=1024)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 8 shards of nearly equal bytes, with their place in each."""
    return shard(documents(spark, folder), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in the corpus's token files, read back from them."""
    path = shared_path(spark, "token-files")
    write_token_files(documents(spark, folder), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_checksums(read_token_files(spark, path))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 4,096 tokens."""
    return pack(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), end_id=1, size=4096)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to passages of 35 words that occur elsewhere."""
    return (without_repeats(documents(spark, folder).select("doc_id", "text"), width=35)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies (5-word shingles, similarity 0.75) and who stays."""
    return near_copies(documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, of an edited copy, and how alike they are."""
    return fingerprinted(documents(spark, folder))


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document is in, by the checksum of its doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    docs = documents(spark, folder)
    return (identified(docs, fit(docs.filter(_fold(4) != 2)))
            .select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"),
                    "lang_pred", "score", "ambiguous"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain an item of the ``benchmark`` table, and where."""
    return leaks(documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document; a tenth of them is held out of training."""
    held_out = F.coalesce(_fold(10) == 0, F.lit(False))
    docs = documents(spark, folder)
    scores = scored(docs, ~held_out, *vocabulary("piece_bpe_32k.model"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def run_summary(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, its strongest run, and digests of the rest.

    ``runs_sha256`` covers a line ``start,length,period`` for each run, and
    ``collapsed_sha256`` the text without the repeats.
    """
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    start, length, period = (F.col(f"strongest.{c}") for c in ("start", "length", "period"))
    return with_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start, length, period,
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


#: Sites and folders whose pages are taken or left out.
PAGE_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]

#: What ``page_verdicts`` returns, as DuckDB SQL.
PAGE_VERDICTS_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
parts AS (
    SELECT page_id,
           coalesce(translate(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'),
                    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
           coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path
    FROM pages),
fits AS (
    SELECT page_id, max_by(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
           max_by(verdict, length(rule_host || rule_path)) AS verdict
    FROM parts JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
    GROUP BY page_id)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN fits USING (page_id)
"""


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and the rule that says so."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url")
    return judged(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
