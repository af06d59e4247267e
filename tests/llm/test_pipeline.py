"""The corpus pipeline drops what it should and leaves clean documents alone."""

from pyspark.sql import functions as F

import corpus_pipeline
from poolspeed.llm.shared import stored
from tests.llm.conftest import prose


def test_stages_take_effect_in_turn(spark, docs, texts, tmp_path):
    items = spark.createDataFrame([(1, " ".join(texts[12].split()[20:60])), (2, prose(70, 40))],
                                  "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns[:2] == ["doc_id", "text"] and docs.columns[-1] == "kept"
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert texts.keys() - kept["language"].keys() == {40, 41, 42}
    assert kept["language"].keys() - kept["near copies"].keys() == {21, 22, 23, 44}
    passages = kept["repeated passages"]
    assert len(passages[30].split()) == 34 and len(passages[31].split()) == 4 and passages[12] == texts[12]
    assert passages.keys() - kept["benchmark items"].keys() == {12}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == kept["benchmark items"].keys()


def test_one_row_stays_of_repeated_rows_and_copies_without_an_id(spark, tmp_path):
    twice, lost, shared = prose(80, 90), prose(81, 90), prose(82, 90)
    rows = [(5, twice), (5, twice), (None, lost), (7, lost), (None, lost),
            (8, shared), (9, shared), (9, prose(83, 90)), (None, prose(84, 90)), (None, prose(84, 90))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.one_of_near_copies, corpus_pipeline.without_repeated_passages):
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect()) == [
            (0, prose(84, 90)), (5, twice), (7, lost), (8, shared), (9, prose(83, 90))]


def test_documents_without_labels_stay(spark, docs, texts, tmp_path):
    spark.createDataFrame([(1, prose(70, 40))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, unlabelled, str(tmp_path)).collect()
    assert {r["doc_id"] for r in kept} == texts.keys() - {40, 41, 42}
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
