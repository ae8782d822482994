"""The corpus pipeline's stages, each on what the one before kept."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from streamkit.llm.quality import quality_scores


def test_stages_keep_columns_and_clean_documents(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        counts.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
            assert docs.where(F.col("n_chars") != F.length("text")).count() == 0
    assert counts == sorted(counts, reverse=True)
    assert counts[0] / 2 < counts[-1] < counts[0]


def test_documents_that_are_copies_throughout_go(spark, tmp_path):
    text = "\n".join(f"line {i} " + "word " * 20 for i in range(4))
    rows = [(1, text, 0), (2, text, 0), (3, text + "\nown line", 0), (4, "", 0), (5, None, 0), (6, " \n", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path)).collect()}
    assert got == {1: text, 3: "own line", 4: "", 5: None, 6: " \n"}


def test_texts_that_the_classifier_rejects_go(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    scores = quality_scores(docs, labels)
    assert scores.where("predicted = 0 and score >= 0.5").count() > 0
    kept = {r["doc_id"] for r in corpus_pipeline.drop_poor_texts(spark, docs, folder).collect()}
    assert kept == {r["doc_id"] for r in scores.where("predicted = 1").collect()}
    labels.limit(0).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.drop_poor_texts(spark, docs, str(tmp_path)).count() == docs.count()
