"""The corpus pipeline on the small and the odd documents."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stages_keep_columns_and_rows_in_step(spark, folder, request):
    path = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{path}/documents.parquet").selectExpr("*", "1 AS score", "'x' AS size")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.written(stage(spark, docs, path), "stage")
        if name != "mix":
            assert kept.dtypes == docs.dtypes
            counts.append(kept.count())
        docs = kept
    assert counts == sorted(counts, reverse=True) and 0.7 * counts[0] < counts[-1] < counts[0]
    assert docs.columns[-1] == "repeat" and docs.count() > 0


def test_unlabelled_documents_with_letters_stay(spark):
    rows = [(1, "Some words."), (2, "слово"), (3, None), (4, ""), (5, "12 !")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "CAST(NULL AS STRING) AS lang")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 2]
