"""Stages of the corpus pipeline on small rows; all texts are made up for the tests."""

from corpus_pipeline import drop_benchmark_leaks, drop_near_copies, run


def test_documents_without_an_id_are_judged(spark, tmp_path):
    passage, plain, other = (" ".join(f"{name}{i}" for i in range(30)) for name in ("item", "plain", "other"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(5, plain), (None, plain), (None, other), (None, other), (None, f"before {passage} after")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    single = drop_near_copies(spark, docs, str(tmp_path))
    assert sorted(r.text for r in single.collect()) == sorted([plain, other, rows[4][1]])
    assert sorted(r.text for r in drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()) == sorted([plain, plain, other, other])


def test_empty_tables_and_odd_rows_pass_all_stages(spark, tmp_path):
    for name, rows in {"some": [(1, None, 7), (2, "", 7), (3, "plain words " * 3, 7), (3, "plain words " * 3, 7), (None, "other words", 7)], "none": []}.items():
        spark.createDataFrame(rows, "doc_id long, text string, n_chars long").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    assert run(spark, f"{tmp_path}/none").count() == 0
    tokens = run(spark, f"{tmp_path}/some").collect()
    assert sorted(r.doc_id for r in tokens)[:2] == [3, 3] and len(tokens) == 3 and all(r.n_tokens == len(r.token_ids) > 0 for r in tokens)
