"""Operator laws on small rows built here, odd cases included."""

from datetime import datetime

from pyspark.sql import functions as F

from starforge.operators import merge, quality
from starforge.operators.keys import content_bucket, dedupe_by_key, dense_ids, latest_per_key
from starforge.operators.reshape import collapse_flags, patch_cells, pivot_categories, sample_rows, unpivot
from starforge.operators.util import anti_join_null_safe


def rows(df, *order):
    return sorted((tuple(r) for r in (df.orderBy(*order) if order else df).collect()), key=repr)


def test_dense_ids_are_dense_and_follow_order(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("k"), (F.col("id") * 7 % 101).alias("v"))
    out = dense_ids(df, "rid", order=["k", "v"], bucket=F.col("k")).collect()
    ids = sorted(r.rid for r in out)
    assert ids == list(range(1, 501))
    by_id = sorted(out, key=lambda r: r.rid)
    keys = [(r.k, r.v) for r in by_id]
    assert keys == sorted(keys)


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 300).select((F.col("id") % 11).alias("a"), (F.col("id") % 7).alias("b"))
    one = rows(dense_ids(df.coalesce(1), "rid", order=["a", "b"], bucket=F.col("a")))
    many = rows(dense_ids(df.repartition(13), "rid", order=["a", "b"], bucket=F.col("a")))
    assert one == many


def test_dense_ids_handle_null_buckets_and_start(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (1, 3), (2, 4)], "a int, b int")
    out = dense_ids(df, "rid", order=["a", "b"], bucket=F.col("a"), start=10).orderBy("rid").collect()
    assert [r.rid for r in out] == [10, 11, 12, 13]
    assert [r.a for r in out][:2] == [None, None]


def test_dense_ids_with_hash_buckets(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("x"))
    ids = sorted(r.rid for r in dense_ids(df, "rid").collect())
    assert ids == list(range(1, 1001))


def test_content_bucket_is_the_md5_prefix(spark):
    import hashlib
    df = spark.createDataFrame([(datetime(2018, 11, 1, 19, 33, 28, 200000), None, "paid")],
                               "t timestamp, u int, level string")
    got = df.select(content_bucket(df, ["t", "u", "level"])).first()[0]
    text = "\u001f".join(["1541100808200", "paid"])
    assert got == int(hashlib.md5(text.encode()).hexdigest()[:4], 16)


def test_default_ids_follow_bucket_then_order(spark):
    df = spark.range(0, 400).select((F.col("id") % 9).alias("a"), (F.col("id") % 5).alias("b"))
    out = dense_ids(df, "rid", order=["a", "b"], distinct=True)
    got = [(r.a, r.b) for r in out.orderBy("rid").collect()]
    assert len(got) == 45 and sorted(r.rid for r in out.collect()) == list(range(1, 46))
    with_bucket = out.withColumn("bk", content_bucket(out, ["a", "b"])).orderBy("rid").collect()
    keys = [(r.bk, r.a, r.b) for r in with_bucket]
    assert keys == sorted(keys)


def test_latest_per_key_keeps_ties_and_drops_null_keys(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 3, "c"), (None, 9, "d"), (2, None, "e")],
                               "k int, ts int, v string")
    assert rows(latest_per_key(df, ["k"], "ts")) == sorted([(1, 5, "a"), (1, 5, "b")], key=repr)


def test_latest_per_key_where_applies_after_ranking(spark):
    df = spark.createDataFrame([(1, 5, "Home"), (1, 3, "NextSong"), (2, 4, "NextSong")], "k int, ts int, page string")
    out = latest_per_key(df, ["k"], "ts", where=F.col("page") == "NextSong")
    assert rows(out) == [(2, 4, "NextSong")]


def test_dedupe_by_key_first_and_last(spark):
    df = spark.createDataFrame([(1, 2, "x"), (1, 1, "y"), (2, 1, None)], "k int, o int, v string")
    assert rows(dedupe_by_key(df, ["k"], ["o"], "first")) == sorted([(1, 1, "y"), (2, 1, None)], key=repr)
    assert rows(dedupe_by_key(df, ["k"], ["o"], "last")) == sorted([(1, 2, "x"), (2, 1, None)], key=repr)


def test_insert_ignore_laws(spark):
    target = spark.createDataFrame([("s1", "old")], "id string, v string")
    batch = spark.createDataFrame([("s1", "new", 1), ("s2", "b", 2), ("s2", "a", 1)], "id string, v string, o int")
    merged = merge.insert_ignore(target, batch, ["id"], ["o"])
    assert rows(merged) == sorted([("s1", "old"), ("s2", "a")], key=repr)
    again = merge.insert_ignore(merged, batch, ["id"], ["o"])
    assert rows(again) == rows(merged)
    empty = spark.createDataFrame([], "id string, v string")
    assert rows(merge.insert_ignore(empty, batch, ["id"], ["o"])) == sorted([("s1", "new"), ("s2", "a")], key=repr)


def test_upsert_columns_updates_only_listed_columns_even_to_null(spark):
    target = spark.createDataFrame([(1, "Ann", "free")], "id int, name string, level string")
    batch = spark.createDataFrame([(1, "Anna", "paid", 1), (1, "Anne", None, 2), (2, "Bo", "free", 1)],
                                  "id int, name string, level string, o int")
    merged = merge.upsert_columns(target, batch, ["id"], ["level"], ["o"])
    assert rows(merged) == sorted([(1, "Ann", None), (2, "Bo", "free")], key=repr)
    assert rows(merge.upsert_columns(merged, batch, ["id"], ["level"], ["o"])) == rows(merged)


def test_upsert_rows_last_write_wins_and_replay_is_harmless(spark):
    target = spark.createDataFrame([(1, "a"), (None, "n")], "k int, v string")
    batch = spark.createDataFrame([(1, "b", 1), (1, "c", 2), (None, "m", 1)], "k int, v string, o int")
    merged = merge.upsert_rows(target, batch, ["k"], ["o"])
    assert rows(merged) == sorted([(1, "c"), (None, "m")], key=repr)
    assert rows(merge.upsert_rows(merged, batch, ["k"], ["o"])) == rows(merged)


def test_anti_join_is_null_safe(spark):
    left = spark.createDataFrame([(None,), (1,), (2,)], "k int")
    right = spark.createDataFrame([(None,), (1,)], "k int")
    assert rows(anti_join_null_safe(left, right, ["k"])) == [(2,)]


def test_collapse_flags_equals_melt_then_last(spark):
    df = spark.createDataFrame([(1, "doggo", "None", "pupper", "None"), (2, "None", "None", "None", "None"),
                                (3, "doggo", "floofer", "None", "puppo")], "id int, a string, b string, c string, d string")
    collapsed = rows(collapse_flags(df, ["a", "b", "c", "d"], "stage"))
    melted = unpivot(df, ["id"], ["a", "b", "c", "d"], "col", "stage")
    last = rows(dedupe_by_key(melted.drop("col"), ["id"], ["stage"], "last"))
    assert collapsed == last == sorted([(1, "pupper"), (2, "None"), (3, "puppo")], key=repr)


def test_pivot_categories_missing_group_is_null(spark):
    df = spark.createDataFrame([("c1", "A", 1), ("c1", "B", 2), ("c2", "A", 3)], "city string, g string, n int")
    out = rows(pivot_categories(df, ["city"], "g", "n", {"A": "a_n", "B": "b_n", "C": "c_n"}))
    assert out == sorted([("c1", 1, 2, None), ("c2", 3, None, None)], key=repr)


def test_patch_cells_casts_and_last_correction_wins(spark):
    df = spark.createDataFrame([(1, "x", 10), (2, "y", 20)], "id bigint, name string, score int")
    fixes = spark.createDataFrame([(1, "score", "13", 1), (1, "score", "14", 2), (2, "name", "z", 1)],
                                  "id bigint, column string, value string, seq int")
    assert rows(patch_cells(df, "id", fixes)) == sorted([(1, "x", 14), (2, "z", 20)], key=repr)


def test_sample_rows_is_reproducible(spark):
    df = spark.range(0, 200).withColumnRenamed("id", "k")
    a = rows(sample_rows(df, "k", 5, "42"))
    b = rows(sample_rows(df.repartition(7), "k", 5, "42"))
    assert a == b and len(a) == 5


def test_checks_pass_and_fail(spark):
    empty = spark.createDataFrame([], "k int")
    full = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    counts = quality.table_counts({"empty": empty, "full": full})
    try:
        quality.raise_on_empty(counts)
        raised = False
    except ValueError as err:
        raised = "empty" in str(err)
    assert raised
    quality.raise_on_empty(quality.table_counts({"full": full}))
    key = quality.check_key_present(full, ["k"]).first()
    assert (key.row_count, key.null_keys, key.passed) == (3, 1, False)
    dup = quality.check_group_size(full, ["k"], 1, drop_null_keys=True).collect()
    assert [(r.k, r.row_count) for r in dup] == [(1, 2)]


def test_constraint_check_counts_wide_multibyte_text(spark):
    # Made-up rows: one key repeated, one null key, one value of 258 UTF-8 bytes.
    df = spark.createDataFrame([("a", "é" * 129), ("a", "ok"), (None, "x")], "k string, t string")
    r = quality.check_constraints({"t": (df, ["k"])}).first()
    assert (r.null_keys, r.duplicate_keys, r.over_width, r.passed) == (1, 1, 1, False)


def test_check_references_counts_orphans(spark):
    facts = spark.createDataFrame([("A",), ("B",), ("B",), (None,)], "code string")
    dim = spark.createDataFrame([("A",)], "code string")
    out = quality.check_references(facts, "code", dim, "code").collect()
    assert [(r.code, r.record_count) for r in out] == [("B", 2)]


def test_dense_ids_split_a_large_group_of_copies(spark):
    hot = spark.range(0, 50).select(F.lit("same").alias("v"))
    rest = spark.range(0, 10).select(F.col("id").cast("string").alias("v"))
    out = dense_ids(hot.unionByName(rest), "rid", piece_rows=7).collect()
    assert sorted(r.rid for r in out) == list(range(1, 61))
    assert sum(1 for r in out if r.v == "same") == 50


def test_dense_ids_keep_copies_consecutive_below_the_piece_size(spark):
    df = spark.createDataFrame([("a",)] * 5 + [("b",)] * 3, "v string")
    out = dense_ids(df, "rid").orderBy("rid").collect()
    runs = [r.v for r in out]
    assert runs in (["a"] * 5 + ["b"] * 3, ["b"] * 3 + ["a"] * 5)


def test_running_totals_match_a_plain_window(spark):
    from pyspark.sql import Window
    from starforge.operators.keys import running_totals
    df = spark.range(0, 200).select((F.col("id") % 3).alias("p"), F.col("id").alias("o"), (F.col("id") % 5).alias("v"))
    w = Window.partitionBy("p").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    expected = rows(df.withColumn("t", F.sum("v").over(w)))
    got = rows(running_totals(df, ["p"], "o", {"t": "v"}, chunk_rows=7).select("p", "o", "v", "t"))
    assert got == expected
    w_ex = Window.partitionBy("p").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    expected_ex = rows(df.withColumn("t", F.coalesce(F.sum("v").over(w_ex), F.lit(0))))
    got_ex = rows(running_totals(df, ["p"], "o", {"t": "v"}, chunk_rows=11, inclusive=False).select("p", "o", "v", "t"))
    assert got_ex == expected_ex


def test_small_partitions_read_back_as_written_and_replace_earlier_ones(spark):
    from starforge.operators.sinks import read_small_partitions, write_small_partitions
    from starforge.session import fresh_dir

    names = ["a", "é/ü=100%", "it's [b]: c?", None, "", " x", "a"]  # made up for the test
    wanted = spark.createDataFrame([(i, n, 1990 + i % 2 if i else None, i / 3) for i, n in enumerate(names)], "id INT, name STRING, year INT, size DOUBLE")
    path, by = fresh_dir(spark, "small partitions"), ["year", "name"]
    write_small_partitions(spark.createDataFrame([(9, "old", 1980, 1.0)], wanted.schema), path, by)
    write_small_partitions(wanted, path, by)
    # As in every table partitioned by text, an empty partition value reads as null.
    expected = rows(wanted.withColumn("name", F.expr("nullif(name, '')")))
    assert rows(read_small_partitions(spark, path, wanted.schema, by)) == expected
    assert rows(spark.read.schema(wanted.schema).parquet(path).select(wanted.columns)) == expected
    write_small_partitions(wanted.limit(0), path, by)
    assert rows(read_small_partitions(spark, path, wanted.schema, by)) == []


def test_a_large_partition_is_read_in_pieces_and_small_ones_together(tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from starforge.operators.sinks import READ_ROWS, _partition_rows

    sizes = {"year=1999/name=large": 3 * READ_ROWS, "year=__HIVE_DEFAULT_PARTITION__/name=a%2Fb": 2, "year=2001/name=c": 0, "year=2002/name=d": 1}
    for folder, size in sizes.items():
        (tmp_path / folder).mkdir(parents=True)
        pq.write_table(pa.table({"id": pa.array([*range(size)], pa.int64())}), tmp_path / folder / "part-0.parquet")
        (tmp_path / folder / ".unfinished").touch()
    batches = [*_partition_rows([f"/{folder}" for folder in sizes], str(tmp_path), ["year", "name"], ["id"])]
    assert [b.num_rows for b in batches] == [READ_ROWS] * 3 + [3]
    assert batches[-1].to_pylist() == [{"year": None, "name": "a/b", "id": 0}, {"year": None, "name": "a/b", "id": 1},
                                       {"year": "2002", "name": "d", "id": 0}]


def test_small_partitions_are_counted_from_their_files(spark, tmp_path):
    from starforge.operators.sinks import count_small_partitions, write_small_partitions

    path = str(tmp_path / "counted")
    rows = spark.range(500).selectExpr("id % 40 AS year", "CAST(id % 3 AS STRING) AS artist", "id")
    for wanted in (rows, rows.limit(0)):
        write_small_partitions(wanted, path, ["year", "artist"])
        counted = count_small_partitions(spark, path, rows.schema, ["year", "artist"])
        assert [r.row_count for r in counted.collect()] == [wanted.count()]


def test_independent_jobs_run_at_once_and_pass_on_their_errors(spark):
    import threading

    import pytest

    from starforge.operators.util import run_together

    both = threading.Barrier(2, timeout=60)
    run_together(spark, both.wait, both.wait)
    with pytest.raises(ZeroDivisionError):
        run_together(spark, lambda: spark.range(3).count(), lambda: 1 // 0)
