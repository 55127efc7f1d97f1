"""Readers and writers: label files, typed staging and exact CSV round trips."""

import tempfile

import pytest

from starforge.operators.sinks import CSV_NULL, read_current, write_csv, write_version
from starforge.sources.files import scan_csv, scan_json_lines, scan_json_tree
from starforge.sources.staging import stage_by_name
from starforge.sources.value_labels import parse_value_labels, read_label_file

# A made-up code-label file with the awkward cases: tab indents, a doubled
# apostrophe, a lone ';', padding inside quotes, comments spanning lines and a
# 'value' line inside a comment.
LABEL_TEXT = """libname library 'c:\\formats';
proc format library=library ;
/* A - countries */
  value cntry
   101 =  'ALPHA'
   102 =  'BETA (extra)' ;

/* B - ports */
  value $port
   'AAA'\t=\t'ONE, XX          '
   'BBB'\t=\t'INT''L TWO, YY'
   ;
value mode
\t1 = 'Air'
\t9 = 'Unreported' ;
value state
\t'ZA'='ZED'
\t'ZB'='ZEB';
/* C - visas:
value visa
   1 = Business
*/
run ;
"""


def label_lines(spark):
    rows = [("f.sas", i + 1, line) for i, line in enumerate(LABEL_TEXT.splitlines())]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_value_blocks_parse_every_entry(spark):
    got = sorted(tuple(r) for r in parse_value_labels(label_lines(spark)).collect())
    assert got == [
        ("$port", "AAA", "ONE, XX", 10),
        ("$port", "BBB", "INT'L TWO, YY", 11),
        ("cntry", "101", "ALPHA", 5),
        ("cntry", "102", "BETA (extra)", 6),
        ("mode", "1", "Air", 14),
        ("mode", "9", "Unreported", 15),
        ("state", "ZA", "ZED", 17),
        ("state", "ZB", "ZEB", 18),
    ]


def test_label_file_read_from_text_matches_line_rows(spark):
    folder = tempfile.mkdtemp(prefix="labels-")
    with open(f"{folder}/labels.sas", "w", encoding="utf-8") as fh:
        fh.write(LABEL_TEXT)
    from_text = parse_value_labels(read_label_file(spark, folder)).drop("file_name")
    from_rows = parse_value_labels(label_lines(spark))
    assert sorted(map(tuple, from_text.collect())) == sorted(map(tuple, from_rows.collect()))


def test_csv_round_trip_is_exact(spark):
    # Made-up text with commas, doubled quotes, a line break, blanks and accents.
    rows = [("a,b", None, 'say "hi"\nnext', 1), ("", "x", " Straße ", None), ("\t", "Ünïcode", "", 3),
            ("\\N", "\\\\N", "C:\\dir", 4)]
    df = spark.createDataFrame(rows, "s string, t string, u string, n bigint")
    out = tempfile.mkdtemp(prefix="csv-") + "/t"
    write_csv(df, out, quote_all=True)
    back = scan_csv(spark, out, "s string, t string, u string, n bigint", multiline=True, null_value=CSV_NULL)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_json_readers_take_an_explicit_schema(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    import os
    os.makedirs(f"{folder}/A/B", exist_ok=True)
    with open(f"{folder}/A/B/s1.json", "w") as fh:
        fh.write('{"song_id": "S1", "duration": 1.5, "extra": true}\n')
    with open(f"{folder}/A/s2.json", "w") as fh:
        fh.write('{"song_id": "S2", "duration": "bad"}\n')
    tree = scan_json_tree(spark, folder, "song_id string, duration double")
    got = sorted((r.song_id, r.duration, r.file_path.endswith(".json")) for r in tree.collect())
    assert got == [("S1", 1.5, True), ("S2", None, True)]
    lines = scan_json_lines(spark, f"{folder}/A/B", "song_id string")
    assert [r.song_id for r in lines.collect()] == ["S1"]


def test_stage_by_name_ignores_case_and_underscores(spark):
    df = spark.createDataFrame([("7", 1541100808200, "x" * 300, "")], "userId string, ts bigint, userAgent string, sessionId string")
    staged = stage_by_name(df, "user_id int, start_time bigint, user_agent string, session_id bigint, missing string",
                           paths={"start_time": "ts"}).first()
    assert staged.user_id == 7 and staged.start_time == 1541100808200
    assert len(staged.user_agent) == 256 and staged.session_id is None and staged.missing is None


def test_versioned_writes_switch_readers(spark):
    root = tempfile.mkdtemp(prefix="versions-") + "/t"
    write_version(spark.createDataFrame([(1,)], "a int"), root)
    write_version(spark.createDataFrame([(2,), (3,)], "a int"), root)
    assert sorted(r.a for r in read_current(spark, root).collect()) == [2, 3]


def test_json_tree_is_staged_by_paths_and_unreadable_lines_are_set_aside(spark):
    """The lines are made up for the test; some are deliberately broken."""
    import json
    import os
    from starforge.sources.staging import stage_json_tree
    root = tempfile.mkdtemp(prefix="paths-")
    files = {"a+b c.json": [json.dumps({"userId": "7", "ts": 1541100808200, "nested": {"song": " x "}, "length": 1.23456789012}), '{"ts": 1'],
             "deep/er/b.json": [json.dumps({"ts": 5, "userId": "", "USERID": "9"}), "[1]", "", '{"userId": "8", "ts": "no number", "length": 1.5E3}'],
             "skipped.txt": ["{}"]}
    for name, lines in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w") as fh:
            fh.write("".join(line + "\n" for line in lines))
    staged, aside = stage_json_tree(spark, root, tempfile.mkdtemp(prefix="staged-") + "/out", {"user_id": "$.userId", "start_time": "$.ts", "song": "$.nested.song"},
                                    "user_id int, start_time bigint, song string, length decimal(20,10)")
    found = sorted(((r.user_id, r.start_time, r.song, float(r.length or 0), r.file_name) for r in staged.collect()), key=repr)
    assert found == sorted([(7, 1541100808200, " x ", 1.2345678901, "a+b c.json"), (None, 5, None, 0.0, "deep/er/b.json"), (8, None, None, 1500.0, "deep/er/b.json")], key=repr)
    assert sorted(map(tuple, aside.collect())) == [("a+b c.json", '{"ts": 1'), ("deep/er/b.json", ""), ("deep/er/b.json", "[1]")]


def test_sql_answers_over_published_tables(spark):
    from starforge.sources.views import answer_sql, preview_tables, publish_tables
    folder = tempfile.mkdtemp(prefix="published-")
    spark.createDataFrame([(i, f"v{i}") for i in range(8)], "k int, v string").write.parquet(f"{folder}/numbers")
    spark.createDataFrame([("x' OR 'a' = 'a",)], "name string").write.parquet(f"{folder}/names")
    publish_tables(spark, folder, ["numbers", "names"])
    assert [r.v for r in answer_sql(spark, "SELECT v FROM numbers WHERE k > :least ORDER BY k", {"least": 5}).collect()] == ["v6", "v7"]
    # A value that contains SQL stays a value.
    assert answer_sql(spark, "SELECT * FROM numbers WHERE v = :v", {"v": "x' OR 'a' = 'a"}).count() == 0
    assert answer_sql(spark, "SELECT * FROM names WHERE name = :v", {"v": "x' OR 'a' = 'a"}).count() == 1
    looks = preview_tables(spark, ["numbers", "names"]).collect()
    assert [r.table for r in looks] == ["numbers"] * 5 + ["names"]


def test_value_blocks_parse_the_same_across_chunk_boundaries(spark):
    whole = sorted(map(tuple, parse_value_labels(label_lines(spark)).collect()))
    for chunk in (1, 3, 4, 7):
        assert sorted(map(tuple, parse_value_labels(label_lines(spark), chunk_rows=chunk).collect())) == whole


@pytest.mark.parametrize("chunk_rows", [2, 3, 100_000])
def test_label_comments_do_not_nest(spark, chunk_rows):
    """A second opening mark changes nothing, and a stray closing mark opens nothing."""
    text = ["/* old /* note */", "value first", "a = 1 /* kept */", "stray */ ;", "/* value hidden", "b = 2", "still /* open", "*/ value second", "c = 3", ";"]
    lines = spark.createDataFrame([("made.txt", i + 1, line) for i, line in enumerate(text)], "file_name string, line_no int, line string")
    found = {(r.format, r.code, r.label) for r in parse_value_labels(lines, chunk_rows).collect()}
    assert found == {("first", "a", "1"), ("second", "c", "3")}


def test_compressed_log_files_are_staged_under_their_plain_names(spark):
    import gzip
    import os
    from starforge.sources.staging import stage_json_tree

    root = tempfile.mkdtemp(prefix="tree-")
    os.makedirs(f"{root}/2018/11")
    # Made-up lines; the second has lost its closing brace.
    with gzip.open(f"{root}/2018/11/a.json.gz", "wt") as file:
        file.write('{"userId":"7"}\n{"userId":"8"\n')
    with open(f"{root}/b.json", "w") as file:
        file.write('{"userId":"9"}\n')
    staged, aside = stage_json_tree(spark, root, tempfile.mkdtemp(prefix="staged-") + "/out", {"user_id": "$.userId"}, "user_id INT")
    assert sorted(map(tuple, staged.collect())) == [(7, "2018/11/a.json"), (9, "b.json")]
    assert list(map(tuple, aside.collect())) == [("2018/11/a.json", '{"userId":"8"')]
