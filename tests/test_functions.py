"""Scalar helpers, including the conversion traps of Spark 4 with ANSI mode on."""

from datetime import date, datetime

from pyspark.sql import functions as F

from starforge import functions as SF


def one(spark, expr, ddl="x string", value=None):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first().r


def test_truncate_utf8_keeps_whole_characters(spark):
    assert one(spark, SF.truncate_utf8("x", 4), value="ab€") == "ab"      # € is 3 bytes: 2 + 3 > 4
    assert one(spark, SF.truncate_utf8("x", 5), value="ab€") == "ab€"
    assert one(spark, SF.truncate_utf8("x", 3), value="𝄞a") == ""        # 4-byte character
    assert one(spark, SF.truncate_utf8("x", 256), value=None) is None


def test_number_text_is_cut_toward_zero(spark):
    assert one(spark, SF.to_number("x", "int"), value="33.8") == 33
    assert one(spark, SF.to_number("x", "int"), value="-2.61") == -2
    assert one(spark, SF.to_number("x", "int"), value="") is None
    assert one(spark, SF.to_number("x", "int"), value="abc") is None


def test_compact_dates_reject_invalid_text(spark):
    assert one(spark, SF.parse_compact_date("x", "MMddyyyy"), value="D/S") is None
    assert one(spark, SF.parse_compact_date("x", "MMddyyyy"), value="13012016") is None
    assert one(spark, SF.parse_compact_date("x", "yyyyMMdd"), value="20160431") is None
    assert one(spark, SF.parse_compact_date("x", "yyyyMMdd"), value="20160419") == date(2016, 4, 19)


def test_day_offsets_from_1960(spark):
    assert one(spark, SF.from_day_offset("x"), "x double", 20563.0) == date(2016, 4, 19)
    assert one(spark, SF.from_day_offset("x"), "x double", None) is None


def test_epoch_conversions_keep_or_cut_milliseconds(spark):
    ts = 1541100808200
    assert one(spark, SF.from_epoch_millis("x"), "x bigint", ts) == datetime(2018, 11, 1, 19, 33, 28, 200000)
    assert one(spark, SF.from_epoch_whole_seconds("x"), "x bigint", ts) == datetime(2018, 11, 1, 19, 33, 28)


def test_calendar_parts_and_weekdays(spark):
    df = spark.createDataFrame([(datetime(2018, 12, 31, 5, 0, 0),), (datetime(2018, 11, 4, 0, 0, 0),)], "t timestamp")
    parts = SF.calendar_parts(F.col("t"))
    got = df.select(parts["week"], parts["month"], SF.weekday_label("t", "number"), SF.weekday_label("t", "abbr"),
                    SF.weekday_label("t", "upper"), SF.weekday_label("t", "zero_text")).collect()
    assert tuple(got[0]) == (1, 12, 2, "Mon", "MON", "1")      # 2018-12-31 is ISO week 1
    assert tuple(got[1]) == (44, 11, 1, "Sun", "SUN", "0")     # a Sunday


def test_display_text(spark):
    got = one(spark, SF.format_timestamp(SF.from_epoch_millis("x")), "x bigint", 1541451706000)
    assert got == "Nov 05 2018 21:01:46"


def test_anchor_text_and_names(spark):
    link = '<a href="http://app.example.com" rel="nofollow">Poster for iPhone</a>'
    assert one(spark, SF.anchor_text("x"), value=link) == "Poster for iPhone"
    assert one(spark, SF.anchor_text("x"), value="Poster Lite") is None
    assert one(spark, SF.replace_pattern("x", "[a-z]+", "None"), value="such") == "None"
    assert one(spark, SF.replace_pattern("x", "[a-z]+", "None"), value="Such") == "Such"
    assert one(spark, SF.capitalize("x"), value="golden_RETRIEVER") == "Golden_retriever"


def test_strip_removes_tabs_and_names_keep_the_space(spark):
    assert one(spark, SF.strip_text("x"), value="\t Air \t") == "Air"
    df = spark.createDataFrame([(None, "Lee"), ("Ann", None)], "f string, l string")
    assert [r[0] for r in df.select(SF.full_name("f", "l")).collect()] == [" Lee", "Ann "]


def test_hash_key_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([(12, datetime(2018, 11, 1, 0, 0, 1)), (None, datetime(2018, 11, 1))],
                               "s bigint, t timestamp")
    got = [r[0] for r in df.select(SF.hash_key("s", "t")).collect()]
    import hashlib
    assert got[0] == hashlib.md5(b"122018-11-01 00:00:01").hexdigest()
    assert got[1] is None


def test_first_qualifying_goes_by_position(spark):
    df = spark.createDataFrame([("a", 0.1, False, "b", 0.9, True, "c", 0.5, True),
                                ("a", 0.1, False, "b", 0.9, False, "c", 0.5, False)],
                               "p1 string, c1 double, d1 boolean, p2 string, c2 double, d2 boolean, "
                               "p3 string, c3 double, d3 boolean")
    pick = SF.first_qualifying([("p1", "c1", "d1"), ("p2", "c2", "d2"), ("p3", "c3", "d3")])
    got = [tuple(r[0]) for r in df.select(pick).collect()]
    assert got == [("b", 0.9), ("Unknown", 0.0)]


def test_whole_number_text(spark):
    assert one(spark, SF.whole_number_text("x"), "x double", 105.0) == "105"
    assert one(spark, SF.whole_number_text("x"), "x double", 105.5) == "105.5"
    assert one(spark, SF.whole_number_text("x"), value="ZZ") == "ZZ"


def test_replaced_pattern_must_reach_the_end(spark):
    from starforge.functions.text import replace_pattern
    rows = spark.createDataFrame([("an",), ("an\n",), ("Ann",)], "name string").select(replace_pattern("name", "[a-z]+", "None").alias("name"))
    assert [r.name for r in rows.collect()] == ["None", "an\n", "Ann"]
