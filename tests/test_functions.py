from pyspark.sql import functions as F

from newsrank.functions import (
    day_prefix,
    first_field,
    is_ascii_digits,
    normal_form,
    parse_stamp,
    split_drop_trailing,
    split_keep_empty,
    strip_numbers,
    valid_day_date,
)


def test_split_keep_and_drop(spark):
    cases = ["Ada,10;Bo,20", "Ada,10;", ";", ";Ada,1", "", "Ada;;;", "a;;b;"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    out = {
        r["s"]: (r["keep"], r["drop"])
        for r in df.select("s", split_keep_empty("s").alias("keep"), split_drop_trailing("s").alias("drop")).collect()
    }
    for c in cases:
        keep, drop = out[c]
        assert keep == c.split(";")
        jvm = c.split(";")
        if c != "":
            while jvm and jvm[-1] == "":
                jvm.pop()
        assert drop == jvm, c


def test_split_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "s string")
    r = df.select(split_keep_empty("s").alias("k"), split_drop_trailing("s").alias("d")).first()
    assert r["k"] is None and r["d"] is None


def test_strip_numbers_first_field_digits(spark):
    df = spark.createDataFrame([("Top 1,000 Firms,40",), ("Smith, John,30",), ("Ada,,5",), (",70",)], "s string")
    got = [
        (r["a"], r["b"], r["c"])
        for r in df.select(
            strip_numbers("s").alias("a"), first_field("s").alias("b"), is_ascii_digits("s").alias("c")
        ).collect()
    ]
    assert got == [
        ("Top 1 Firms", "Top 1", False),
        ("Smith, John", "Smith", False),
        ("Ada,", "Ada", False),
        ("", "", False),
    ]


def test_digit_match_is_anchored(spark):
    df = spark.createDataFrame([("1984",), ("R2D2",), ("",), ("12\n",)], "s string")
    assert [r[0] for r in df.select(is_ascii_digits("s")).collect()] == [True, False, False, False]


def test_day_prefix_and_dates(spark):
    df = spark.createDataFrame(
        [("20240205101500",), ("2024",), (None,), ("20240230101500",), ("2024020510150012",), ("",)], "d string"
    )
    got = df.select(
        day_prefix("d").alias("day"),
        parse_stamp("d").cast("string").alias("ts"),
        valid_day_date(day_prefix("d")).cast("string").alias("date"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("20240205", "2024-02-05 10:15:00", "2024-02-05"),
        ("2024", None, None),
        (None, None, None),
        ("20240230", None, None),
        ("20240205", None, "2024-02-05"),
        ("", None, None),
    ]


def test_normal_form(spark):
    # Made-up names: composed and decomposed forms, case and outer blanks.
    df = spark.createDataFrame([(" Zoë ",), ("zoë",), ("ZOË",), (None,)], "s string")
    got = [r[0] for r in df.select(normal_form("s")).collect()]
    assert got == ["zoë", "zoë", "zoë", None]
    assert df.select(F.count("*")).first()[0] == 4
