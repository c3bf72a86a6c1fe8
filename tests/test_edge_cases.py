"""Small wrong answers that only odd settings or empty tables bring out."""

import pytest

from newsrank.operators.records import dedupe_records
from newsrank.plans import names
from tests.records import record, records_df


@pytest.fixture()
def without_ansi(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_records_without_names_count_no_mentions(spark, without_ansi):
    records = records_df(spark, [record("a", "20240201000000", None, SourceCommonName="s")])
    assert names.source_daily_volume(records).first()["mentions"] == 0
    profile = names.daily_corpus_profile(records).first()
    assert (profile["mentions"], profile["max_mentions"]) == (0, 0)


def test_only_whole_copies_are_dropped(spark):
    rows = [record("a", "1", "x"), record("a", "1", "x"), record("a", "2", "x"), record("b", None, None), record("b", None, None), record("c", "", "")]
    got = [(r["GKGRECORDID"], r["DATE"]) for r in dedupe_records(records_df(spark, rows)).collect()]
    assert sorted(got, key=str) == [("a", "1"), ("a", "2"), ("b", None), ("c", "")]
