from pyspark.sql import functions as F

from newsrank import building_blocks as blocks
from newsrank import jobs


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_counting_forms_agree(spark, sf01):
    counts = as_set(jobs.daily_name_counts(spark, sf01))
    assert as_set(blocks.count_by_day_name(spark, sf01)) == counts
    assert as_set(blocks.sum_by_key(spark, sf01)) == counts
    keyed = {(r["key"]["day"], r["key"]["name"], r["count"]) for r in blocks.count_by_struct_key(spark, sf01).collect()}
    assert keyed == counts
    reshaped = {(r["day"], r["item"]["name"], r["item"]["count"]) for r in blocks.reshape_keys(spark, sf01).collect()}
    assert reshaped == counts


def test_sort_by_count_order(spark, sf01):
    rows = [tuple(r) for r in blocks.sort_by_count(spark, sf01).collect()]
    keys = [(-c, d is None, d or "", n.encode("utf-8")) for d, n, c in rows]
    assert keys == sorted(keys)


def test_lists_are_sorted_and_complete(spark, sf01):
    counts = {}
    for d, n, c in as_set(jobs.daily_name_counts(spark, sf01)):
        counts.setdefault(d, []).append((n, c))
    for r in blocks.collect_by_day(spark, sf01).collect():
        got = [(x["name"], x["count"]) for x in r["names"]]
        ranked = sorted(counts[r["day"]], key=lambda x: (-x[1], x[0].encode("utf-8")))
        assert got == [x for x in ranked if len(ranked) <= 10 or x[1] >= ranked[9][1]]


def test_line_blocks(spark, sf01):
    fields = blocks.project_fields(spark, sf01)
    kept = blocks.filter_field_count(spark, sf01)
    assert kept.count() == jobs.segment_ingest(spark, sf01).count()
    assert fields.count() >= kept.count()


def test_entry_blocks(spark, sf01):
    split = blocks.split_drop_trailing(spark, sf01)
    nested = blocks.split_nested(spark, sf01)
    a = split.select(F.sum(F.size("entries"))).first()[0]
    b = nested.select(F.sum(F.size("fields"))).first()[0]
    assert a == b
    firsts = blocks.first_field(spark, sf01)
    assert firsts.where(F.col("name").contains(",")).count() == 0
    tokens = blocks.explode_tokens(spark, sf01)
    assert tokens.count() >= blocks.filter_numeric_token(spark, sf01).count()
