"""Merging corrections: what changes, and which days' results follow."""

import datetime
from collections import Counter

from newsrank import jobs
from newsrank.plans import segments
from newsrank.plans.names import top_names
from newsrank.schema import RECORD_COLUMNS
from newsrank.sources.tables import read_records, read_segments
from tests.conftest import rows
from tests.records import line, record, records_df

AT = datetime.datetime(2024, 2, 6)


def delivery(spark, lines):
    return spark.createDataFrame([("a.gkg.csv", AT, i, v) for i, v in enumerate(lines)], "segment string, arrived_at timestamp_ntz, line_no long, value string")


def test_changed_columns_of_made_up_records(spark):
    base = records_df(
        spark,
        [
            record("same", "20240201000000", "Ada,1", SourceCollectionIdentifier=1, Extras=""),
            record("moved", "20240201000000", "Ada,1", SourceCollectionIdentifier=1),
            record("twice", "20240202000000", "Ada,1", SourceCollectionIdentifier=1),
            record("twice", "20240202000000", "Bob,1", SourceCollectionIdentifier=2),
            record("untouched", "20240202000000", "Bob,1"),
        ],
    )
    new = delivery(
        spark,
        [
            line("20240201000000", f0="same"),
            line("20240203000000", f0="moved"),
            line("20240202000000", f0="twice"),
            line("20240204000000", f0="new"),
            line("20240204000000", f0=""),
            line(width=5, f0="untouched"),
        ],
    )
    got = {r["GKGRECORDID"]: tuple(r)[1:] for r in segments.record_changes(base, new).collect()}
    assert got == {
        "moved": ("update", ["DATE"], AT),
        "twice": ("update", ["SourceCollectionIdentifier", "AllNames"], AT),
        "new": ("insert", [], AT),
        None: ("insert", [], AT),
    }


def test_change_feed_matches_the_tables(spark, sf01, scratch):
    base = [r.asDict() for r in read_records(spark, sf01).select(*RECORD_COLUMNS).collect()]
    updates = {r["GKGRECORDID"]: r for r in segments.segment_updates(read_segments(spark, sf01), ["arrived_at"]).collect()}
    expect = {}
    for rid, new in updates.items():
        old = [r for r in base if r["GKGRECORDID"] == rid]
        changed = [c for c in RECORD_COLUMNS if any((r[c] or "") != (new[c] or "") for r in old)]
        if changed or not old:
            expect[rid] = ("update" if old else "insert", changed, new["arrived_at"])
    got = {r["GKGRECORDID"]: tuple(r)[1:] for r in jobs.record_change_feed(spark, sf01).collect()}
    assert got == expect and {v[0] for v in got.values()} == {"update", "insert"}
    table = f"{scratch}/records"
    jobs.upsert_segments_into_gkg(spark, sf01).write.parquet(f"{scratch}/merged")
    segments.write_by_id_day(spark.read.parquet(f"{scratch}/merged"), table)
    assert jobs.record_change_feed(spark, sf01, table=table).count() == 0


def test_a_correction_refreshes_both_days(spark, scratch):
    base = records_df(
        spark,
        [
            record("20240201000000-1", "20240201000000", "Ada,1"),
            record("20240201000000-2", "20240201000000", "Bob,1"),
            record("20240202000000-1", "20240202000000", "Eve,1"),
            record("20240203000000-1", None, "Zoe,1"),
            record("20240204000000-1", "20240204000000", "Kim,1"),
        ],
    )
    records, top = f"{scratch}/records", f"{scratch}/top"
    segments.write_by_id_day(base, records)
    segments.write_day_table(top_names(base), top)
    updates = records_df(
        spark,
        [
            record("20240201000000-1", "20240203000000", "Ada,1"),
            record("20240202000000-1", "20240205000000", None),
            record("20240203000000-1", "20240203000000", "Zoe,1"),
        ],
    )
    expect = [("20240201", "Bob", 1, 1), ("20240203", "Ada", 1, 1), ("20240203", "Zoe", 1, 1), ("20240204", "Kim", 1, 1)]
    for _ in range(2):
        touched = segments.merge_and_refresh(spark, records, top, updates, top_names)
        days = {r["day"] for r in touched.collect()}
        assert days >= {"20240203", "20240205"} and "20240204" not in days
        assert rows(segments.read_day_table(spark, top)) == expect
        assert segments.read_by_id_day(spark, records).count() == 5


def test_refreshed_table_equals_a_full_run(spark, sf01, scratch):
    got = jobs.merge_and_refresh_top_names(spark, sf01)
    merged = jobs.upsert_segments_into_gkg(spark, sf01)
    assert Counter(tuple(r)[:4] for r in got.collect()) == Counter(map(tuple, top_names(merged).collect()))
    assert got.where("touched").count() > 0
