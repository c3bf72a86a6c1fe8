import datetime
import glob
import os
from collections import Counter

from newsrank.operators.records import  upsert_by_id
from newsrank.plans import names, segments
from newsrank.plans.names import top_names
from newsrank.sources.tables import read_records
from tests.records import line, record, records_df


def write_lines(folder, name, lines, end="\n"):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(end.join(lines) + end)


def _mtimes(folder):
    return {p: os.path.getmtime(p) for p in glob.glob(os.path.join(folder, "*", "*.parquet"))}


def test_rerun_day_replaces_one_partition(spark, scratch, sf01):
    recs = read_records(spark, sf01)
    full = names.top_names(recs)
    table = os.path.join(scratch, "top")
    segments.write_day_table(full, table)
    before = _mtimes(table)
    day = "20240214"
    for _ in range(2):
        segments.rerun_day(recs, table, day, names.top_names)
        back = segments.read_day_table(spark, table).select("day", "name", "count", "rank")
        assert back.exceptAll(full).count() == 0 and full.exceptAll(back).count() == 0
    after = _mtimes(table)
    untouched = [p for p in before if "day_part=d20240214" not in p]
    assert untouched and all(after.get(p) == before[p] for p in untouched)


def test_empty_and_null_days_stay_apart(spark, scratch):
    df = records_df(spark, [record("1", "", "Ada,1"), record("2", None, "Bo,1"), record("3", None, "Bo,1")])
    table = os.path.join(scratch, "top")
    segments.write_day_table(names.top_names(df), table)
    got = {(r["day"], r["name"], r["count"]) for r in segments.read_day_table(spark, table).collect()}
    assert got == {("", "Ada", 1), (None, "Bo", 2)}


def test_upsert_is_idempotent(spark, sf01):
    recs = read_records(spark, sf01)
    segs = spark.read.parquet(os.path.join(sf01, "gkg_segments.parquet"))
    once = segments.upsert_segments_into_records(recs, segs)
    twice = upsert_by_id(once, segments.segment_updates(segs))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_load_skips_loaded_and_redelivered_segments(spark, scratch):
    t0 = datetime.datetime(2024, 2, 1, 0, 20)
    t1 = datetime.datetime(2024, 2, 1, 5, 0)
    rows = [
        ("20240201000000.000.gkg.csv", t0, 1, line(names="Ada,1")),
        ("20240201000000.000.gkg.csv", t0, 2, line(names="Ada,1")),
        ("20240201000000.000.gkg.csv", t0, 3, ""),
        ("20240201000000.000.gkg.csv", t1, 1, line(names="Ada,1")),
        ("20240201000000.000.gkg.csv", t1, 2, line(names="Ada,1")),
        ("20240201000000.000.gkg.csv", t1, 3, ""),
        ("20240201001500.000.gkg.csv", t1, 1, line(names="Bo,1", width=24) + "\r"),
    ]
    segs = spark.createDataFrame(rows, "segment string, arrived_at timestamp_ntz, line_no bigint, value string")
    root = os.path.join(scratch, "load")
    paths = (f"{root}/records", f"{root}/quarantine", f"{root}/loaded")
    segments.load_segments(segs, *paths)
    loaded = spark.read.parquet(paths[2])
    segments.load_segments(segs, *paths, loaded=loaded)
    assert spark.read.parquet(paths[0]).count() == 2
    q = {(r["line_no"], r["n_fields"], r["reason"]) for r in spark.read.parquet(paths[1]).collect()}
    assert q == {(3, 1, "blank"), (1, 24, "field_count")}


def test_upsert_in_place_touches_only_its_days(spark, scratch, sf01):
    from newsrank import jobs

    table = os.path.join(scratch, "gkg")
    segments.write_by_id_day(read_records(spark, sf01), table)
    segs = spark.read.parquet(os.path.join(sf01, "gkg_segments.parquet"))
    touched = {r[0] for r in segments.segment_updates(segs).select(segments.id_day()).distinct().collect()}
    before = _mtimes(table)
    once = Counter(tuple(r) for r in jobs.upsert_segments_into_gkg(spark, sf01, table=table).collect())
    after = _mtimes(table)
    for path, t in before.items():
        if path.split("id_day=")[1].split(os.sep)[0] not in touched:
            assert after.get(path) == t
    again = Counter(tuple(r) for r in jobs.upsert_segments_into_gkg(spark, sf01, table=table).collect())
    assert once == again
    expect = Counter(tuple(r) for r in segments.upsert_segments_into_records(read_records(spark, sf01), segs).collect())
    assert once == expect


def test_upserts_into_a_growing_table_keep_one_row_per_id(spark, scratch):
    # Made-up records; one of them has no id.
    table = os.path.join(scratch, "gkg")
    ids = [f"2024020{1 + i % 3}000000-{i}" for i in range(30)]
    segments.write_by_id_day(records_df(spark, [record(i, "x", "Old,1") for i in ids]), table)
    for step in range(3):
        new = [f"2024020{1 + i % 3}000000-{i}" for i in range(30, 40 + 10 * step)]
        updates = records_df(spark, [record(i, "x", f"New{step},1") for i in [ids[0], None, *new]])
        segments.upsert_in_place(spark, table, updates)
        rows = segments.read_by_id_day(spark, table).select("GKGRECORDID", "AllNames").collect()
        assert sorted(map(str, [r[0] for r in rows])) == sorted(map(str, [*ids, None, *new]))
        assert {r[1] for r in rows if r[0] in (ids[0], None)} == {f"New{step},1"}


def test_rerun_of_a_day_that_became_empty(spark, scratch):
    records = records_df(spark, [record("a", "20240201000000", "Ada,1"), record("b", "20240202000000", "Bo,1")])
    segments.write_day_table(top_names(records), scratch)
    left = records.where("GKGRECORDID = 'a'")
    segments.rerun_day(left, scratch, "20240202", top_names)
    assert [r["name"] for r in segments.read_day_table(spark, scratch).collect()] == ["Ada"]


def test_day_filter_reaches_the_scan(spark, scratch, sf01, capsys):
    plans = []
    segments.rerun_day(read_records(spark, sf01), scratch, "20240214", lambda r: plans.append(r) or top_names(r))
    plans[0].explain("formatted")
    assert "StringStartsWith(DATE,20240214)" in capsys.readouterr().out


def test_a_load_that_failed_can_be_repeated(spark, scratch, sf01):
    segs = spark.read.parquet(os.path.join(sf01, "gkg_segments.parquet"))
    records, bad, registry = (os.path.join(scratch, n) for n in ("records", "bad", "loaded"))
    half = segs.where("segment < '20240210'")
    # The first load breaks off before the registry is written.
    segments.load_segments(half, records, bad, os.path.join(scratch, "lost"))
    segments.load_segments(segs, records, bad, registry)
    segments.load_segments(segs, records, bad, registry, spark.read.parquet(registry))
    assert segments.loaded_rows(spark, records, registry).count() == segments.segment_ingest(segs).count()
    assert segments.loaded_rows(spark, bad, registry).count() == segments.bad_line_quarantine(segs).count()
