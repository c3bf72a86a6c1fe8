"""Streaming jobs over a landing folder of hand-built deliveries: results
must not depend on how deliveries are grouped into micro-batches, and a stop
and restart must neither lose nor repeat anything."""

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from newsrank.streaming import jobs as sj
from tests.records import line, record, records_df

T = datetime.datetime(2024, 2, 1)
SCHEMA = pa.schema([("segment", pa.string()), ("arrived_at", pa.timestamp("us")), ("line_no", pa.int64()), ("value", pa.string())])


def hours(h):
    return T + datetime.timedelta(hours=h)


# Made-up deliveries: (arrival hour, segment, [(line_no, value)])
DELIVERIES = [
    (1, "20240201000000.000.gkg.csv", [(1, line("20240201000000", "Ada,1;Bo,2")), (2, line("20240201000000", "Ada,5")), (3, "")]),
    (2, "20240201010000.000.gkg.csv", [(1, line("20240201010000", "Cy,1", width=24))]),
    (3, "20240201000000.000.gkg.csv", [(1, line("20240201000000", "Ada,1;Bo,2")), (2, line("20240201000000", "Ada,5")), (3, "")]),
    (30, "20240202060000.000.gkg.csv", [(1, line("20240202060000", "Ada,1")), (2, line("20240201050000", "Late,1"))]),
    (30, "20240202061500.000.gkg.csv", [(1, line("20240202061500", "Bo,1"))]),
    (31, "20240202070000.000.gkg.csv", [(1, line("20240201070000", "Late,1")), (2, line("20240201063000", "Edge,1"))]),
]


def stage(folder, deliveries, first_index=0):
    os.makedirs(folder, exist_ok=True)
    steps = {}
    for h, seg, lines in deliveries:
        steps.setdefault(h, []).extend((seg, hours(h), n, v) for n, v in lines)
    for i, h in enumerate(sorted(steps), first_index):
        rows = steps[h]
        table = pa.table({k: [r[j] for r in rows] for j, k in enumerate(SCHEMA.names)}, schema=SCHEMA)
        path = os.path.join(folder, f"step-{i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def run(spark, landing, handler, checkpoint, per_trigger):
    stream = sj.delivery_stream(spark, landing, per_trigger)
    sj.start(stream, handler, checkpoint).awaitTermination()


def run_all(spark, root, make_handler, per_trigger, split=None):
    landing = os.path.join(root, "landing")
    if split is None:
        stage(landing, DELIVERIES)
        run(spark, landing, make_handler(root), os.path.join(root, "ck"), per_trigger)
    else:
        stage(landing, DELIVERIES[:split])
        run(spark, landing, make_handler(root), os.path.join(root, "ck"), per_trigger)
        n_steps = len({d[0] for d in DELIVERIES[:split]})
        stage(landing, DELIVERIES[split:], first_index=n_steps)
        run(spark, landing, make_handler(root), os.path.join(root, "ck"), per_trigger)
    return root


@pytest.mark.parametrize("per_trigger,split", [(1, None), (100, None), (1, 3), (2, 4)])
def test_ingest(spark, scratch, per_trigger, split):
    root = run_all(spark, scratch, sj.ingest_handler, per_trigger, split)
    recs = sorted((r["segment"], r["line_no"]) for r in sj.ingested_records(spark, root).collect())
    assert recs == [
        ("20240201000000.000.gkg.csv", 1),
        ("20240201000000.000.gkg.csv", 2),
        ("20240202060000.000.gkg.csv", 1),
        ("20240202060000.000.gkg.csv", 2),
        ("20240202061500.000.gkg.csv", 1),
        ("20240202070000.000.gkg.csv", 1),
        ("20240202070000.000.gkg.csv", 2),
    ]
    q = sorted((r["segment"], r["line_no"], r["reason"]) for r in sj.quarantined_lines(spark, root).collect())
    assert q == [("20240201000000.000.gkg.csv", 3, "blank"), ("20240201010000.000.gkg.csv", 1, "field_count")]


@pytest.mark.parametrize("per_trigger,split", [(1, None), (100, None), (2, 4)])
def test_late_dropped(spark, scratch, per_trigger, split):
    root = run_all(spark, scratch, sj.late_dropped_handler, per_trigger, split)
    got = {(r["day"], r["name"]): r["count"] for r in sj.late_dropped_counts(spark, root).collect()}
    # The step at hour 30 has the watermark 2024-01-31 00:00 (latest earlier
    # event time minus 24 hours), so its 05:00 line stays; the step at hour 31
    # has 2024-02-01 06:15, so its 07:00 and 06:30 lines stay as well.
    assert got == {
        ("2024-02-01", "Ada"): 2,
        ("2024-02-01", "Bo"): 1,
        ("2024-02-02", "Ada"): 1,
        ("2024-02-01", "Late"): 2,
        ("2024-02-02", "Bo"): 1,
        ("2024-02-01", "Edge"): 1,
    }


def test_late_line_behind_watermark_is_dropped(spark, scratch):
    deliveries = [
        (1, "20240203000000.000.gkg.csv", [(1, line("20240203000000", "Now,1"))]),
        (2, "20240203001500.000.gkg.csv", [(1, line("20240201235959", "Old,1")), (2, line("20240202000000", "Edge,1"))]),
    ]
    landing = os.path.join(scratch, "landing")
    stage(landing, deliveries)
    run(spark, landing, sj.late_dropped_handler(scratch), os.path.join(scratch, "ck"), 1)
    got = {(r["day"], r["name"]): r["count"] for r in sj.late_dropped_counts(spark, scratch).collect()}
    assert got == {("2024-02-03", "Now"): 1, ("2024-02-02", "Edge"): 1}


def run_dedupe(spark, root, per_trigger, split):
    landing, ck = os.path.join(root, "landing"), os.path.join(root, "ck")
    parts = [DELIVERIES] if split is None else [DELIVERIES[:split], DELIVERIES[split:]]
    first_index = 0
    for part in parts:
        stage(landing, part, first_index)
        first_index += len({d[0] for d in part})
        sj.start_dedupe(sj.delivery_stream(spark, landing, per_trigger), root, ck).awaitTermination()
    return root


@pytest.mark.parametrize("per_trigger,split", [(1, None), (100, None), (1, 3)])
def test_dedupe(spark, scratch, per_trigger, split):
    root = run_dedupe(spark, scratch, per_trigger, split)
    got = {r["GKGRECORDID"]: (r["segment"], r["line_no"], r["arrived_at"]) for r in sj.first_seen_records(spark, root).collect()}
    assert got == {"20150218231545-1": ("20240201000000.000.gkg.csv", 1, hours(1))}


@pytest.mark.parametrize("per_trigger,split", [(1, None), (100, None), (2, 4)])
def test_top_names(spark, scratch, per_trigger, split):
    root = run_all(spark, scratch, sj.top_names_handler, per_trigger, split)
    got = {(r["day"], r["name"]): (r["count"], r["rank"]) for r in sj.current_top_names(spark, root).collect()}
    # The 24-field line still carries its names field under the CSV rules.
    assert got == {
        ("20240201", "Ada"): (2, 1),
        ("20240201", "Late"): (2, 1),
        ("20240201", "Bo"): (1, 3),
        ("20240201", "Edge"): (1, 3),
        ("20240201", "Cy"): (1, 3),
        ("20240202", "Ada"): (1, 1),
        ("20240202", "Bo"): (1, 1),
    }


@pytest.mark.parametrize("per_trigger,split", [(1, None), (100, None), (1, 3)])
def test_upsert(spark, scratch, per_trigger, split):
    base = records_df(spark, [record("20150218231545-1", "x", "Old,1"), record("other", "y", "Keep,1"), record("other", "y", "Keep,1")])
    root = run_all(spark, scratch, lambda r: sj.upsert_handler(r, base), per_trigger, split)
    got = sorted((r["GKGRECORDID"], r["AllNames"], r["DATE"]) for r in sj.upserted_table(spark, root, base).collect())
    # Within the last arrival the higher line number wins.
    assert got == [("20150218231545-1", "Edge,1", "20240201063000"), ("other", "Keep,1", "y"), ("other", "Keep,1", "y")]


def _batches(spark):
    rows = {}
    for h, seg, lines in DELIVERIES:
        rows.setdefault(h, []).extend((seg, hours(h), n, v) for n, v in lines)
    ddl = "segment string, arrived_at timestamp_ntz, line_no bigint, value string"
    hs = sorted(rows)
    first = [r for h in hs[:3] for r in rows[h]]
    second = [r for h in hs[3:] for r in rows[h]]
    return spark.createDataFrame(first, ddl), spark.createDataFrame(second, ddl)


@pytest.mark.parametrize(
    "make,read",
    [
        (sj.ingest_handler, lambda s, r: sj.ingested_records(s, r)),
        (sj.top_names_handler, lambda s, r: sj.current_top_names(s, r)),
        (sj.late_dropped_handler, lambda s, r: sj.late_dropped_counts(s, r)),
    ],
)
def test_replayed_batch_changes_nothing(spark, scratch, make, read):
    b0, b1 = _batches(spark)
    once, twice = os.path.join(scratch, "once"), os.path.join(scratch, "twice")
    h1, h2 = make(once), make(twice)
    h1(b0, 0)
    h1(b1, 1)
    h2(b0, 0)
    h2(b0, 0)
    h2(b1, 1)
    h2(b1, 1)
    a, b = read(spark, once), read(spark, twice)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replayed_upsert_changes_nothing(spark, scratch):
    base = records_df(spark, [record("20150218231545-1", "x", "Old,1"), record("other", "y", "Keep,1")])
    b0, b1 = _batches(spark)
    once, twice = os.path.join(scratch, "once"), os.path.join(scratch, "twice")
    h1, h2 = sj.upsert_handler(once, base), sj.upsert_handler(twice, base)
    h1(b0, 0)
    h1(b1, 1)
    for b, i in [(b0, 0), (b0, 0), (b1, 1), (b1, 1)]:
        h2(b, i)
    a, b = sj.upserted_table(spark, once, base), sj.upserted_table(spark, twice, base)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize(
    "make,read",
    [
        (sj.ingest_handler, sj.ingested_records),
        (sj.top_names_handler, sj.current_top_names),
        (sj.late_dropped_handler, sj.late_dropped_counts),
    ],
)
def test_a_delivery_split_over_two_batches_loses_nothing(spark, scratch, make, read):
    first, second = _batches(spark)
    whole, parts = os.path.join(scratch, "whole"), os.path.join(scratch, "parts")
    handler = make(whole)
    handler(first.union(second), 0)
    handler = make(parts)
    rows = first.union(second)
    arrivals = sorted(r[0] for r in rows.select("arrived_at").distinct().collect())
    for i, at in enumerate(arrivals):
        own = rows.where(rows["arrived_at"] == at)
        handler(own.where("line_no = 1"), 2 * i)
        handler(own.where("line_no > 1"), 2 * i + 1)
    a, b = read(spark, whole), read(spark, parts)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_the_first_batch_is_merged_as_the_table_is_written(spark, scratch, monkeypatch):
    # Made-up records; the table must not be written once and then rewritten.
    monkeypatch.setattr(sj, "upsert_in_place", None)
    base = records_df(spark, [record("20150218231545-1", "20150218231545", "Old,1"), record("20150218231545-2", "20150218231545", "Kept,1")])
    batch = spark.createDataFrame([("20150218231545.000.gkg.csv", T, 1, line())], "segment string, arrived_at timestamp_ntz, line_no long, value string")
    sj.upsert_handler(scratch, base)(batch, 0)
    assert sorted(r["AllNames"] for r in sj.upserted_table(spark, scratch, base).collect()) == ["Ada,1", "Kept,1"]
