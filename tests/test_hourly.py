"""Hourly lists over made-up deliveries: each hour is published once, however the
deliveries fall into batches and wherever the stream stops."""

import os
import random

import pytest

from newsrank.streaming import hourly
from newsrank.streaming.state import batch_ids
from tests.records import line
from tests.test_streaming import run, stage


def made_up():
    """``(arrival hour, segment, lines)`` with lines up to five hours late."""
    rng = random.Random(6)
    out = []
    for i in range(24):
        lines = []
        for n in range(rng.randint(1, 9)):
            event = max(0, i // 2 - rng.choice([0, 0, 0, 1, 2, 3, 5]))
            names = ";".join(f"{rng.choice('ABCDEFGHIJKLMNOP')},{k}" for k in range(rng.randint(0, 4)))
            lines.append((n, line(f"20240201{event:02d}{rng.randrange(60):02d}00", names)))
        out.append((i // 2 + 1 if i < 20 else i, f"s{i:02d}", lines))
    return out


def expected(deliveries):
    counts, latest = {}, None
    for arrived in sorted({d[0] for d in deliveries}):
        seen = latest
        for _, _, lines in (d for d in deliveries if d[0] == arrived):
            for _, value in lines:
                fields = value.split("\t")
                minutes = int(fields[1][8:10]) * 60 + int(fields[1][10:12])
                hour = minutes // 60
                if seen is None or (hour + 1) * 60 > seen - 120:
                    for entry in fields[23].split(";"):
                        if name := entry.split(",")[0]:
                            counts.setdefault(hour, {}).setdefault(name, 0)
                            counts[hour][name] += 1
                latest = max(minutes, latest or 0)
    out = set()
    for hour, names in counts.items():
        if (hour + 1) * 60 <= latest - 120:
            for name, n in names.items():
                rank = 1 + sum(m > n for m in names.values())
                if rank <= 10:
                    out.add((f"20240201{hour:02d}", name, n, rank))
    return out


@pytest.mark.parametrize("per_trigger,stops", [(1, []), (100, []), (3, [5, 11])])
def test_hours_are_published_once(spark, scratch, per_trigger, stops):
    deliveries, landing = made_up(), os.path.join(scratch, "landing")
    arrivals = sorted({d[0] for d in deliveries})
    published, done = {}, 0
    for stop in [*stops, len(arrivals)]:
        stage(landing, [d for d in deliveries if d[0] in arrivals[done:stop]], first_index=done)
        run(spark, landing, hourly.hourly_handler(scratch), os.path.join(scratch, "ck"), per_trigger)
        done = stop
        hourly.finish_hours(spark, scratch)
        rows = [tuple(r) for r in hourly.hourly_top_names(spark, scratch).collect()]
        assert len(rows) == len(set(rows))
        now = {hour: {r for r in rows if r[0] == hour} for hour, *_ in rows}
        assert all(now[hour] == names for hour, names in published.items())
        published = now
    assert set().union(*published.values()) == expected(deliveries) != set()
    assert len(batch_ids(spark, f"{scratch}/open")) <= 3 + 2 * len(stops)


def test_nothing_arrived(spark, scratch):
    hourly.finish_hours(spark, scratch)
    assert hourly.hourly_top_names(spark, scratch).count() == 0
