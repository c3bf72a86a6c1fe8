from newsrank import jobs


def test_distinct_estimate_within_five_percent(spark, sf01):
    exact = {r["day"]: r["names"] for r in jobs.distinct_names_daily(spark, sf01).collect()}
    est = {r["day"]: r["names_estimate"] for r in jobs.approx_distinct_names_daily(spark, sf01).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf01):
    counts = {}
    for r in jobs.daily_name_counts(spark, sf01).collect():
        counts.setdefault(r["day"], []).append(r["count"])
    got = {r["day"]: r for r in jobs.approx_name_count_quantiles(spark, sf01).collect()}
    assert set(got) == set(counts)
    for day, values in counts.items():
        n = len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            p = got[day][col]
            assert sum(1 for v in values if v <= p) >= (q - 0.01) * n
            assert sum(1 for v in values if v < p) <= (q + 0.01) * n


def test_approx_top_bounds(spark, sf01):
    counts = {}
    for r in jobs.daily_name_counts(spark, sf01).collect():
        counts.setdefault(r["day"], {})[r["name"]] = r["count"]
    reported = {}
    for r in jobs.approx_top_names_daily(spark, sf01).collect():
        reported.setdefault(r["day"], {})[r["name"]] = r["count"]
    for day, c in counts.items():
        m = sum(c.values())
        e = 0.001 * m
        ordered = sorted(c.values(), reverse=True)
        c10 = ordered[min(9, len(ordered) - 1)]
        rep = reported.get(day, {})
        assert len(rep) <= 10
        for name, est in rep.items():
            assert abs(est - c[name]) <= e
            assert c[name] >= c10 - 2 * e
        for name, exact in c.items():
            if exact > c10 + 2 * e:
                assert name in rep
