import unicodedata

from newsrank.plans import names
from tests.records import record, records_df

# Made-up names in composed and decomposed Unicode forms.
COMPOSED = "Zoë Ågren"
DECOMPOSED = unicodedata.normalize("NFD", COMPOSED)


def test_case_variants(spark):
    df = records_df(
        spark,
        [
            record("1", "20240201000000", f"{COMPOSED},1;{DECOMPOSED},5"),
            record("2", "20240201000000", f" zoë ågren ,9;Solo,3"),
            record("3", "20240202000000", "solo,1;Other,2"),
        ],
    )
    got = {r["normal_form"]: (r["variants"], r["mentions"]) for r in names.name_case_variants(df).collect()}
    variants = sorted([COMPOSED, DECOMPOSED, " zoë ågren "], key=lambda s: s.encode("utf-8"))
    assert got == {"zoë ågren": (variants, 3), "solo": (sorted(["Solo", "solo"]), 2)}


def test_normalized_top_ignores_variants(spark):
    plain = records_df(spark, [record("1", "20240201000000", "zoë ågren,1;zoë ågren,5;solo,2")])
    mixed = records_df(spark, [record("1", "20240201000000", f"{COMPOSED},1; {DECOMPOSED} ,5;SOLO,2")])
    a = {tuple(r) for r in names.top_names_normalized(plain).collect()}
    b = {tuple(r) for r in names.top_names_normalized(mixed).collect()}
    assert a == b == {("20240201", "zoë ågren", 2, 1), ("20240201", "solo", 1, 2)}


def test_normal_forms_brute_force(spark, sf01):
    import os
    from collections import Counter

    import pyarrow.parquet as pq

    from newsrank import jobs
    from tests.brute import strip_names

    table = pq.read_table(os.path.join(sf01, "gkg.parquet"), columns=["DATE", "AllNames"]).to_pydict()
    mentions = Counter()
    daily = Counter()
    for date, names in zip(table["DATE"], table["AllNames"]):
        if names is None:
            continue
        for n in strip_names(names):
            mentions[n] += 1
            form = unicodedata.normalize("NFC", n).strip().lower()
            if form:
                daily[(None if date is None else date[:8], form)] += 1
    groups = {}
    for n, c in mentions.items():
        groups.setdefault(unicodedata.normalize("NFC", n).strip().lower(), []).append((n, c))
    expect = {
        f: (sorted((n for n, _ in v), key=lambda s: s.encode("utf-8")), sum(c for _, c in v))
        for f, v in groups.items()
        if len(v) >= 2
    }
    got = {r["normal_form"]: (r["variants"], r["mentions"]) for r in jobs.name_case_variants(spark, sf01).collect()}
    assert got == expect
    top = {}
    for (day, form), c in daily.items():
        top.setdefault(day, []).append((form, c))
    want = set()
    for day, items in top.items():
        for form, c in items:
            rank = 1 + sum(1 for _, c2 in items if c2 > c)
            if rank <= 10:
                want.add((day, form, c, rank))
    assert {tuple(r) for r in jobs.top_names_normalized(spark, sf01).collect()} == want
