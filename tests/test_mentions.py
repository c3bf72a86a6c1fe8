"""Name extraction per mode, on one names value at a time."""

import pytest

from newsrank.operators.mentions import MODES, mentions, mode_names
from tests.records import record, records_df

# Made-up names lists with the names each mode extracts:
# (AllNames, strip, head, tokens, strict)
CASES = [
    ("Ada,10;Bo,20", ["Ada", "Bo"], ["Ada", "Bo"], ["Ada", "Bo"], ["Ada", "Bo"]),
    ("Ada,10;Ada,90", ["Ada", "Ada"], ["Ada", "Ada"], ["Ada", "Ada"], ["Ada", "Ada"]),
    ("Ada", ["Ada"], ["Ada"], ["Ada"], ["Ada"]),
    (" Ada,1", [" Ada"], [" Ada"], [" Ada"], [" Ada"]),
    ("Ada,10;", ["Ada", ""], ["Ada"], ["Ada"], ["Ada"]),
    (";Ada,1", ["", "Ada"], ["", "Ada"], ["", "Ada"], ["Ada"]),
    ("Ada,10;;Bo,20", ["Ada", "", "Bo"], ["Ada", "", "Bo"], ["Ada", "", "Bo"], ["Ada", "Bo"]),
    (";", ["", ""], [], [], []),
    (",70", [""], [""], [""], []),
    (",", [","], [""], [], []),
    ("Ada,,", ["Ada,,"], ["Ada"], ["Ada"], ["Ada"]),
    ("Ada,,5", ["Ada,"], ["Ada"], ["Ada", ""], ["Ada"]),
    ("Ada,-5", ["Ada,-5"], ["Ada"], ["Ada", "-5"], ["Ada"]),
    ("Smith, John,30", ["Smith, John"], ["Smith"], ["Smith", " John"], ["Smith"]),
    ("Top 1,000 Firms,40", ["Top 1 Firms"], ["Top 1"], ["Top 1", "000 Firms"], ["Top 1"]),
    ("1984,50", ["1984"], ["1984"], [], ["1984"]),
    ("ParentCategory,5", [], [], [], []),
    ("category x,5", ["category x"], ["category x"], ["category x"], ["category x"]),
    ("Acme,Category,60", [], [], [], ["Acme"]),
    ("Cate,1gory,2", [], ["Cate"], ["Cate", "1gory"], ["Cate"]),
    ("", [""], [""], [""], []),
]


@pytest.fixture(scope="module")
def cases_df(spark):
    rows = [record(str(i), "20150218231545", c[0]) for i, c in enumerate(CASES)]
    rows.append(record("null-names", "20150218231545", None))
    return records_df(spark, rows)


@pytest.mark.parametrize("mode", MODES)
def test_mentions_per_mode(cases_df, mode):
    got = {}
    for r in mentions(cases_df, mode, keep=["GKGRECORDID"]).collect():
        got.setdefault(r["GKGRECORDID"], []).append(r["name"])
    col = 1 + MODES.index(mode)
    for i, case in enumerate(CASES):
        assert sorted(got.get(str(i), [])) == sorted(case[col]), (mode, case[0])
    assert "null-names" not in got


@pytest.mark.parametrize("mode", MODES)
def test_array_form_agrees(cases_df, mode):
    arrays = {
        r["GKGRECORDID"]: r["names"]
        for r in cases_df.where("AllNames IS NOT NULL").select("GKGRECORDID", mode_names("AllNames", mode).alias("names")).collect()
    }
    col = 1 + MODES.index(mode)
    for i, case in enumerate(CASES):
        assert sorted(arrays[str(i)]) == sorted(case[col]), (mode, case[0])


def test_days_per_mode(spark):
    df = records_df(
        spark,
        [
            record("a", "20150218231545", "Ada,1"),
            record("b", "2015", "Ada,1"),
            record("c", None, "Ada,1"),
            record("d", "20150230000000", "Ada,1"),
        ],
    )
    strip_days = sorted(r[0] or "" for r in mentions(df, "strip").select("day").collect())
    assert strip_days == ["", "2015", "20150218", "20150230"]
    token_days = sorted(r[0] or "" for r in mentions(df, "tokens").select("day").collect())
    assert token_days == ["", "", "", "2015-02-18"]
