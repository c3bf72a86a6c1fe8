"""Physical plan shape of the flagship job."""

import os


from newsrank import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf01):
    df = jobs.top_names_daily(spark, sf01)
    text = plan_text(df)
    assert "WindowGroupLimit" in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert text.count("Exchange hashpartitioning") == 2
    assert "ReadSchema: struct<DATE:string,AllNames:string>" in text
    assert "IsNotNull(AllNames)" in text


import pytest

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
BAD_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
NORMALIZING = {"name_case_variants", "top_names_normalized"}
JOBS = [
    "top_names_daily", "daily_name_counts", "daily_name_ranks", "daily_counts_global_order",
    "daily_name_lists", "name_share_of_day", "co_mentions_daily", "top_names_by_country",
    "top_names_rolling_7day", "top10_entries_exits", "daily_name_counts_by_mode",
    "name_case_variants", "top_names_normalized", "conflicting_record_ids", "gkg_column_profile",
]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_cartesian(spark, sf01, name):
    text = plan_text(getattr(jobs, name)(spark, sf01))
    assert not any(n in text for n in BAD_JOINS)
    if name not in NORMALIZING:
        assert not any(n in text for n in PYTHON_NODES)


@pytest.mark.parametrize("name", ["daily_name_counts", "top_names_daily", "top_names_exact_daily", "co_mentions_daily"])
def test_core_scans_read_two_columns(spark, sf01, name):
    import re

    text = plan_text(getattr(jobs, name)(spark, sf01))
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", text):
        assert schema.count(":") <= 2
