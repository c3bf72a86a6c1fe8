from newsrank.plans.names import top_names_by_theme
from tests.records import record, records_df


def test_mentions_count_once_for_each_theme(spark):
    # Made-up records: a repeated theme, an empty one, none, and no day.
    rows = [
        record("a", "20240201000000", "Ada,1;Bo,2;Ada,9", Themes="TAX;WAR;TAX;"),
        record("b", "20240201000000", "Bo,1", Themes="WAR"),
        record("c", "20240201000000", "Cy,1", Themes=";"),
        record("d", "20240201000000", "Cy,1", Themes=None),
        record("e", None, "Ada,1", Themes="TAX"),
    ]
    assert {tuple(r) for r in top_names_by_theme(records_df(spark, rows)).collect()} == {
        ("TAX", "20240201", "Ada", 2, 1),
        ("TAX", "20240201", "Bo", 1, 2),
        ("WAR", "20240201", "Ada", 2, 1),
        ("WAR", "20240201", "Bo", 2, 1),
        ("TAX", None, "Ada", 1, 1),
    }
