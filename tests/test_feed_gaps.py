import os

from newsrank.jobs import feed_gap_report


def test_columns_over_tables(spark):
    gaps = feed_gap_report(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert gaps.dtypes == [
        ("shard", "string"), ("gap_start", "timestamp_ntz"), ("gap_end", "timestamp_ntz"), ("batches", "bigint")
    ]
    assert gaps.where("batches < 1").count() == 0
