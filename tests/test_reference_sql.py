"""Each job with a reference statement returns what DuckDB computes from
that statement over the same tables."""

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import Row

from newsrank import jobs
from newsrank.plans.sql import reference_sql

SQL = reference_sql()


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    return v


def duck(folder):
    con = duckdb.connect()
    for t in ["gkg", "gkg_segments", "sources"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    df = getattr(jobs, name)(spark, folder)
    rel = con.sql(SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got = Counter(norm(r) for r in df.collect())
    exp = Counter(norm(r) for r in rel.fetchall())
    assert got == exp, (list((got - exp).items())[:3], list((exp - got).items())[:3])
