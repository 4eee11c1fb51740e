"""Each query with reference SQL returns exactly what the SQL returns in DuckDB."""

from __future__ import annotations

import os

import pytest

from demandcast.plans import loads, registers, reporting, series
from demandcast.plans.oracle import all_sql
from tests.frames import duck_run, rows_of, spark_rows

MODULES = [loads, registers, reporting, series]


def query_function(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(all_sql()))
def test_query_matches_reference_sql(spark, data_root, name):
    # The odd folder holds NULLs, exact repeats and repeated keys in every feed.
    base = os.path.join(data_root, "odd")
    got = spark_rows(query_function(name)(spark, base))
    want = duck_run(base, all_sql()[name])
    assert list(want.columns) == list(got.columns)
    assert rows_of(got, list(got.columns)) == rows_of(want, list(got.columns))
