"""Each query with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from epitally.plans import clusters, counters, deaths, exports, messages, regional, series, streams
from epitally.plans.reference_sql import reference_queries
from tests.compare import duck, rows_match

MODULES = [counters, series, regional, clusters, deaths, messages, exports, streams]
SQL = reference_queries()


def query_function(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, name, folder):
    tables_dir = os.path.join(data_root, folder)
    df = query_function(name)(spark, tables_dir)
    got = df.collect()
    expected = duck(tables_dir).execute(SQL[name]).fetchall()
    ok, why = rows_match(got, expected, df.columns)
    assert ok, f"{name} on {folder}: {why}"
