"""Property tests on generated series, and a hot group of copies.

All rows are generated for the tests.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epitally.operators.deltas import calendar_increments, clamped_increments
from epitally.operators.trend import array_slope
from epitally.sources.wide_series import series_set

counts = st.lists(st.integers(min_value=0, max_value=3_000_000_000), min_size=1, max_size=40)


def exact_slope(ys):
    n = len(ys)
    if n < 2:
        return None
    xs = range(n)
    sx, sy = sum(xs), sum(ys)
    sxx, sxy = sum(x * x for x in xs), sum(x * y for x, y in zip(xs, ys))
    return float(Fraction(n * sxy - sx * sy, n * sxx - sx * sx))


@settings(max_examples=25, deadline=None)
@given(st.lists(counts, min_size=1, max_size=6))
def test_clamped_increments_and_exact_slope(spark, series):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(series)], "id int, c array<bigint>")
    rows = df.select("id", "c", clamped_increments(F.col("c")).alias("d")).collect()
    for r in rows:
        d = list(r.d)
        assert d[0] == r.c[0] and all(v >= 0 for v in d[1:])
        expected = [r.c[0]] + [max(b - a, 0) for a, b in zip(r.c, r.c[1:])]
        assert d == expected
    slopes = df.select("c", array_slope(clamped_increments(F.col("c"))).alias("s")).collect()
    for r in slopes:
        d = [r.c[0]] + [max(b - a, 0) for a, b in zip(r.c, r.c[1:])]
        assert r.s == exact_slope(d)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10_000), min_size=1, max_size=30))
def test_calendar_increments_sum_to_last_value_without_gaps(spark, steps):
    cumulative, total = [], 0
    for s in steps:
        total += s
        cumulative.append(total)
    start = dt.date(2023, 1, 1)
    rows = [("A", start + dt.timedelta(days=i), v) for i, v in enumerate(cumulative)]
    df = spark.createDataFrame(rows, "area string, date date, healed bigint")
    out = calendar_increments(df, ["area"], "date", ["healed"]).collect()
    assert sum(r.healed for r in out) == cumulative[-1]
    assert [r.after_gap for r in sorted(out, key=lambda r: r.date)] == [True] + [False] * (len(rows) - 1)


def test_hot_group_of_copies_counts_once(spark):
    days = [f"d_2023_01_0{i}" for i in range(1, 6)]
    schema = "province string, country string, lat double, lon double, " + ", ".join(f"{d} bigint" for d in days)
    hot = [("Hot", "Land", 1.0, 1.0, 1, 2, 3, 4, 5)] * 300
    rest = [(f"P{i}", "Land", 0.0, 0.0, i, i, i + 1, i + 1, i + 2) for i in range(600)]
    raw = spark.createDataFrame(hot + rest, schema).repartition(8)
    got = {r.entity: list(r.daily) for r in series_set(raw).df.collect()}
    assert len(got) == 601
    assert got["hot"] == [1, 1, 1, 1, 1]
    assert got["p7"] == [7, 0, 1, 0, 1]
