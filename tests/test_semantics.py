"""Semantics on small invented inputs: increments, names, trends, statistics and clusters.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epitally.functions.calendar import iso_week_year, week_label
from epitally.functions.names import entity_name, normalize_name
from epitally.functions.numbers import lenient_long
from epitally.operators import kmeans as km
from epitally.plans import counters, regional
from epitally.plans import series as ps
from epitally.sources import bulletins as src
from epitally.sources.lookup import clean_lookup
from epitally.sources.wide_series import series_set

TS = dt.datetime(2021, 3, 11, 9, 0)


def bulletins(spark, rows):
    full = [(rt, area, h, s, None, None, None, None, None, rec or TS) for (rt, area, h, s, rec) in rows]
    return spark.createDataFrame(full, src.BULLETIN_SCHEMA)


def test_weekly_means_decrease_bad_number_and_gap(spark):
    raw = bulletins(spark, [
        ("2021-03-05T18:00:00", "A", "2", "10", None),
        ("2021-03-06T18:00:00", "A", "5", "30", None),
        ("2021-03-07T17:00:00", "A", "4", "60", None),
        ("2021-03-08T17:00:00", "A", "n/a", "100", None),
        ("2021-03-10T17:00:00", "A", "9", "150", None),
    ])
    incr = counters.daily_increments(counters.current_from_raw(raw))
    daily = [(r.healed, r.swabs, r.after_gap) for r in incr.orderBy("date").collect()]
    assert daily == [(2, 10, True), (3, 20, False), (-1, 30, False), (-4, 40, False), (9, 150, True)]
    weeks = {(r.year, r.week): (r.healed, r.swabs, r.days) for r in counters.weekly_means(incr).collect()}
    assert weeks[(2021, "W9")] == (pytest.approx(4 / 3), 20.0, 3)
    assert weeks[(2021, "W10")] == (2.5, 95.0, 2)


def test_typed_rows_rules(spark):
    raw = bulletins(spark, [
        ("report_time", "area", "healed", "swabs", None),
        ("31/12/2022", "A", "1", "1", None),
        ("unknown", "A", "1", "1", None),
        ("2023-13-01", "A", "1", "1", None),
        (" ", "A", "1", "1", None),
        (" 2023-01-05", "A", "1", "1", None),
        ("2023-01-05", "A", "1.0", " 5", None),
        ("2023-01-06T10:00:00", "A", "+5", "3000000000", None),
        ("2023-01-07T10:00:00", "A", "", None, None),
        ("2023-01-07T10:00:00", "A", "", None, None),
        ("2023-01-08T10:00:00", "A", "-", "-3", None),
    ])
    typed = {r.report_time: r for r in src.typed_rows(raw).collect()}
    assert set(typed) == {"2023-01-05", "2023-01-06T10:00:00", "2023-01-07T10:00:00", "2023-01-08T10:00:00"}
    assert (typed["2023-01-05"].healed, typed["2023-01-05"].healed_ok, typed["2023-01-05"].swabs) == (0, False, 0)
    assert (typed["2023-01-06T10:00:00"].healed, typed["2023-01-06T10:00:00"].swabs) == (5, 3_000_000_000)
    assert typed["2023-01-08T10:00:00"].swabs == -3 and not typed["2023-01-08T10:00:00"].healed_ok
    assert src.typed_rows(raw).count() == 4
    reasons = {(r.report_time, r.reason) for r in src.quarantined_rows(raw).collect()}
    assert ("report_time", "header") in reasons and ("2023-13-01", "bad_time") in reasons
    assert len(reasons) == 6


def test_current_keeps_latest_revision_in_any_order(spark):
    early, late = dt.datetime(2023, 1, 5, 18), dt.datetime(2023, 1, 9, 8)
    rows = [("2023-01-05T17:00:00", "A", "10", "100", early),
            ("2023-01-05T18:30:00", "A", "7", "90", late),
            ("2023-01-05T18:30:00", "A", "7", "95", late),
            ("2023-01-05T17:00:00", "A", "12", "100", early)]
    for order in (rows, list(reversed(rows))):
        cur = counters.current_from_raw(bulletins(spark, order).repartition(3)).collect()
        assert [(r.healed, r.swabs, r.received_at) for r in cur] == [(7, 95, late)]
    once = counters.current_from_raw(bulletins(spark, rows))
    again = counters.merge_current(once.withColumn("report_time", F.lit("x"))
                                   .withColumn("healed_ok", F.lit(True)))
    assert sorted(once.collect()) == sorted(again.select(*counters.CURRENT_COLUMNS).collect())


def test_iso_weeks_span_the_new_year(spark):
    df = spark.createDataFrame([(dt.date(2020, 12, 31),), (dt.date(2021, 1, 1),), (dt.date(2021, 1, 4),)], "d date")
    got = [(r[0], r[1]) for r in df.select(iso_week_year("d"), week_label("d")).collect()]
    assert got == [(2020, "W53"), (2020, "W53"), (2021, "W1")]


def test_name_normalisation(spark):
    df = spark.createDataFrame([("  North  ", "Isle, South"), (None, "ARCADIA "), ("NaN", "Cascadia"),
                                (" ", "Nowhere"), ("Zürich", "x")], "p string, c string")
    got = [(r[0], r[1]) for r in df.select(entity_name("p", "c"), normalize_name("c")).collect()]
    assert got == [("north", "isle south"), ("arcadia", "arcadia"), ("cascadia", "cascadia"),
                   ("nowhere", "nowhere"), ("zürich", "x")]


def test_lenient_integers(spark):
    df = spark.createDataFrame([("12",), ("-3",), ("+4",), ("1.0",), (" 5",), ("",), (None,), ("n/a",),
                                ("99999999999999999999",)], "t string")
    v, ok = lenient_long("t")
    assert [(r[0], r[1]) for r in df.select(v, ok).collect()] == [
        (12, True), (-3, True), (4, True), (0, False), (0, False), (0, False), (0, False), (0, False), (0, False)]


WIDE_DAYS = ["d_2020_01_30", "d_2020_01_31", "d_2020_02_01", "d_2020_02_02", "d_2020_02_03"]


def wide(spark, rows):
    schema = "province string, country string, lat double, lon double, " + \
        ", ".join(f"{d} bigint" for d in WIDE_DAYS)
    return spark.createDataFrame(rows, schema)


@pytest.fixture()
def small_series(spark):
    raw = wide(spark, [
        ("", "Arcadia", 0.0, 0.0, 1, 3, 6, 10, 15),
        ("North", "Borealia", 0.0, 0.0, 10, 8, 12, 12, 20),
        ("nan", "Cascadia", 0.0, 0.0, 0, 0, 0, 3, 3),
        ("", "Nowhere", 0.0, 0.0, 0, 2, 6, 12, 20),
        ("", "Nowhere", 0.0, 0.0, 0, 2, 6, 12, 20),
    ])
    lookup = clean_lookup(spark.createDataFrame(
        [("Arcadia ", "East"), ("Borealia", "East"), ("Cascadia", "West"), ("Cascadia", "West")],
        "name string, region string"))
    return series_set(raw), lookup


def test_clamped_daily_values_and_slopes(small_series):
    series, _ = small_series
    got = {r.entity: (list(r.daily)) for r in series.df.collect()}
    assert got == {"arcadia": [1, 2, 3, 4, 5], "north": [10, 0, 4, 0, 8],
                   "cascadia": [0, 0, 0, 3, 0], "nowhere": [0, 2, 4, 6, 8]}
    slopes = {r.entity: r.slope for r in ps.series_trends(series).collect()}
    assert slopes == {"arcadia": 1.0, "north": pytest.approx(-0.4), "cascadia": pytest.approx(0.3),
                      "nowhere": 2.0}
    monthly = {(r.entity, r.month): r.slope for r in ps.monthly_trends(series).collect()}
    assert monthly[("north", 1)] == -10.0 and monthly[("north", 2)] == 2.0
    assert monthly[("cascadia", 2)] == 0.0


@pytest.mark.parametrize("top, expected", [
    (100, {("east", "W5"): (11, 2, 6.0, 3.391164991562634), ("east", "W6"): (13, 13, 13.0, 0.0),
           ("west", "W5"): (3, 0, 0.0, 1.5), ("west", "W6"): (0, 0, 0.0, 0.0)}),
    (2, {("east", "W5"): (4, 1, 2.0, 1.224744871391589), ("east", "W6"): (5, 5, 5.0, 0.0)}),
])
def test_regional_stats_truncated_mean(small_series, top, expected):
    series, lookup = small_series
    rows = regional.regional_stats(series, lookup, top).collect()
    got = {(r.continent, r.week): (r.max, r.min, r.avg, r.dev_std) for r in rows}
    assert set(got) == set(expected)
    for k, (mx, mn, avg, dev) in expected.items():
        assert got[k][:3] == (mx, mn, avg)
        assert got[k][3] == pytest.approx(dev)
    assert {r.year for r in rows} == {2020}


def test_lloyd_default_seeds(spark):
    pts = spark.createDataFrame([(1, float(v), str(i)) for i, v in enumerate([0, 1, 10, 11, 20, 21, 100, 101])],
                                "g int, v double, id string")
    model = km.lloyd_bounded(pts, ["g"], "v", ["id"], k=4, rounds=10).collect()[0]
    assert list(model.seeds) == [0.0, 10.0, 20.0, 101.0]
    assert list(model.centres) == [0.5, 10.5, 20.5, 100.5]
    labels = [p.cluster for p in sorted(model.points, key=lambda p: p.v)]
    assert labels == [0, 0, 1, 1, 2, 2, 3, 3]


@pytest.mark.parametrize("points, seeds, rounds, centres, labels", [
    ([1.0, 1.0, 5.0], [1.0, 1.0, 5.0, 9.0], 10, [1.0, 1.0, 5.0, 9.0], [0, 0, 2]),
    ([0.0, 2.0, 3.0, 10.0], [0.0, 2.0], 1, [0.0, 5.0], [0, 0, 1, 1]),
])
def test_lloyd_rounds_ties_and_empty_clusters(spark, points, seeds, rounds, centres, labels):
    df = spark.createDataFrame([(points, seeds)], "xs array<double>, seeds array<double>")
    fit = F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), F.col("seeds"),
                      lambda cs, r: km.lloyd_round(cs, F.col("xs")))
    out = df.select("xs", fit.alias("c")).select(
        "c", F.transform("xs", lambda x: F.get(km.cluster_numbers(F.col("c")), km.nearest_index(F.col("c"), x)))
        .alias("labels")).collect()[0]
    assert list(out.c) == centres and list(out.labels) == labels
