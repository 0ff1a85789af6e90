"""Waves, forecasts, lags, curve clusters and name suggestions against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from epitally.plans import clusters, deaths, growth, regional
from epitally.plans import series as series_plans
from epitally.sources.wide_series import SeriesSet, series_set

START = dt.date(2022, 11, 24)


def wide(spark, daily: dict[tuple[str, str], list[int]]):
    """A series set whose places have the given daily values, the first being the starting total."""
    days = [START + dt.timedelta(days=i) for i in range(len(next(iter(daily.values()))))]
    columns = ", ".join(f"d_{day:%Y_%m_%d} long" for day in days)
    rows = [(place, country, None, 0.0, *np.cumsum(values).tolist()) for (place, country), values in daily.items()]
    return series_set(spark.createDataFrame(rows, f"province string, country string, lat double, lon double, {columns}")), days


@pytest.fixture(scope="module")
def places():
    rng = random.Random(8)
    daily = {}
    for i in range(30):
        level, values = 5.0 * (i + 1), [rng.randint(0, 500)]
        for day in range(90):
            level *= math.exp(0.1 * math.sin(day / (6 + i % 7)))
            values.append(max(0, int(level + rng.gauss(0, level / 8))))
        daily[f"place {i}", rng.choice("ab")] = values
    daily["flat", "a"] = [7] * 91
    daily["none", "b"] = [40] + [0] * 90
    daily["rises to the end", "b"] = list(range(91))
    daily["north", "a"] = daily["place 3 twice", "a"] = [0] + [2 * v for v in list(daily.values())[3][1:]]
    daily["huge", "b"] = [10**13 + 7919 * i * i for i in range(91)]
    return daily


def test_waves(spark, places):
    series, days = wide(spark, places)
    expected = set()
    for (place, country), values in places.items():
        week = {p: sum(values[p - 6:p + 1]) for p in range(7, len(values))}
        run = []
        for p in range(14, len(values) + 1):
            if p < len(values) and week[p] > week[p - 7]:
                run.append(p)
                continue
            if len(run) >= 14:
                peak = max(run, key=lambda q: (week[q], -q))
                expected.add((place, country, days[run[0]], days[run[-1]], len(run), sum(values[q] for q in run),
                              days[peak], week[peak], p == len(values)))
            run = []
    found = [tuple(row) for row in growth.growth_waves(series).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert any(row[-1] for row in found) and not all(row[-1] for row in found)


def planned(found) -> str:
    return found._jdf.queryExecution().executedPlan().toString()


def one_row_per_place(spark) -> SeriesSet:
    rows = [("p", "a", list(range(60))), ("q", "a", [3] * 60)]
    return SeriesSet(spark.createDataFrame(rows, "entity string, country string, daily array<long>"),
                     tuple(START + dt.timedelta(days=i) for i in range(60)))


def test_waves_need_no_sorting_of_days(spark):
    """A place's days stay in its row, so memory does not grow with the number of days that a task reads."""
    waves = growth.growth_waves(one_row_per_place(spark))
    assert [(row["entity"], row["days"], row["is_open"]) for row in waves.collect()] == [("p", 46, True)]
    assert "Exchange" not in planned(waves) and "Sort" not in planned(waves)


@pytest.mark.parametrize("weekly", [True, False])
def test_period_totals_need_no_grouping_of_days(spark, weekly):
    """A place's days stay in its row, so memory does not grow with the number of days that a task reads."""
    totals = series_plans.period_totals(one_row_per_place(spark), weekly)
    expected = defaultdict(lambda: [0, 0])
    for place, values in (("p", range(60)), ("q", [3] * 60)):
        for i, value in enumerate(values):
            day = START + dt.timedelta(days=i)
            key = (day.isocalendar()[0], f"W{day.isocalendar()[1]}") if weekly else (day.year, day.month)
            expected[place, "a", *key][0] += value
            expected[place, "a", *key][1] += 1
    assert sorted(map(tuple, totals.collect())) == sorted((*key, *value) for key, value in expected.items())
    assert "Exchange" not in planned(totals) and "Aggregate" not in planned(totals)


def test_forecasts_are_exact_and_use_no_later_week(spark, places):
    series, days = wide(spark, places)
    expected = {}
    for (place, country), values in places.items():
        for p in range(29, len(values) - 6):
            if days[p].weekday() == 0:
                y = values[p - 28:p]
                slope = Fraction(sum((2 * x - 27) * v for x, v in enumerate(y)), 2 * sum((x - Fraction(27, 2)) ** 2 for x in range(28)))
                line = [Fraction(sum(y), 28) + slope * (x - Fraction(27, 2)) for x in range(28, 35)]
                year, week, _ = days[p].isocalendar()
                expected[place, country, year, f"W{week}"] = (float(sum(max(v, 0) for v in line)), sum(values[p - 7:p]), sum(values[p:p + 7]))
    found = {tuple(row[:4]): tuple(row[4:]) for row in growth.forecast_backtest(series).collect()}
    assert found == expected
    shorter, _ = wide(spark, {place: values[:60] for place, values in places.items()})
    assert all(found[tuple(row[:4])] == tuple(row[4:]) for row in growth.forecast_backtest(shorter).collect())
    assert growth.forecast_backtest(wide(spark, {("x", "y"): [1] * 20})[0]).collect() == []


def test_lags(spark):
    rng = random.Random(5)
    days = [START + dt.timedelta(days=i) for i in range(50)]
    cases = {(c, d): rng.randint(0, 10**9) for c in "ab" for d in days if rng.random() < 0.9} | {("still", d): 5 for d in days}
    cases |= {("zero", d): 0 for d in days[:3]}
    dead = {(c, d): rng.randint(0, 99) for c in ("a", "b", "still", "zero", "alone") for d in days[10:]}
    frame = lambda rows, name: spark.createDataFrame([(*k, v) for k, v in rows.items()], f"country string, date date, {name} long")
    pairs = defaultdict(list)
    for (country, day), y in dead.items():
        for lag in range(29):
            x = cases.get((country, day - dt.timedelta(days=lag)))
            if x is not None:
                pairs[country, lag].append((x, y))
    found = deaths.case_death_lags(frame(cases, "cases"), frame(dead, "deaths")).collect()
    assert {(row["country"], row["lag"]) for row in found} == set(pairs)
    for row in found:
        xs, ys = zip(*pairs[row["country"], row["lag"]])
        assert tuple(row[2:5]) == (len(xs), sum(ys), sum(xs))
        assert row["fatality"] == (sum(ys) / sum(xs) if sum(xs) else None)
        if len(set(xs)) > 1 and len(set(ys)) > 1:
            assert row["correlation"] == pytest.approx(np.corrcoef(xs, ys)[0, 1], abs=1e-9)
        else:
            assert row["correlation"] is None


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names(spark):
    rng = random.Random(6)
    make = lambda: "".join(rng.choices("abcé ğ", k=rng.randint(1, 9)))
    names = {make() for _ in range(80)} | {"", "x" * 40, "zz"}
    known = {make() for _ in range(60)} - names
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "name string")
    found = {row["name"]: (row["distance"], row["nearest"]) for row in regional.nearest_names(frame(names), frame(known)).collect()}
    assert found == {name: min((edits(name, other), other) for other in known) for name in names}
    assert {tuple(row) for row in regional.nearest_names(frame(["a"]), frame([])).collect()} == {("a", None, None)}


def test_curve_clusters(spark, places):
    series, days = wide(spark, places)
    weeks = [day.isocalendar()[:2] for day in days[1:]]
    order = sorted(set(weeks))
    curves = {}
    for key, values in places.items():
        if sum(values[1:]):
            curves[key] = np.array([sum(v for v, w in zip(values[1:], weeks) if w == week) for week in order]) / sum(values[1:])
    found = {(row["entity"], row["country"]): row for row in clusters.curve_clusters(series).collect()}
    assert found.keys() == curves.keys() and ("none", "b") not in found
    means = {c: np.mean([curves[k] for k, row in found.items() if row["cluster"] == c], axis=0) for c in range(4)}
    middles = [means[c] @ np.arange(len(order)) for c in range(4)]
    assert middles == sorted(middles)
    for key, row in found.items():
        assert row["cases"] == sum(places[key][1:])
        assert row["distance"] == pytest.approx(np.linalg.norm(curves[key] - means[row["cluster"]]), abs=1e-9)
    assert found["north", "a"]["cluster"] == found["place 3 twice", "a"]["cluster"]

    points, rng, least = np.array(list(curves.values())), np.random.default_rng(1), math.inf
    for _ in range(20):
        centres, labels = points[rng.choice(len(points), 4, replace=False)], None
        while True:
            new = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            if labels is not None and (new == labels).all():
                break
            labels = new
            centres = np.array([points[labels == c].mean(axis=0) if (labels == c).any() else centres[c] for c in range(4)])
        least = min(least, ((points - centres[labels]) ** 2).sum())
    assert sum(row["distance"] ** 2 for row in found.values()) <= 1.1 * least


def test_fewer_curves_than_clusters(spark):
    series, _ = wide(spark, {("a", "x"): [0] + [1] * 20, ("b", "x"): [3] + [2] * 20, ("c", "x"): [0] * 11 + [5] * 10})
    found = {row["entity"]: (row["cluster"], row["distance"]) for row in clusters.curve_clusters(series).collect()}
    assert found == {"a": (0, 0.0), "b": (0, 0.0), "c": (1, 0.0)}
    assert clusters.curve_clusters(wide(spark, {("a", "x"): [4, 0, 0]})[0]).collect() == []
