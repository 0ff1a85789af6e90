"""Concentration of cases, reproduction numbers and local hotspots against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from fractions import Fraction

import pytest

from epitally.operators.neighbours import EARTH_RADIUS_MM, nearest
from epitally.plans import spread
from epitally.sources.wide_series import series_set

START = dt.date(2022, 12, 30)


def test_fewest_places_for_half_and_nine_tenths(spark):
    rng = random.Random(3)
    groups = {f"g{i}": [rng.choice([0, 1, 5, rng.randint(0, 10**6)]) for _ in range(rng.randint(1, 40))] for i in range(60)}
    groups |= {"none": [0, 0], "one": [7], "ties": [5] * 20, "exactly half": [5, 3, 2], "exactly most": [90, 9, 1], "huge": [4 * 10**18, 10**18, 1]}
    frame = spark.createDataFrame([(g, c) for g, cases in groups.items() for c in cases], "g string, cases long")

    def least(cases, tenths):
        total, held = sum(cases), 0
        for number, value in enumerate(sorted(cases, reverse=True)):
            if 10 * held >= tenths * total:
                return number
            held += value
        return len(cases)

    found = {row["g"]: tuple(row)[1:] for row in spread.concentration(frame, ["g"]).collect()}
    assert found == {g: (sum(c), sum(v > 0 for v in c), least(c, 5), least(c, 9)) for g, c in groups.items()}


def test_weeks_leave_out_the_starting_total(spark):
    days = [START + dt.timedelta(days=i) for i in range(12)]
    columns = ", ".join(f"d_{day:%Y_%m_%d} long" for day in days)
    series = series_set(spark.createDataFrame([("p", "c", None, None, *(100 + i * i for i in range(12)))],
                                              f"province string, country string, lat double, lon double, {columns}"))
    found = {(row["year"], row["week"]): (row["monday"], row["cases"]) for row in spread.weekly_new_cases(series).collect()}
    assert found == {(2022, "W52"): (dt.date(2022, 12, 26), 4), (2023, "W1"): (dt.date(2023, 1, 2), 77), (2023, "W2"): (dt.date(2023, 1, 9), 40)}


def test_reproduction_numbers(spark):
    rng = random.Random(4)
    days = [START + dt.timedelta(days=i) for i in range(60)]
    cases = {(c, d): rng.randint(0, 10**6) for c in "ab" for d in days if c == "a" or d != days[20]} | {("still", d): 0 for d in days[:17]}
    weights = [Fraction(w, 100) for w in (5, 15, 20, 20, 15, 10, 7, 4, 3, 1)]
    expected = {}
    for country, day in cases:
        x = [cases.get((country, day - dt.timedelta(days=i))) for i in range(17)]
        if None not in x:
            pressure = sum(w * x[i + k] for i in range(7) for k, w in enumerate(weights, 1)) + Fraction(1, 5)
            recent = sum(x[:7])
            expected[country, day] = (recent, pytest.approx(float((1 + recent) / pressure)), pytest.approx(math.sqrt(1 + recent) / float(pressure)))
    frame = spark.createDataFrame([(*key, value) for key, value in cases.items()], "country string, date date, cases long")
    found = {tuple(row[:2]): tuple(row[2:]) for row in spread.reproduction_numbers(frame).collect()}
    assert found == expected and found["still", days[16]] == (0, 5.0, 5.0)


def millimetres(a, b):
    (lat, lon), (other_lat, other_lon) = [[math.radians(v) for v in p] for p in (a, b)]
    part = math.sin((lat - other_lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2
    return round(2 * EARTH_RADIUS_MM * math.asin(math.sqrt(min(part, 1))))


@pytest.mark.parametrize("number", [1, 7, 300])
def test_hotspots(spark, number):
    rng = random.Random(number)
    at = {}
    for i in range(number):
        # Crowded spots, a dense town, the date line, the poles and places anywhere.
        at[f"p{i:03}", rng.choice("ab")] = rng.choice([
            (10.0, 20.0), (10.0, 20.0), (50 + rng.random() / 100, 8 + rng.random() / 100), (rng.uniform(-5, 5), rng.choice([-179.99, 179.99])),
            (rng.choice([-90.0, 90.0]), rng.uniform(-180, 180)), (rng.uniform(-90, 90), rng.uniform(-180, 180))])
    # Over 30 days a slope is a whole number over 67,425.
    whole = {place: rng.randint(-10**6, 10**6) for place in at}
    trends = spark.createDataFrame([(*p, n / 67425, 30) for p, n in whole.items()] + [("nowhere", "a", 1.0, 30)],
                                   "entity string, country string, slope double, days int")
    found = spread.hotspots(trends, spark.createDataFrame([(*p, *x) for p, x in at.items()], "entity string, country string, lat double, lon double"))
    expected = {}
    for place in at:
        near = sorted((millimetres(at[place], at[other]), other) for other in at if other != place)[:10]
        if near:
            slopes = [whole[other] for _, other in near]
            expected[place] = (whole[place] / 67425, len(near), float(Fraction(sum(slopes), 67425 * len(near))),
                               pytest.approx(near[-1][0] / 1e6, abs=2e-6), whole[place] > max(slopes))
    assert {tuple(row[:2]): tuple(row[2:]) for row in found.collect()} == expected


def test_places_and_cells_are_not_broadcast(spark):
    """Spark takes the tables behind this for small; they have many rows for every place."""
    places = spark.range(40).selectExpr("cast(id as string) as entity", "'a' as country", "cast(id as double) as lat", "1.0D as lon",
                                        "id / 67425D as slope", "30 as days")
    found = spread.hotspots(places.select("entity", "country", "slope", "days"), places.select("entity", "country", "lat", "lon"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.where("is_hotspot").select("entity").collect() == [("39",)]


def test_neighbour_search_sends_only_numbered_locations(spark):
    """Neither names nor carried columns go along with cells, and 40 places on a line fill no deep ones."""
    places = spark.range(40).selectExpr("cast(id as string) as name", "cast(id as double) as lat", "1.0D as lon", "id as carried")
    plan = nearest(places, ["name"], ["carried"], 10)._jdf.queryExecution().executedPlan().toString()
    by_cell = re.findall(r"Exchange hashpartitioning\(level.*\n.*", plan)
    assert by_cell and not any("here" in step for step in by_cell)
    levels = {len(found.split(",")) for found in re.findall(r"explode\(\[([0-9,]+)\]\)", plan)}
    assert levels and max(levels) < 8


def test_neighbours_of_odd_places(spark):
    """Zero and minus zero are one location, names settle ties, and a place without a location counts nowhere."""
    rows = [("c", 0.0, 1.0), ("b", -0.0, 1.0), ("a", 0.0, 2.0), ("d", 0.0, 0.0), ("e", None, 1.0), (None, 0.0, 1.0), ("f", 0.0, 3.0), ("f", 0.0, 3.0)]
    found = nearest(spark.createDataFrame(rows, "name string, lat double, lon double"), ["name"], [], 2).collect()
    near = [(row["name"], [one["name"] for one in row["neighbours"]]) for row in found]
    assert sorted(near, key=str) == sorted([
        ("a", [None, "b"]), ("b", [None, "c"]), ("c", [None, "b"]), ("d", [None, "b"]), ("f", ["a"]), ("f", ["a"]), (None, ["b", "c"])], key=str)


def test_locations(spark):
    rows = [("a", "x", 5.0, 180.0), ("A ", "x", 5.0, 170.0), ("b", "x", 0.0, 0.0), ("c", "x", 91.0, 3.0), ("d", "x", None, 3.0),
            ("e", "x", float("nan"), 3.0), ("f", "x", 0.0, 3.0), (None, "y", 1.0, float("nan")), (None, "y", 2.0, 2.0)]
    found = spread.place_locations(spark.createDataFrame(rows, "province string, country string, lat double, lon double"))
    assert {tuple(row) for row in found.collect()} == {("a", "x", 5.0, -180.0), ("f", "x", 0.0, 3.0), ("y", "y", 2.0, 2.0)}
