"""Line parsing, distributed ranking and running maxima against brute-force versions.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from epitally.functions.numbers import lenient_long
from epitally.functions.text import split_csv_line
from epitally.operators.ranking import rank_within_groups, top_k_per_group
from epitally.operators.running import max_before
from epitally.sources import series_lines as sl
from epitally.sources.wide_series import read_wide_csv, series_set

HEADER = "province,country,lat,lon,1/30/20,1/31/20"


def test_series_lines_parse_and_quarantine(spark):
    lines = [
        ("f.csv", 1, HEADER),
        ("f.csv", 2, 'North,"Isle, South",0,0,1,3'),
        ("f.csv", 3, HEADER),
        ("f.csv", 4, ""),
        ("f.csv", 5, 'North,"Isle, South",0,0,1,3'),
        ("f.csv", 6, ",Arcadia,,,2,x"),
        ("f.csv", 7, "nan,Cascadia,0,0,5\r"),
        ("f.csv", 8, "East,Borealia,0,0, 7,8"),
        ("f.csv", 9, "West,Borealia,0,0,4,6\r"),
        ("f.csv", 10, ",Arcadia,,,2,"),
        ("g.csv", 1, "province,country,lat,lon,2/1/20\r"),
        ("g.csv", 2, ' ,"Say ""Hi""",1,1,-2'),
        ("g.csv", 3, "South,Borealia,1,1,4,5"),
    ]
    raw = spark.createDataFrame(lines, "file string, line_no long, line string")
    long = sorted(tuple(r) for r in sl.lines_long(sl.valid_lines(raw)).collect())
    assert long == [
        ("f.csv", 2, "north", "isle south", dt.date(2020, 1, 30), 1),
        ("f.csv", 2, "north", "isle south", dt.date(2020, 1, 31), 3),
        ("f.csv", 9, "west", "borealia", dt.date(2020, 1, 30), 4),
        ("f.csv", 9, "west", "borealia", dt.date(2020, 1, 31), 6),
        ("g.csv", 2, 'say "hi"', 'say "hi"', dt.date(2020, 2, 1), -2),
    ]
    bad = sorted(tuple(r) for r in sl.quarantined_lines(raw).collect())
    assert bad == [("f.csv", 6, "bad_count"), ("f.csv", 7, "field_count"), ("f.csv", 8, "bad_count"),
                   ("f.csv", 10, "bad_count"), ("g.csv", 3, "field_count")]


def _skewed(spark, n=600):
    rng = random.Random(7)
    rows = [("hot" if i % 3 else f"g{i % 5}", rng.randint(0, 20), f"e{i:04d}") for i in range(n)]
    return spark.createDataFrame(rows, "g string, v int, e string")


def test_rank_within_groups_equals_window(spark):
    df = _skewed(spark).repartition(7)
    order = [F.col("v").desc(), F.col("e").asc()]
    got = rank_within_groups(df, ["g"], order, rank="r", group_size="n")
    w = Window.partitionBy("g").orderBy(*order)
    brute = df.withColumn("r", F.row_number().over(w).cast("long")) \
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("g")))
    assert sorted(got.select("g", "e", "r", "n").collect()) == sorted(brute.select("g", "e", "r", "n").collect())
    whole = rank_within_groups(df, [], order, rank="r")
    assert sorted(r.r for r in whole.collect()) == list(range(1, df.count() + 1))


def test_top_k_per_group_keeps_ties_order(spark):
    df = _skewed(spark)
    got = top_k_per_group(df, ["g"], 3, [F.col("v").desc(), F.col("e").asc()]).collect()
    by_group = {}
    for r in df.collect():
        by_group.setdefault(r.g, []).append((-r.v, r.e))
    expected = {(g, e) for g, rows in by_group.items() for (_, e) in sorted(rows)[:3]}
    assert {(r.g, r.e) for r in got} == expected


def test_max_before_equals_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2023, 1, 1)
    rows = [("t", p, o, base + dt.timedelta(minutes=o * 10 - rng.randint(0, 300)))
            for p in range(2) for o in range(40)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ts timestamp_ntz")
    got = max_before(df, ["topic", "partition"], "offset", "ts", "ahead", block=7)
    expected = {}
    for (_, p, o, ts) in rows:
        earlier = [t for (_, p2, o2, t) in rows if p2 == p and o2 < o]
        expected[(p, o)] = max(earlier) if earlier else None
    assert {(r.partition, r.offset): r.ahead for r in got.collect()} == expected


def test_max_before_with_huge_offsets(spark):
    base = dt.datetime(2023, 1, 1)
    start = (1 << 62) - 5
    rows = [("t", 0, start + i, base + dt.timedelta(hours=(i * 7) % 5)) for i in range(10)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ts timestamp_ntz")
    got = {r.offset: r.ahead for r in max_before(df, ["topic", "partition"], "offset", "ts", "ahead", block=3).collect()}
    for (_, _, o, _) in rows:
        earlier = [t for (_, _, o2, t) in rows if o2 < o]
        assert got[o] == (max(earlier) if earlier else None)


def test_long_quoted_fields_and_inner_quotes_split(spark):
    long = "x" * 50_000
    rows = [(f'"{long}",1',), ('"ab"cd,e',), ('ab"c,d",e',), ("",), (",",)]
    got = [r[0] for r in spark.createDataFrame(rows, "line string").select(split_csv_line(F.col("line"))).collect()]
    assert got == [[long, "1"], ["abcd", "e"], ["abc,d", "e"], [""], ["", ""]]


def test_integers_with_line_breaks_are_refused(spark):
    rows = [("123\n",), ("7\r",), ("+5",), (None,)]
    got = [tuple(r) for r in spark.createDataFrame(rows, "c string").select(*lenient_long("c")).collect()]
    assert got == [(0, False), (0, False), (5, True), (0, False)]


def test_wide_csv_quotes_header_copies_and_unsorted_days(spark, scratch):
    with open(f"{scratch}/wide.csv", "w") as out:
        header = "Province/State,Country/Region,Lat,Long,1/3/23,1/1/23,1/2/23\n"
        out.write(header + '"Say ""Hi"", x",Land,0,0,9,1,4\n' + header)
    rows = series_set(read_wide_csv(spark, f"{scratch}/wide.csv")).df.collect()
    assert [(list(r["cumulative"]), list(r["daily"])) for r in rows] == [([1, 4, 9], [1, 3, 5])]
