"""Revision history, restated weeks and the case counts kept from the topic."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq

from epitally.plans import counters, streams
from epitally.sources.messages import MESSAGE_SCHEMA, decoded_messages
from epitally.streaming import case_counts

MONDAY = dt.date(2023, 1, 2)
TYPED = "area string, date date, report_time string, received_at timestamp_ntz, healed long, swabs long"


def revisions(seed: int = 3):
    """Made-up revisions of four areas: gaps, late Sundays, ties in arrival time and exact repeats."""
    rng, rows = random.Random(seed), []
    for area in "abcd":
        for i in range(-9, 30):
            day = MONDAY + dt.timedelta(days=i)
            if rng.random() < 0.15:
                continue
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                late = 0 if area == "a" else rng.choice([0, 0, 0, 1, 2, 9])
                received = dt.datetime.combine(day, dt.time(rng.choice([18, 23]))) + dt.timedelta(days=late)
                rows.append((area, day, f"{day}T1{rng.randint(0, 1)}:00:00", received, rng.randint(0, 99), rng.randint(0, 999)))
    return rows + rows[:5]


def means(rows, week=None):
    """Weekly means by the plain rules from the revisions given."""
    last = {}
    for area, day, *rest in sorted(rows, key=lambda r: (r[0], r[1], r[3], r[2], r[4], r[5])):
        last[area, day] = rest[2:]
    grouped = defaultdict(list)
    for (area, day), values in last.items():
        before = last.get((area, day - dt.timedelta(days=1)), (0, 0))
        year, number, _ = day.isocalendar()
        grouped[area, year, f"W{number}"].append([v - b for v, b in zip(values, before)])
    return {key: (sum(v[0] for v in days) / len(days), sum(v[1] for v in days) / len(days), len(days)) for key, days in grouped.items()}


def test_restated_weeks(spark):
    rows = revisions()
    final = means(rows)
    expected = {}
    for key in final:
        close = dt.datetime.combine(dt.date.fromisocalendar(key[1], int(key[2][1:]), 1) + dt.timedelta(days=7), dt.time())
        first = means([row for row in rows if row[3] < close]).get(key, (None, None, None))
        expected[key] = (*first, *final[key], first != final[key])
    found = counters.restatements(spark.createDataFrame(rows, TYPED)).collect()
    assert {tuple(row[:3]): tuple(row[3:]) for row in found} == expected
    assert not any(row["restated"] for row in found if row["area"] == "a")
    assert any(row["restated"] for row in found)


def test_late_sunday_restates_the_week_after_it(spark):
    days = [MONDAY + dt.timedelta(days=i) for i in range(-1, 7)]
    noon = lambda day: dt.datetime.combine(day, dt.time(12))
    rows = [("a", day, "t", noon(day if i else day + dt.timedelta(days=9)), 10 * i + 10, 0) for i, day in enumerate(days)]
    found = {row["week"]: row for row in counters.restatements(spark.createDataFrame(rows, TYPED)).collect()}
    assert (found["W52"]["first_days"], found["W52"]["restated"]) == (None, True)
    # Without the Sunday, Monday's whole total counted as its increase.
    assert (found["W1"]["first_healed"], found["W1"]["healed"], found["W1"]["restated"]) == (80 / 7, 10.0, True)


def test_revision_history(spark, odd_dir):
    history = counters.counter_feed_current_history(spark, odd_dir)
    current = history.where("is_current").select("area", "date", "healed", "swabs", "received_at")
    table = counters.counter_feed_current(spark, odd_dir)
    assert current.exceptAll(table).isEmpty() and table.exceptAll(current).isEmpty()
    ranks = defaultdict(list)
    for row in history.collect():
        ranks[row["area"], row["date"]].append((row["rank"], row["received_at"], row["report_time"], row["healed"], row["swabs"]))
    for rows in ranks.values():
        rows.sort()
        assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
        assert [row[1:] for row in rows] == sorted(row[1:] for row in rows)


# Made-up lines for the test: value, and what it should be read as.
LINES = [
    ("North,Aland,1/2/23,5", ("north", "aland", dt.date(2023, 1, 2), 5)),
    ('"North, Upper",Aland,01/02/23,-5', ("north upper", "aland", dt.date(2023, 1, 2), -5)),
    (" ,Aland,12/31/99,0", ("aland", "aland", dt.date(2099, 12, 31), 0)),
    ("NaN,Aland,2/28/23,9223372036854775807", ("aland", "aland", dt.date(2023, 2, 28), 2**63 - 1)),
    ("North,Aland,2/30/23,5", None), ("North,Aland,1/2/2023,5", None), ("North,Aland,1/2/23,9223372036854775808", None),
    ("North,Aland,1/2/23,5\n", None), ("North,Aland,1/2/23,+5", None), ("North,Aland,1/2/23,٣", None), ("North,Aland,1/2/23, 5", None),
    ("North, ,1/2/23,5", None), ("North,Aland,1/2/23", None), ("North,Aland,1/2/23,5,", None), ("", None), (None, None),
]


def test_lines_of_the_topic(spark):
    messages = spark.createDataFrame([("t", 0, i, None, value, None) for i, (value, _) in enumerate(LINES)], MESSAGE_SCHEMA)
    for row in case_counts.parsed_counts(messages).collect():
        expected = LINES[row["offset"]][1]
        assert row["valid"] == (expected is not None), LINES[row["offset"]]
        assert expected is None or tuple(row[k] for k in ("entity", "country", "date", "count")) == expected


def test_shuffled_arrival_and_restart_give_the_same_table(spark, small_dir, scratch):
    table = pq.read_table(os.path.join(small_dir, "feed_messages.parquet"))
    order = random.Random(1).sample(range(len(table)), len(table))
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    paths = [os.path.join(scratch, name) for name in ("current", "quarantine", "checkpoint")]
    for part in range(3):
        pq.write_table(table.take(order[part::3]), os.path.join(source, f"{part}.parquet"))
        case_counts.run(spark, source, *paths)
    case_counts.run(spark, source, *paths)
    found, whole = case_counts.read_counts(spark, paths[0]), streams.topic_case_counts_current(spark, small_dir)
    assert found.exceptAll(whole).isEmpty() and whole.exceptAll(found).isEmpty()

    wanted = spark.read.parquet(os.path.join(small_dir, "feed_messages.parquet")).where("topic = 'hbase1'")
    messages = wanted.select("partition", "offset").distinct().count()
    parsed = case_counts.parsed_counts(wanted).where("valid").dropDuplicates(["partition", "offset"]).collect()
    assert case_counts.read_quarantine(spark, paths[1]).count() == messages - len(parsed) > 0
    newest = {}
    for row in sorted(parsed, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        newest[row["entity"], row["country"], row["date"]] = (row["count"], row["timestamp"])
    assert {tuple(row[:3]): tuple(row[3:]) for row in found.collect()} == newest


def test_rows_of_a_broker(spark):
    """Rows shaped like a connector's; delivery by a broker itself is not part of the tests."""
    raw = spark.createDataFrame(
        [(b"7", "é,x".encode(), "hbase1", 3, 12, dt.datetime(2023, 1, 2, 3, 4, 5, 678), 0), (None, None, "audit", 0, 0, None, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    decoded = decoded_messages(raw)
    assert [(f.name, f.dataType) for f in decoded.schema] == [(f.name, f.dataType) for f in MESSAGE_SCHEMA]
    first, second = sorted(decoded.collect(), key=lambda row: -row["partition"])
    assert tuple(first)[:5] == ("hbase1", 3, 12, "7", "é,x") and tuple(second) == ("audit", 0, 0, None, None, None)
