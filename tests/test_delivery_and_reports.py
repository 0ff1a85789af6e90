"""Delivery audits, country reports and the staged feed's weekly means."""

from __future__ import annotations

import datetime as dt

import pytest

from epitally import jobs
from epitally.plans import counters, delivery, exports, reports
from epitally.sources.bulletins import STAGED_COLUMNS, read_bulletins
from epitally.sources.wide_series import series_set


@pytest.fixture()
def shipment(spark, scratch):
    """Messages and documents made up for the test; one result has no rows."""
    messages = spark.createDataFrame(
        [("weekly_counter_means", "0", "a,1"), ("weekly_counter_means", "1", None), ("regional_weekly_stats", "0", ""),
         ("monthly_trend_clusters_model", "0", "x"), ("monthly_trend_clusters_model", "0", "x")], "result string, key string, value string")
    documents = {"weekly_counter_means": spark.createDataFrame([("a", 1.5), ("a", 1.5), (None, None)], "Area string, Healed double"),
                 "monthly_trend_clusters": spark.createDataFrame([], "State string")}
    places = delivery.Destination("parquet", f"{scratch}/topics"), delivery.Destination("parquet", f"{scratch}/documents")
    delivery.deliver(messages, documents, *places, "db")
    return messages, documents, *places, "db"


def report(shipment):
    rows, differing = delivery.audit(*shipment)
    return {tuple(row)[:2]: tuple(row)[2:] for row in rows.collect()}, differing.collect()


def test_complete_delivery_and_second_delivery(shipment):
    sent = {("topic", "weekly_counter_means"): 2, ("topic", "regional_weekly_stats"): 1, ("topic", "monthly_trend_clusters"): 0,
            ("topic", "monthly_trend_clusters_model"): 2, ("documents", "weekly_counter_means"): 3, ("documents", "monthly_trend_clusters"): 0}
    assert report(shipment) == ({key: (number, 0, 0) for key, number in sent.items()}, [])
    delivery.deliver(*shipment)
    assert report(shipment)[0] == {key: (number, 0, number) for key, number in sent.items()}


def test_a_changed_row_is_missing_and_unexpected(spark, shipment):
    messages, documents, *places = shipment
    changed = documents | {"weekly_counter_means": spark.createDataFrame([("a", 1.5), ("a", None), (None, None)], "Area string, Healed double")}
    rows, differing = report((messages, changed, *places))
    assert rows["documents", "weekly_counter_means"] == (3, 1, 1)
    assert {(row["row"], row["missing"], row["unexpected"]) for row in differing} == {
        ('{"Area":"a","Healed":null}', 1, 0), ('{"Area":"a","Healed":1.5}', 0, 1)}


def test_all_results_arrive(spark, small_dir):
    rows = delivery.results_delivery_audit(spark, small_dir).collect()
    assert len(rows) == len(exports.PUBLISHED) + 3
    assert all(row["sent"] > 0 and row["missing"] == row["unexpected"] == 0 for row in rows)


def test_staged_feed(spark, small_dir, scratch):
    jobs.main(["stage-counter-feed", "--tables", small_dir, "--output", f"{scratch}/staged"])
    found = counters.staged_feed_weekly_means(spark, small_dir)
    assert found.columns == ["area", "year", "week", "healed", "swabs", "days"]
    jobs.main(["weekly-counter-means", "--staged-csv", f"{scratch}/staged", "--output", f"{scratch}/means"])
    assert spark.read.csv(f"{scratch}/means").count() == found.count()
    # Without revisions both feeds agree.
    raw = read_bulletins(spark, small_dir).dropDuplicates(["area", "received_at"])
    single = counters.src.typed_rows(raw).groupBy("area", "date").count().where("count = 1").select("area", "date")
    only = raw.join(counters.src.typed_rows(raw).join(single, ["area", "date"]).select("area", "report_time"), ["area", "report_time"], "left_semi")
    expected = counters.weekly_means(counters.daily_increments(counters.current_from_raw(only.select(*raw.columns))))
    assert set(counters.staged_weekly_means(only.select(*STAGED_COLUMNS)).collect()) == set(expected.collect())


def test_latest_report_of_a_day_wins(spark):
    rows = [("2023-01-02T09:00:00", "a", "5", "1"), ("2023-01-02T10:00:00", "a", "3", "1"), ("2023-01-02T10:00:00", "a", "4", "0"),
            ("2023-01-03", "a", " 5", "7"), ("report_time", "area", "healed", "swabs"), ("unknown", "a", "9", "9")]
    found = counters.staged_weekly_means(spark.createDataFrame(rows, "report_time string, area string, healed string, swabs string"))
    assert [tuple(row) for row in found.collect()] == [("a", 2023, "W1", 0.0, 3.5, 2)]


def test_country_reports(spark):
    days = [dt.date(2023, 1, 29) + dt.timedelta(days=i) for i in range(12)]
    columns = ", ".join(f"d_{day:%Y_%m_%d} long" for day in days)
    totals = lambda new: [sum(new[:i + 1]) for i in range(12)]
    rows = [("up", "x", *totals([50] + list(range(11)))), ("same", "x", *totals([0] + list(range(11)))), ("down", "x", *totals([9] + [20 - i for i in range(11)])),
            (None, "still", *[4] * 12)]
    series = series_set(spark.createDataFrame([(*row[:2], None, None, *row[2:]) for row in rows], f"province string, country string, lat double, lon double, {columns}"))
    lines = spark.createDataFrame([("x", [5, 7, 6, 9]), ("far", [3])], "country string, values array<long>")
    lookup = spark.createDataFrame([("x", "europe"), ("x", "asia"), ("else", "asia")], "country string, continent string")
    found = {row["Country"]: row for row in reports.country_reports(series, lines, lookup, rising=1).collect()}
    assert found.keys() == {"x", "still", "far"}
    assert tuple(found["x"])[1:5] == (["asia", "europe"], 275, 5, dt.date(2023, 1, 30))
    assert [tuple(place) for place in found["x"]["Rising"]] == [("same", 1.0)]
    assert tuple(found["still"])[1:] == ([], 0, None, None, [])
    assert tuple(found["far"])[1:] == ([], None, 0, None, [])
