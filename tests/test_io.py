"""Wide CSV input, document appends and topic messages.

The CSV rows are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from epitally.plans import exports
from epitally.sources.results import append_documents, publish_messages
from epitally.sources.wide_series import read_wide_csv, series_set


def test_wide_csv_header_dates_and_quoting(spark, scratch):
    path = os.path.join(scratch, "wide.csv")
    with open(path, "w") as f:
        f.write("Province/State,Country/Region,Lat,Long,1/30/20,1/31/20,2/1/20\n")
        f.write(',"Isle, South",0,0,1,3,2\n')
        f.write("North,Borealia,,,10,8,12\n")
    series = series_set(read_wide_csv(spark, path))
    assert [d.isoformat() for d in series.dates] == ["2020-01-30", "2020-01-31", "2020-02-01"]
    got = {(r.entity, r.country): list(r.daily) for r in series.df.collect()}
    assert got == {("isle south", "isle south"): [1, 2, 0], ("north", "borealia"): [10, 0, 4]}


def test_documents_append_twice(spark, small_dir, scratch):
    docs = exports.export_weekly_means_documents(spark, small_dir)
    assert docs.columns == ["Area", "Year", "Week", "Healed", "Swabs", "Days"]
    for _ in range(2):
        append_documents(docs, "covid", "weekly", fmt="json", path=scratch)
    back = spark.read.json(os.path.join(scratch, "covid", "weekly"))
    assert back.count() == 2 * docs.count()


def test_messages_carry_result_and_ordinal_keys(spark, small_dir, scratch):
    msgs = exports.publish_results_to_topic(spark, small_dir)
    publish_messages(msgs, "hbase1", fmt="parquet", path=scratch)
    back = spark.read.parquet(os.path.join(scratch, "hbase1"))
    per_result = back.groupBy("result").agg(F.count(F.lit(1)).alias("n"),
                                            F.max(F.col("key").cast("long")).alias("top"),
                                            F.count_distinct("key").alias("keys")).collect()
    assert {r.result for r in per_result} == {"weekly_counter_means", "regional_weekly_stats",
                                               "monthly_trend_clusters", "monthly_trend_clusters_model"}
    for r in per_result:
        assert r.top == r.n - 1 and r.keys == r.n
    first = back.filter("result = 'weekly_counter_means' AND key = '0'").collect()[0]
    assert first.topic == "hbase1" and len(first.value.split(",")) == 6


def test_java_double_text_is_shortest_in_java_layout():
    from epitally.functions.numbers import java_double_text
    cases = {1e7: "1.0E7", 1e-4: "1.0E-4", 0.001: "0.001", 9999999.0: "9999999.0", 100.0: "100.0",
             -2.5: "-2.5", 0.0: "0.0", 123456789.0: "1.23456789E8", 1.0 / 3: "0.3333333333333333",
             6.549090468401e18: "6.549090468401E18", 0.00099999: "9.9999E-4"}
    for value, text in cases.items():
        assert java_double_text(value) == text
        assert float(text) == value
    assert java_double_text(None) is None


def test_bulletins_from_csv(spark, scratch):
    from epitally.plans import counters
    from epitally.sources.bulletins import read_bulletins_csv
    path = os.path.join(scratch, "feed.csv")
    # Made-up bulletin lines: a header copy, a bad count and a late revision.
    with open(path, "w") as f:
        f.write("report_time,area,healed,swabs,hospitalised,intensive_care,deaths,positives,note,received_at\n")
        f.write("2023-01-02T17:00:00,RA1,10,100,,,,,,2023-01-02 18:00:00\n")
        f.write("report_time,area,healed,swabs,hospitalised,intensive_care,deaths,positives,note,received_at\n")
        f.write("2023-01-03T17:00:00,RA1,n/a,130,,,,,\"a, note\",2023-01-03 18:00:00\n")
        f.write("2023-01-03T19:00:00,RA1,14,140,,,,,,2023-01-05 09:00:00\n")
    raw = read_bulletins_csv(spark, path)
    cur = sorted((r.date.isoformat(), r.healed, r.swabs) for r in counters.current_from_raw(raw).collect())
    assert cur == [("2023-01-02", 10, 100), ("2023-01-03", 14, 140)]


def test_wide_csv_rejects_a_bad_count(spark, scratch):
    import pytest
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as f:
        f.write("Province/State,Country/Region,Lat,Long,1/30/20,1/31/20\n")
        f.write(",Arcadia,0,0,1,x\n")
    with pytest.raises(Exception, match="not an integer count"):
        series_set(read_wide_csv(spark, path)).df.collect()
