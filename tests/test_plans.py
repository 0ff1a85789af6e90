"""Plan shape: no Python in the hot path, pruned scans, one shuffle to build the series."""

from __future__ import annotations

import pytest

from epitally.plans import clusters, counters, deaths, messages, regional, series

QUERIES = [counters.weekly_counter_means, counters.counter_feed_current, series.series_trend,
           series.monthly_top_trends, regional.regional_weekly_stats, clusters.monthly_trend_clusters,
           deaths.regional_weekly_death_stats, messages.late_messages]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text


def test_counter_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(counters.weekly_counter_means(spark, small_dir))
    assert "note" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_series_build_pre_aggregates_before_each_exchange(spark, small_dir):
    text = plan_text(series.series_trend(spark, small_dir))
    assert text.count("Exchange hashpartitioning") == 2
    assert "Exchange hashpartitioning(_entity" in text
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            assert "HashAggregate" in lines[i + 1] or "SortAggregate" in lines[i + 1]
