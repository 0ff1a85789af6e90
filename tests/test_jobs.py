"""The command-line job runner writes results and refuses existing folders."""

from __future__ import annotations

import os

import pytest

from epitally.jobs import main
from epitally.plans import counters
from epitally.plans.exports import WEEKLY_MEANS_SCHEMA
from epitally.sources.results import read_results


def test_weekly_means_job(spark, small_dir, scratch):
    out = os.path.join(scratch, "weekly")
    main(["weekly-counter-means", "--tables", small_dir, "--output", out])
    back = read_results(spark, out, WEEKLY_MEANS_SCHEMA)
    expected = counters.weekly_counter_means(spark, small_dir)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    with pytest.raises(Exception):
        main(["weekly-counter-means", "--tables", small_dir, "--output", out])


def test_death_lines_job_writes_both_tables(spark, small_dir, scratch):
    main(["death-lines", "--tables", small_dir, "--output", os.path.join(scratch, "long"),
          "--quarantine", os.path.join(scratch, "bad")])
    assert spark.read.parquet(os.path.join(scratch, "long")).count() > 0
    assert spark.read.parquet(os.path.join(scratch, "bad")).columns == ["file", "line_no", "reason"]
