"""Physical plans: no cartesian products, no Python in batch jobs, pruned scans."""

import pytest

from hopwatch.plans import reports, signals, traces


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(signals.rolling_signals(spark, small_dir))
    assert "ReadSchema: struct<seq:bigint,value:string>" in text
    text = plan_text(reports.levels_below(spark, small_dir))
    assert "ReadSchema: struct<level:int>" in text
    assert "PushedFilters: [IsNotNull(level), LessThan(level,30)]" in text
