"""The command line runs reports into a folder."""

from __future__ import annotations

from tickvault.__main__ import main, report_names
from tickvault.session import fresh_dir


def test_report_names_cover_the_reports():
    names = report_names()
    assert {"ticker_metrics", "extended_metrics", "gap_report", "weekly_metrics"} <= set(names)
    assert "read_table" not in names


def test_report_command_writes_the_report(spark, tables):
    out = fresh_dir(spark, "cli")
    assert main(["report", "vwap", tables, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["ticker", "company_type", "vwap"]
    assert written.count() > 0
