"""Physical plans keep the properties the jobs rely on at scale.

A ticker may hold a large share of all rows, so every shuffle of a per-key
report must be fed by a partial aggregate (or a partial top-n), and reports
must read each table once.
"""

from __future__ import annotations

import re

import pytest

from tickvault.operators.messages import flatten_records
from tickvault.operators.quality import payload_validation
from tickvault.plans import reports
from tickvault.plans.maintenance import quarantine_messages
from tickvault.schemas import TRADE_RECORD
from tickvault.session import read_table


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def static_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "ticker_metrics",
        "volume_extremes",
        "weekly_metrics_history",
        "daily_bars",
        "vwap",
        "investor_flow",
        "tick_replay_report",
        "bar_replay_report",
        "approx_trade_size_quantiles",
        "approx_distinct_trades",
        "latest_profile",
        "company_type_conflicts",
        "gap_report",
    ],
)
def test_aggregates_combine_before_every_shuffle(spark, tables, name):
    plan = getattr(reports, name)(spark, tables)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    fed_by = [below for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning" in line]
    assert fed_by, plan
    assert all("Aggregate(" in line for line in fed_by), plan


@pytest.mark.parametrize(
    "name", ["ticker_metrics", "weekly_metrics_history", "daily_bars", "extended_metrics", "first_open", "end_open"]
)
def test_bar_aggregates_stay_hash_based(spark, tables, name):
    plan = static_plan(getattr(reports, name)(spark, tables))
    assert "SortAggregate" not in plan, plan
    assert "HashAggregate" in plan


def test_latest_ticks_limits_each_ticker_before_the_shuffle(spark, tables):
    plan = static_plan(reports.latest_ticks(spark, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan, plan


@pytest.mark.parametrize("name", ["ticker_metrics", "extended_metrics", "daily_indicators", "weekly_metrics"])
def test_bar_reports_scan_the_archive_once(spark, tables, name):
    plan = static_plan(getattr(reports, name)(spark, tables))
    assert plan.count("FileScan parquet") == 1, plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_feeds_are_shuffled_with_their_own_figures_only(spark, tables):
    plan = static_plan(reports.feed_reconciliation(spark, tables))
    (of_bars,) = (line for line in plan.splitlines() if "partial_min(low" in line)
    assert of_bars.count("partial_") == 3, plan


def test_column_pruning_reaches_the_scan(spark, tables):
    plan = static_plan(reports.vwap(spark, tables))
    (read_schema,) = re.findall(r"ReadSchema: (struct<[^ ]*)", plan)
    assert "open" not in read_schema and "time" not in read_schema


def test_messages_are_decoded_once(spark, tables):
    plan = static_plan(flatten_records(read_table(spark, tables, "tick_messages"), TRADE_RECORD))
    assert plan.count("from_json(ArrayType") == 1, plan


def test_payload_checks_decode_each_message_once(spark, tables, scratch):
    messages = read_table(spark, tables, "tick_messages")
    plan = static_plan(payload_validation(messages, TRADE_RECORD))
    assert plan.count("from_json(ArrayType") == 1, plan
    plan = static_plan(quarantine_messages(messages, TRADE_RECORD, scratch))
    assert "from_json" not in plan, plan
