"""Per-ticker metrics on hand-built bars."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.rows import bar, bars_df
from tickvault.operators import metrics
from tickvault.operators.indicators import extended_metrics

TWO_BARS = [
    bar("2024-11-04 09:15:00", 100, 130, 90, 120, 1000),
    bar("2024-11-05 09:15:00", 110, 150, 105, 140, 2000),
]


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_distinct_prices_give_growth_and_range(spark):
    row = one(metrics.ticker_metrics(bars_df(spark, TWO_BARS)))
    assert row.total_volume == 3000
    assert row.max_high == 150.0 and row.min_low == 90.0
    assert row.first_time == dt.datetime(2024, 11, 4, 9, 15)
    assert row.first_open_value == 100.0 and row.end_open_value == 110.0
    assert row.growth == 10.0
    assert row.price_range_percent == 60.0


def test_row_order_and_partitioning_do_not_matter(spark):
    forward = one(metrics.ticker_metrics(bars_df(spark, TWO_BARS)))
    shuffled = bars_df(spark, list(reversed(TWO_BARS)) * 1).repartition(7)
    assert one(metrics.ticker_metrics(shuffled)) == forward


def test_null_time_counts_in_volume_not_in_opens(spark):
    rows = TWO_BARS + [bar(None, 1, 500, 1, 1, 7)]
    row = one(metrics.ticker_metrics(bars_df(spark, rows)))
    assert row.total_volume == 3007
    assert row.max_high == 500.0 and row.min_low == 1.0
    assert row.first_open_value == 100.0 and row.end_open_value == 110.0


def test_malformed_time_text_is_null(spark):
    rows = [bar("2024-11-04T09:15:00", 5, 5, 5, 5, 1), bar("2024-02-30 10:00:00", 6, 6, 6, 6, 1)] + TWO_BARS
    row = one(metrics.ticker_metrics(bars_df(spark, rows)))
    assert row.first_open_value == 100.0


def test_null_key_kept_by_parts_dropped_by_metrics(spark):
    rows = TWO_BARS + [bar("2024-11-04 09:16:00", 1, 1, 1, 1, 5, "AAA", None)]
    df = bars_df(spark, rows)
    assert metrics.volume_extremes(df).count() == 2
    assert metrics.first_open(df).count() == 2
    assert metrics.end_open(df).count() == 2
    assert metrics.ticker_metrics(df).count() == 1
    joined = metrics.join_summaries(
        metrics.volume_extremes(df), metrics.first_open(df), metrics.end_open(df)
    )
    assert joined.count() == 1


def test_zero_first_open_gives_null_ratios(spark):
    rows = [bar("2024-11-04 09:15:00", 0, 130, 90, 120, 1), bar("2024-11-05 09:15:00", 110, 150, 105, 140, 1)]
    row = one(metrics.ticker_metrics(bars_df(spark, rows)))
    assert row.growth is None and row.price_range_percent is None


def test_replayed_bars_double_volume_only(spark):
    once = one(metrics.ticker_metrics(bars_df(spark, TWO_BARS)))
    twice = one(metrics.ticker_metrics(bars_df(spark, TWO_BARS * 2)))
    assert twice.total_volume == 2 * once.total_volume
    assert twice.asDict() | {"total_volume": 0} == once.asDict() | {"total_volume": 0}


def test_changed_company_type_gives_two_rows(spark):
    rows = TWO_BARS + [bar("2024-11-06 09:15:00", 1, 1, 1, 1, 1, "AAA", "NH")]
    assert metrics.ticker_metrics(bars_df(spark, rows)).count() == 2


def test_growth_rounds_half_away_from_zero_on_shortest_decimal(spark):
    rows = [bar("2024-11-04 09:15:00", 20000, 20000, 20000, 20000, 1), bar("2024-11-05 09:15:00", 21949, 21949, 21949, 21949, 1)]
    assert one(metrics.ticker_metrics(bars_df(spark, rows))).growth == 9.75


def test_join_summaries_equals_single_aggregate(spark, tables):
    from tickvault.session import read_table

    bars = read_table(spark, tables, "bar_archive")
    joined = metrics.join_summaries(
        metrics.volume_extremes(bars), metrics.first_open(bars), metrics.end_open(bars)
    )
    single = metrics.ticker_metrics(bars).select(*joined.columns)
    assert sorted(joined.collect()) == sorted(single.collect())


@pytest.mark.parametrize(
    "as_of, start, end",
    [
        (dt.date(2024, 11, 11), dt.datetime(2024, 11, 4), dt.datetime(2024, 11, 11)),
        (dt.date(2024, 11, 17), dt.datetime(2024, 11, 4), dt.datetime(2024, 11, 11)),
        (dt.date(2025, 1, 1), dt.datetime(2024, 12, 23), dt.datetime(2024, 12, 30)),
        (dt.date(2024, 10, 30), dt.datetime(2024, 10, 21), dt.datetime(2024, 10, 28)),
    ],
)
def test_previous_week_bounds(as_of, start, end):
    assert metrics.previous_week_bounds(as_of) == (start, end)


def test_previous_week_keeps_only_that_week(spark):
    rows = [
        bar("2024-11-03 23:59:59", 1, 1, 1, 1, 1),
        bar("2024-11-04 00:00:00", 2, 2, 2, 2, 1),
        bar("2024-11-10 23:59:59", 3, 3, 3, 3, 1),
        bar("2024-11-11 00:00:00", 4, 4, 4, 4, 1),
        bar(None, 5, 5, 5, 5, 1),
    ]
    kept = metrics.previous_week(bars_df(spark, rows), dt.date(2024, 11, 13))
    assert sorted(r.open for r in kept.collect()) == [2, 3]


def test_top_growth_ranks_and_breaks_ties(spark):
    rows = []
    for i, (ticker, end) in enumerate([("BBB", 110), ("AAA", 110), ("CCC", 120), ("DDD", 90)]):
        rows += [bar("2024-11-04 09:15:00", 100, 100, 100, 100, 1, ticker), bar("2024-11-05 09:15:00", end, end, end, end, 1, ticker)]
    top = metrics.top_growth(metrics.ticker_metrics(bars_df(spark, rows)), 3).collect()
    assert [(r.rank, r.ticker) for r in top] == [(1, "CCC"), (2, "AAA"), (3, "BBB")]


def test_metrics_changes_classifies_keys(spark):
    fresh = metrics.ticker_metrics(bars_df(spark, TWO_BARS + [bar("2024-11-04 09:15:00", 5, 5, 5, 5, 1, "NEW")]))
    stored = fresh.where("ticker = 'AAA'").unionByName(
        fresh.where("ticker = 'NEW'").selectExpr("'OLD' AS ticker", "company_type", *fresh.columns[2:])
    )
    status = {r.ticker: r.status for r in metrics.metrics_changes(fresh, stored).collect()}
    assert status == {"AAA": "unchanged", "NEW": "new", "OLD": "gone"}
    altered = stored.selectExpr("ticker", "company_type", "total_volume + 1 AS total_volume", *stored.columns[3:])
    status = {r.ticker: r.status for r in metrics.metrics_changes(fresh, altered).collect()}
    assert status["AAA"] == "changed"


def test_ticker_metrics_plan_has_one_exchange_and_no_python(spark, tables):
    from tickvault.session import read_table

    df = metrics.ticker_metrics(read_table(spark, tables, "bar_archive"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_wire_times_ignore_the_session_time_zone(spark):
    from tickvault.functions.timefmt import minute_start, parse_wire_time, render_wire_time, week_monday

    # 2018-11-04 00:00 to 01:00 did not exist on the Sao Paulo clock.
    texts = ["2018-11-04 00:30:15", "2018-11-03 23:59:59", "2024-03-10 02:30:00"]
    df = spark.createDataFrame([(t,) for t in texts], "time string").select(
        "time",
        render_wire_time(parse_wire_time("time")).alias("back"),
        render_wire_time(minute_start(parse_wire_time("time"))).alias("minute"),
        week_monday(parse_wire_time("time")).cast("string").alias("monday"),
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["America/Sao_Paulo", "America/New_York", "UTC"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = {r.time: r for r in df.collect()}
            for t in texts:
                assert rows[t].back == t
                assert rows[t].minute == t[:16] + ":00"
            assert rows["2018-11-04 00:30:15"].monday == "2018-10-29"
            assert rows["2018-11-03 23:59:59"].monday == "2018-10-29"
            assert rows["2024-03-10 02:30:00"].monday == "2024-03-04"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_volume_beyond_64_bits_is_null_for_its_key_only(spark):
    # Made-up damaged volumes.
    huge = 9 * 10**18
    rows = [bar(f"2024-11-04 09:{m}:00", 100, 130, 90, 120, huge, "BAD") for m in (15, 16)] + TWO_BARS
    bars = bars_df(spark, rows)
    for table in (metrics.ticker_metrics(bars), extended_metrics(bars)):
        assert {r.ticker: r.total_volume for r in table.collect()} == {"BAD": None, "AAA": 3000}


def test_preview_computes_the_metrics_once(spark, capsys):
    preview = metrics.show_metrics_preview(metrics.ticker_metrics(bars_df(spark, TWO_BARS)))
    assert "AAA" in capsys.readouterr().out
    assert "Aggregate" not in preview._jdf.queryExecution().executedPlan().toString()
    assert [r.ticker for r in preview.collect()] == ["AAA"]
