"""Watchlists, profiles, trade reports and quality checks on hand-built rows."""

from __future__ import annotations

import datetime as dt

from tests.rows import bar, bars_df, trade, trades_df
from tickvault.operators import profiles, quality, selection, trades


def test_watchlist_members_are_normalised_and_counted_once(spark):
    lists = spark.createDataFrame(
        [
            ("LARGECAP", "aaa ", dt.date(2024, 1, 1), None),
            ("LARGECAP", "AAA", dt.date(2024, 1, 1), None),
            ("LARGECAP", "BBB", dt.date(2024, 1, 1), dt.date(2024, 6, 1)),
            ("MIDCAP", "CCC", dt.date(2024, 1, 1), None),
        ],
        "list_name string, ticker string, added_on date, removed_on date",
    )
    members = selection.watchlist_members(lists, "LARGECAP")
    assert sorted(r.ticker for r in members.collect()) == ["AAA", "BBB"]
    dated = selection.watchlist_members(lists, "LARGECAP", dt.date(2024, 7, 1))
    assert [r.ticker for r in dated.collect()] == ["AAA"]
    rows = [bar("2024-01-02 10:00:00", 1, 1, 1, 1, 1, t) for t in ["AAA", "AAA", "CCC", "aaa"]]
    kept = selection.ticker_universe(bars_df(spark, rows), members)
    assert kept.columns == bars_df(spark, rows).columns
    assert sorted(r.ticker for r in kept.collect()) == ["AAA", "AAA"]


LISTINGS = "ticker string, fetchedAt timestamp, rowInFetch int, companyType string"


def test_latest_profile_and_enrichment(spark):
    listings = spark.createDataFrame(
        [
            ("AAA", dt.datetime(2024, 1, 1), 0, "CT"),
            ("AAA", dt.datetime(2024, 2, 1), 1, "BH"),
            ("AAA", dt.datetime(2024, 2, 1), 0, "NH"),
        ],
        LISTINGS,
    )
    latest = profiles.latest_profile(listings).collect()
    assert [(r.ticker, r.companyType) for r in latest] == [("AAA", "NH")]
    rows = [bar("2024-01-02 10:00:00", 1, 1, 1, 1, 1, t, "XX") for t in ["AAA", "AAA", "ZZZ", None]]
    stamped = profiles.enrich_company_type(bars_df(spark, rows), listings)
    assert stamped.count() == 4
    assert sorted((r.ticker or "", r.companyType or "") for r in stamped.collect()) == [
        ("", ""),
        ("AAA", "NH"),
        ("AAA", "NH"),
        ("ZZZ", ""),
    ]


def test_latest_ticks_cut_and_ties(spark):
    rows = [trade("AAA", f"2024-01-02 10:00:{s:02d}") for s in range(5)]
    rows += [trade("AAA", "2024-01-02 10:00:03", segment="WOLF"), trade("AAA", None), trade(None, "2024-01-02 10:00:09")]
    kept = trades.latest_ticks(trades_df(spark, rows), 3).collect()
    assert len(kept) == 3
    assert sorted(r.time[-2:] for r in kept) == ["03", "03", "04"]


def test_bars_from_trades_matches_brute_force(spark):
    rows = [
        trade("AAA", "2024-01-02 10:00:05", price=10.0, volume=1),
        trade("AAA", "2024-01-02 10:00:05", price=10.0, volume=1),
        trade("AAA", "2024-01-02 10:00:30", price=12.0, volume=2),
        trade("AAA", "2024-01-02 10:00:59", price=9.0, volume=None),
        trade("AAA", "2024-01-02 10:01:00", price=11.0, volume=4),
        trade("AAA", "bad", price=99.0, volume=4),
    ]
    got = {r.minute.minute: r for r in trades.bars_from_trades(trades_df(spark, rows)).collect()}
    first = got[0]
    assert (first.open, first.high, first.low, first.close, first.volume, first.trades) == (10.0, 12.0, 9.0, 9.0, 3, 3)
    assert got[1].trades == 1


def test_investor_flow_counts_copies_once(spark):
    rows = [trade("AAA", "2024-01-02 10:00:05")] * 3 + [trade("AAA", "2024-01-02 10:00:06", segment=None, volume=None)]
    flow = {r.investorType: (r.trades, r.volume) for r in trades.investor_flow(trades_df(spark, rows)).collect()}
    assert flow == {"SHEEP": (1, 100), None: (1, None)}


def test_approximate_reports_stay_within_bounds(spark):
    rows = [trade("AAA", f"2024-01-02 10:{i // 60:02d}:{i % 60:02d}", volume=i + 1) for i in range(2000)]
    df = trades_df(spark, rows + rows[:500])
    distinct = trades.approx_distinct_trades(df).collect()[0]
    assert distinct.rows == 2500 and abs(distinct.distinct_trades - 2000) <= 100
    q = trades.approx_trade_size_quantiles(df).collect()[0]
    assert q.n == 2000
    assert abs(q.p50 - 1000) <= 20 and abs(q.p90 - 1800) <= 20


def test_bar_validation_reports_first_broken_rule(spark):
    rows = [
        bar("bad", 1, 1, 1, 1, 1),
        bar("2024-01-02 10:00:00", 1, 1, 1, 1, 1, None),
        bar("2024-01-02 10:00:00", None, 1, 1, 1, 1),
        bar("2024-01-02 10:00:00", 0, 1, 1, 1, 1),
        bar("2024-01-02 10:00:00", 5, 4, 6, 5, 1),
        bar("2024-01-02 10:00:00", 7, 6, 4, 5, 1),
        bar("2024-01-02 10:00:00", 5, 6, 4, 5, 2**31),
        bar("2024-01-02 10:00:00", 5, 6, 4, 5, 1),
    ]
    reasons = [r.reason for r in quality.label_bars(bars_df(spark, rows)).collect()]
    assert reasons == ["time", "ticker", "null_price", "nonpositive", "high_low", "outside", "volume", None]


def test_company_type_conflicts_and_replay_report(spark):
    rows = [
        bar("2024-01-02 10:00:00", 1, 1, 1, 1, 1, "AAA", "CT"),
        bar("2024-01-02 10:00:00", 1, 1, 1, 1, 1, "AAA", "CT"),
        bar("2024-01-02 10:00:00", 1, 1, 1, 1, 9, "AAA", "CT"),
        bar("2024-01-03 10:00:00", 1, 1, 1, 1, 1, "AAA", "NH"),
    ]
    df = bars_df(spark, rows)
    (conflict,) = quality.company_type_conflicts(df).collect()
    assert conflict.company_types == ["CT", "NH"] and conflict.bars == 4
    report = {r.trade_date.day: r for r in quality.bar_replay_report(df).collect()}
    assert (report[2].rows, report[2].distinct_rows, report[2].conflicting_times) == (3, 2, 1)
    assert (report[3].rows, report[3].distinct_rows, report[3].conflicting_times) == (1, 1, 0)


def test_gap_report_counts_session_minutes(spark):
    rows = [
        bar("2024-01-02 09:15:00", 1, 1, 1, 1, 1),
        bar("2024-01-02 09:15:30", 1, 1, 1, 1, 1),
        bar("2024-01-02 11:29:00", 1, 1, 1, 1, 1),
        bar("2024-01-02 11:30:00", 1, 1, 1, 1, 1),
        bar("2024-01-02 14:45:00", 1, 1, 1, 1, 1),
        bar("2024-01-02 12:00:00", 1, 1, 1, 1, 1),
        bar(None, 1, 1, 1, 1, 1),
    ]
    (row,) = quality.gap_report(bars_df(spark, rows)).collect()
    assert (row.bar_minutes, row.missing_minutes, row.off_session_bars) == (3, 223, 2)
    assert quality.SESSION_LENGTH == 226


def test_broadcast_only_within_row_and_byte_bounds(spark):
    from tickvault.operators.joins import checked_broadcast, join_dimension

    small = spark.createDataFrame([("AAA", "x" * 100), ("BBB", None)], "ticker string, name string")
    assert checked_broadcast(small, max_bytes=50) is small
    big = bars_df(spark, [bar("2024-01-02 10:00:00", 1, 1, 1, 1, 1, t) for t in ["AAA", "CCC"]])
    plan = lambda df: df._jdf.queryExecution().sparkPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(join_dimension(big, small, "ticker"))
        assert "BroadcastHashJoin" not in plan(join_dimension(big, small, "ticker", max_bytes=50))
        assert "BroadcastHashJoin" not in plan(join_dimension(big, small, "ticker", max_rows=1))
        assert join_dimension(big, small, "ticker", max_rows=1).count() == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
