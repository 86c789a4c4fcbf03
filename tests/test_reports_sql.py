"""Every report with an exact answer matches its DuckDB statement."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tickvault.plans import maintenance, market_sql, reports
from tickvault.plans import report_sql as sql

CASES = {
    "ticker_metrics": (reports.ticker_metrics, sql.TICKER_METRICS_SQL),
    "first_open": (reports.first_open, sql.FIRST_OPEN_SQL),
    "end_open": (reports.end_open, sql.END_OPEN_SQL),
    "volume_extremes": (reports.volume_extremes, sql.VOLUME_EXTREMES_SQL),
    "join_summaries": (reports.join_summaries, sql.JOIN_SUMMARIES_SQL),
    "growth": (reports.growth, sql.GROWTH_SQL),
    "price_range_percent": (reports.price_range_percent, sql.PRICE_RANGE_PERCENT_SQL),
    "select_rename": (reports.select_rename, sql.SELECT_RENAME_SQL),
    "metrics_preview": (reports.metrics_preview, sql.METRICS_PREVIEW_SQL),
    "top_growth": (reports.top_growth, sql.TOP_GROWTH_SQL),
    "company_type_rollup": (reports.company_type_rollup, sql.COMPANY_TYPE_ROLLUP_SQL),
    "previous_week": (reports.previous_week, sql.PREVIOUS_WEEK_SQL),
    "weekly_metrics": (reports.weekly_metrics, sql.WEEKLY_METRICS_SQL),
    "weekly_metrics_history": (reports.weekly_metrics_history, sql.WEEKLY_METRICS_HISTORY_SQL),
    "metrics_changes": (reports.metrics_changes, sql.METRICS_CHANGES_SQL),
    "daily_bars": (reports.daily_bars, sql.DAILY_BARS_SQL),
    "ma_14": (reports.ma_14, sql.MA_14_SQL),
    "ma_30": (reports.ma_30, sql.MA_30_SQL),
    "rsi": (reports.rsi, sql.RSI_SQL),
    "daily_indicators": (reports.daily_indicators, sql.DAILY_INDICATORS_SQL),
    "volatility": (reports.volatility, sql.VOLATILITY_SQL),
    "vwap": (reports.vwap, sql.VWAP_SQL),
    "extended_metrics": (reports.extended_metrics, sql.EXTENDED_METRICS_SQL),
    "ticker_universe": (reports.ticker_universe, sql.TICKER_UNIVERSE_SQL),
    "universe_metrics": (reports.universe_metrics, sql.UNIVERSE_METRICS_SQL),
    "latest_profile": (reports.latest_profile, sql.LATEST_PROFILE_SQL),
    "enrich_company_type": (reports.enrich_company_type, sql.ENRICH_COMPANY_TYPE_SQL),
    "investor_flow": (reports.investor_flow, sql.INVESTOR_FLOW_SQL),
    "tick_replay_report": (reports.tick_replay_report, sql.TICK_REPLAY_REPORT_SQL),
    "normalize_time": (reports.normalize_time, sql.NORMALIZE_TIME_SQL),
    "company_type_conflicts": (reports.company_type_conflicts, sql.COMPANY_TYPE_CONFLICTS_SQL),
    "bar_replay_report": (reports.bar_replay_report, sql.BAR_REPLAY_REPORT_SQL),
    "payload_text": (reports.payload_text, sql.PAYLOAD_TEXT_SQL),
    "daily_vwap": (reports.daily_vwap, sql.DAILY_VWAP_SQL),
    "industry_rollup": (reports.industry_rollup, sql.INDUSTRY_ROLLUP_SQL),
    "intraday_volume_profile": (reports.intraday_volume_profile, sql.INTRADAY_VOLUME_PROFILE_SQL),
    "ema_close": (reports.ema_close, sql.EMA_CLOSE_SQL),
    "wilder_rsi": (reports.wilder_rsi, sql.WILDER_RSI_SQL),
    "payload_validation": (maintenance.payload_validation_report, sql.PAYLOAD_VALIDATION_SQL),
    "gap_report": (reports.gap_report, sql.GAP_REPORT_SQL),
    "bars_from_trades": (reports.bars_from_trades, sql.BARS_FROM_TRADES_SQL),
    "latest_ticks": (reports.latest_ticks, sql.LATEST_TICKS_SQL),
    "pack_messages": (reports.pack_messages, sql.PACK_MESSAGES_SQL),
    "weekly_bar_messages": (reports.weekly_bar_messages, sql.WEEKLY_BAR_MESSAGES_SQL),
    "decode_bars": (reports.decode_bars, sql.DECODE_BARS_SQL),
    "decode_ticks": (reports.decode_ticks, sql.DECODE_TICKS_SQL),
    "explode_records": (reports.explode_records, sql.EXPLODE_RECORDS_SQL),
    "flatten_records": (reports.flatten_records, sql.FLATTEN_RECORDS_SQL),
    "late_message_report": (reports.late_message_report, sql.LATE_MESSAGE_REPORT_SQL),
    "archive_compaction": (maintenance.archive_compaction, sql.ARCHIVE_COMPACTION_SQL),
    "message_sink": (maintenance.republish_messages, sql.MESSAGE_SINK_SQL),
    "bar_validation": (maintenance.bar_validation, sql.BAR_VALIDATION_SQL),
    "current_metrics": (reports.current_metrics, market_sql.CURRENT_METRICS_SQL),
    "risk_report": (reports.risk_report, market_sql.RISK_REPORT_SQL),
    "crossover_backtest": (reports.crossover_backtest, market_sql.CROSSOVER_BACKTEST_SQL),
    "basket_index": (reports.basket_index, market_sql.BASKET_INDEX_SQL),
    "trade_tape": (reports.trade_tape, market_sql.TRADE_TAPE_SQL),
    "lost_trades_report": (reports.lost_trades_report, market_sql.LOST_TRADES_SQL),
    "feed_reconciliation": (reports.feed_reconciliation, market_sql.FEED_RECONCILIATION_SQL),
    "price_impact": (reports.price_impact, market_sql.PRICE_IMPACT_SQL),
    "restated_metrics": (reports.restated_metrics, market_sql.RESTATED_METRICS_SQL),
    "ticker_peers": (reports.ticker_peers, market_sql.TICKER_PEERS_SQL),
    "trades_with_last_bar": (reports.trades_with_last_bar, market_sql.TRADES_WITH_LAST_BAR_SQL),
    "trading_bursts": (reports.trading_bursts, market_sql.TRADING_BURSTS_SQL),
    "company_type_history": (maintenance.company_type_history, market_sql.COMPANY_TYPE_HISTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, tables, name):
    build, statement = CASES[name]
    assert_same_rows(build(spark, tables), tables, statement)


# The odd tables hold nulls, repeated rows and bars re-crawled at one time
# with other prices; ties resolve deterministically, so every report has one
# exact answer there too.
ODD_CASES = sorted(CASES)


@pytest.mark.parametrize("name", ODD_CASES)
def test_report_matches_sql_on_odd_tables(spark, odd_tables, name):
    build, statement = CASES[name]
    assert_same_rows(build(spark, odd_tables), odd_tables, statement)
