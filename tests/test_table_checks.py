"""Reports without a SQL statement, checked against brute force on the tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from tests import plain_decoder
from tests.test_indicators import brute_ema, brute_wilder
from tickvault.plans import reports
from tickvault.schemas import BAR_RECORD, TRADE_RECORD


def table(tables_dir, name, columns=None):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet"), columns=columns).to_pylist()


@pytest.mark.parametrize("query, name, record", [
    (reports.decode_bars, "bar_messages", BAR_RECORD),
    (reports.decode_ticks, "tick_messages", TRADE_RECORD),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoding_matches_plain_python_decoder(spark, data_root, folder, query, name, record):
    tables_dir = os.path.join(data_root, folder)
    got = {(r.partition, r.offset): None if r.records is None else [tuple(x) for x in r.records]
           for r in query(spark, tables_dir).collect()}
    want = {(m["partition"], m["offset"]): plain_decoder.decode(m["value"], record)
            for m in table(tables_dir, name)}
    assert got == want


def test_late_message_report_matches_brute_force(spark, tables):
    got = {(r.partition, r.offset): (r.newest_time, r.lag_seconds)
           for r in reports.late_message_report(spark, tables).collect()}
    want = {}
    for m in table(tables, "tick_messages"):
        records = plain_decoder.decode(m["value"], TRADE_RECORD) or []
        times = []
        for rec in records:
            try:
                times.append(dt.datetime.strptime(rec[1], "%Y-%m-%d %H:%M:%S"))
            except (TypeError, ValueError):
                pass
        if times:
            newest = max(times)
            broker = m["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(hours=7)
            want[(m["partition"], m["offset"])] = (newest, math.floor((broker - newest).total_seconds()))
    assert got == want


def _timed(rows, time_index):
    out = []
    for r in rows:
        try:
            out.append((dt.datetime.strptime(r[time_index], "%Y-%m-%d %H:%M:%S"), r))
        except (TypeError, ValueError):
            pass
    return out


def test_latest_ticks_keeps_the_newest_hundred(spark, tables):
    fields = TRADE_RECORD.fieldNames()
    trades = [tuple(r[f] for f in fields) for r in table(tables, "trade_log")]
    by_ticker = {}
    for ts, r in _timed([t for t in trades if t[0] is not None], 1):
        by_ticker.setdefault(r[0], []).append((ts, r))
    got = {}
    for r in reports.latest_ticks(spark, tables).collect():
        got.setdefault(r.ticker, []).append(tuple(r))
    assert set(got) == set(by_ticker)
    for ticker, rows in by_ticker.items():
        rows.sort(key=lambda x: x[0], reverse=True)
        keep = rows[:100]
        cutoff = keep[-1][0]
        sure = sorted(repr(r) for ts, r in rows if ts > cutoff)
        kept = got[ticker]
        assert len(kept) == len(keep)
        kept_times = [dt.datetime.strptime(r[1], "%Y-%m-%d %H:%M:%S") for r in kept]
        assert min(kept_times) == cutoff
        assert sorted(repr(r) for r, t in zip(kept, kept_times) if t > cutoff) == sure


def test_approximate_reports_within_their_bounds(spark, tables):
    fields = TRADE_RECORD.fieldNames()
    trades = [tuple(r[f] for f in fields) for r in table(tables, "trade_log")]
    distinct = {}
    for t in set(trades):
        if t[0] is not None:
            distinct.setdefault(t[0], set()).add(t)
    rows = {}
    for t in trades:
        if t[0] is not None:
            rows[t[0]] = rows.get(t[0], 0) + 1
    for r in reports.approx_distinct_trades(spark, tables).collect():
        assert r.rows == rows[r.ticker]
        assert abs(r.distinct_trades - len(distinct[r.ticker])) <= 0.05 * len(distinct[r.ticker])
    groups = {}
    for t in set(trades):
        if t[0] is not None and t[4] is not None:
            groups.setdefault((t[0], t[3]), []).append(t[4])
    for r in reports.approx_trade_size_quantiles(spark, tables).collect():
        volumes = sorted(groups[(r.ticker, r.investorType)])
        n = len(volumes)
        assert r.n == n
        for q, value in [(0.5, r.p50), (0.9, r.p90)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(volumes) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_recursive_indicators_match_brute_force(spark, tables):
    daily = {}
    for r in reports.daily_bars(spark, tables).collect():
        daily.setdefault((r.ticker, r.company_type), []).append((r.day, r.close))
    wilder = {}
    for r in reports.wilder_rsi(spark, tables).collect():
        wilder[(r.ticker, r.company_type, r.day)] = r.rsi
    ema = {}
    for r in reports.ema_close(spark, tables).collect():
        ema[(r.ticker, r.company_type, r.day)] = r.ema
    for key, days in daily.items():
        days.sort()
        closes = [None if c is None else float(c) for _, c in days]
        for (day, _), w, e in zip(days, brute_wilder(closes), brute_ema(closes)):
            got_w, got_e = wilder[key + (day,)], ema[key + (day,)]
            assert (got_w is None and w is None) or math.isclose(got_w, w, rel_tol=1e-9)
            assert (got_e is None and e is None) or math.isclose(got_e, e, rel_tol=1e-9)


def test_packed_messages_decode_to_the_week_bars(spark, tables):
    bars = [tuple(r[f] for f in BAR_RECORD.fieldNames()) for r in table(tables, "bar_archive")]
    weeks = {}
    for ts, r in _timed([b for b in bars if b[6] is not None], 0):
        monday = (ts - dt.timedelta(days=ts.weekday())).date()
        weeks.setdefault((r[6], monday), []).append(r)
    packed = reports.pack_messages(spark, tables).collect()
    assert len(packed) == len(weeks)
    for m in packed:
        decoded = plain_decoder.decode(bytes(m.value), BAR_RECORD)
        key = (bytes(m.key).decode(), m.week_start)
        assert sorted(decoded, key=repr) == sorted(weeks[key], key=repr)
        assert [d[0] for d in decoded] == sorted(d[0] for d in decoded)


def test_weekly_bar_messages_match_brute_force(spark, tables):
    as_of, list_name = reports.REPORT_AS_OF, reports.REPORT_WATCHLIST
    members = {
        w["ticker"].strip().upper()
        for w in table(tables, "watchlists")
        if w["list_name"] == list_name
        and w["added_on"] is not None and w["added_on"] <= as_of
        and (w["removed_on"] is None or w["removed_on"] > as_of)
    }
    profiles = {}
    for p in table(tables, "listings"):
        rank = (p["fetchedAt"], -p["rowInFetch"])
        if p["ticker"] not in profiles or rank > profiles[p["ticker"]][0]:
            profiles[p["ticker"]] = (rank, p["companyType"])
    start, end = dt.datetime(2024, 10, 21), dt.datetime(2024, 10, 28)
    bars = [tuple(r[f] for f in BAR_RECORD.fieldNames()) for r in table(tables, "bar_archive")]
    want = {}
    for ts, r in _timed(bars, 0):
        if start <= ts < end and r[6] in members:
            ctype = profiles.get(r[6], (None, None))[1]
            want.setdefault(r[6], []).append(r[:7] + (ctype,))
    got = reports.weekly_bar_messages(spark, tables).collect()
    assert {r.ticker for r in got} == set(want)
    for r in got:
        decoded = plain_decoder.decode(bytes(r.value), BAR_RECORD)
        assert r.records == len(want[r.ticker])
        assert sorted(decoded, key=repr) == sorted(want[r.ticker], key=repr)
        assert [json.loads(bytes(r.value))[i]["time"] for i in range(len(decoded))] == sorted(d[0] for d in decoded)
