"""DuckDB SQL stating what the reports over closes, trade pages and company-type periods return.

Like ``report_sql``, each constant is a query over the same tables under their names.
"""

from tickvault.plans.report_sql import (
    _KEYED,
    _LATEST_PROFILE,
    _METRIC_SELECT,
    _SUMMARY_COLUMNS,
    _TS,
    BAR_FIELD_TYPES,
    BARS_FROM_TRADES_SQL,
    TRADE_FIELD_TYPES,
    _decoded,
)

_CLOSES = f"""
SELECT ticker, CAST(ts AS DATE) AS day, close,
       lag(close) OVER (PARTITION BY ticker ORDER BY ts) AS before,
       lead(close) OVER (PARTITION BY ticker ORDER BY ts) AS after,
       row_number() OVER (PARTITION BY ticker ORDER BY ts) AS place
FROM (SELECT * FROM (SELECT ticker, close, {_TS} AS ts FROM bar_archive WHERE ticker IS NOT NULL AND close > 0)
      WHERE ts IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY ticker, CAST(ts AS DATE) ORDER BY ts DESC, close DESC) = 1)"""

RISK_REPORT_SQL = f"""
WITH c AS (SELECT *, (close / before - 1) * 100 AS ret,
                  max(close) OVER (PARTITION BY ticker ORDER BY day) AS peak FROM ({_CLOSES})),
m AS (SELECT *, CASE WHEN ret IS NOT NULL THEN avg(ret) OVER (PARTITION BY day) END AS market FROM c)
SELECT ticker, count(*) AS days, min(ret) AS worst_return,
       max((peak - close) / peak * 100) AS max_drawdown,
       CASE WHEN count(ret) >= 2 AND max(market) > min(market)
            THEN covar_pop(ret, market) / var_pop(market) END AS beta
FROM m GROUP BY ticker
"""

CROSSOVER_BACKTEST_SQL = f"""
WITH c AS (SELECT *,
    avg(close) OVER (PARTITION BY ticker ORDER BY day ROWS 13 PRECEDING) AS short,
    avg(close) OVER (PARTITION BY ticker ORDER BY day ROWS 29 PRECEDING) AS long FROM ({_CLOSES}))
SELECT ticker, count(*) AS days,
       count(*) FILTER (place >= 30 AND after IS NOT NULL AND short > long) AS days_held,
       CASE WHEN count(*) >= 31 THEN
         (coalesce(product(after / close) FILTER (place >= 30 AND short > long), 1) - 1) * 100 END AS rule_growth,
       CASE WHEN count(*) >= 31 THEN
         (arg_max(close, day) / max(close) FILTER (place = 30) - 1) * 100 END AS hold_growth
FROM c GROUP BY ticker
"""

BASKET_INDEX_SQL = f"""
WITH c AS (SELECT c.*, p.outstandingShare AS shares FROM ({_CLOSES}) c JOIN ({_LATEST_PROFILE}) p ON c.ticker = p.ticker
  WHERE before IS NOT NULL AND p.outstandingShare > 0 AND EXISTS (
    SELECT 1 FROM watchlists w WHERE list_name = 'LARGECAP' AND upper(trim(w.ticker)) = c.ticker
      AND (added_on IS NULL OR added_on <= day) AND (removed_on IS NULL OR removed_on > day))),
d AS (SELECT day, count(*) AS members, sum(close * shares) / sum(before * shares) AS move FROM c GROUP BY day)
SELECT day, members, 100 * product(move) OVER (ORDER BY day) AS index_value FROM d
"""

_TRADE_COLUMNS = ", ".join(f'"{name}"' for name, _ in TRADE_FIELD_TYPES)

TRADE_TAPE_SQL = f"""
WITH {_decoded("tick_messages", TRADE_FIELD_TYPES)},
u AS (SELECT "partition", "offset", unnest(records) AS r FROM dec),
f AS (SELECT "partition", "offset", unnest(r) FROM u),
n AS (SELECT *, row_number() OVER (PARTITION BY "partition", "offset", {_TRADE_COLUMNS}) AS trade_no
      FROM f WHERE ticker IS NOT NULL AND {_TS} IS NOT NULL)
SELECT DISTINCT {_TRADE_COLUMNS}, CAST(trade_no AS INTEGER) AS trade_no FROM n
"""

# A second is inside a gap if no page covers it, so neighbouring stretches are found by their ends.
LOST_TRADES_SQL = f"""
WITH {_decoded("tick_messages", TRADE_FIELD_TYPES)},
p AS (SELECT "partition", "offset", len(records) < 100 AS whole, unnest(records) AS r
      FROM dec JOIN tick_messages m USING ("partition", "offset")
      WHERE regexp_matches(try(decode(m.value)), '^\\s*\\[')),
f AS (SELECT "partition", "offset", whole, r.ticker AS ticker, r."time" AS time FROM p),
s AS (SELECT ticker, CAST(ts AS DATE) AS day, max(ts) AS last,
             CASE WHEN whole THEN CAST(CAST(ts AS DATE) AS TIMESTAMP) ELSE min(ts) END AS first
      FROM (SELECT *, {_TS} AS ts FROM f) WHERE ticker IS NOT NULL AND ts IS NOT NULL
      GROUP BY "partition", "offset", whole, ticker, CAST(ts AS DATE))
SELECT DISTINCT ticker, last AS gap_from,
       (SELECT min(b.first) FROM s b WHERE b.ticker = a.ticker AND b.day = a.day AND b.first > a.last) AS gap_to
FROM s a
WHERE NOT EXISTS (SELECT 1 FROM s b WHERE b.ticker = a.ticker AND b.day = a.day AND b.first <= a.last AND b.last > a.last)
  AND EXISTS (SELECT 1 FROM s b WHERE b.ticker = a.ticker AND b.day = a.day AND b.first > a.last)
"""

COMPANY_TYPE_HISTORY_SQL = f"""
WITH t AS (SELECT ticker, fetchedAt, companyType,
                  lag(companyType) OVER w AS earlier, row_number() OVER w AS place
           FROM (SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY ticker, fetchedAt ORDER BY rowInFetch) = 1)
           WINDOW w AS (PARTITION BY ticker ORDER BY fetchedAt)),
s AS (SELECT *, CAST(fetchedAt AS TIMESTAMP) + INTERVAL 7 HOUR AS start FROM t
      WHERE place = 1 OR companyType IS DISTINCT FROM earlier),
p AS (SELECT ticker, CASE WHEN place > 1 THEN start END AS valid_from,
             lead(start) OVER (PARTITION BY ticker ORDER BY start) AS valid_to, companyType AS company_type FROM s),
b AS ({_KEYED})
SELECT p.ticker, valid_from, valid_to, p.company_type, count(b.ticker) AS bars,
       count(b.ticker) FILTER (b.company_type IS DISTINCT FROM p.company_type) AS restamped
FROM p LEFT JOIN b ON b.ticker = p.ticker AND b.ts IS NOT NULL
  AND (valid_from IS NULL OR b.ts >= valid_from) AND (valid_to IS NULL OR b.ts < valid_to)
GROUP BY ALL
"""

CURRENT_METRICS_SQL = f"""
WITH a AS ({_KEYED}),
e AS (SELECT ticker, max(ts) AS last FROM a GROUP BY ticker),
n AS (SELECT t.ticker, p.companyType AS company_type, minute AS ts, open, high, low, close, volume
      FROM ({BARS_FROM_TRADES_SQL}) t LEFT JOIN e ON t.ticker = e.ticker LEFT JOIN ({_LATEST_PROFILE}) p ON t.ticker = p.ticker
      WHERE last IS NULL OR minute > last),
s AS (SELECT ticker, company_type, {_SUMMARY_COLUMNS}
      FROM (SELECT * FROM a UNION ALL SELECT * FROM n)
      WHERE ticker IS NOT NULL AND company_type IS NOT NULL GROUP BY ticker, company_type)
SELECT {_METRIC_SELECT} FROM s
"""

_TRADES = f"""SELECT *, {_TS} AS ts FROM (SELECT DISTINCT {_TRADE_COLUMNS} FROM trade_log) WHERE ticker IS NOT NULL AND {_TS} IS NOT NULL"""

FEED_RECONCILIATION_SQL = f"""
WITH b AS (SELECT ticker, date_trunc('minute', {_TS}) AS minute, max(high) AS high, min(low) AS low, max(volume) AS volume
           FROM bar_archive WHERE ticker IS NOT NULL AND {_TS} IS NOT NULL GROUP BY ALL),
t AS (SELECT ticker, date_trunc('minute', ts) AS minute, max(averagePrice) AS top, min(averagePrice) AS bottom, sum(volume) AS volume
      FROM ({_TRADES}) GROUP BY ALL)
SELECT coalesce(b.ticker, t.ticker) AS ticker, CAST(coalesce(b.minute, t.minute) AS DATE) AS day,
       count(b.minute) AS bar_minutes, count(t.minute) AS trade_minutes,
       count(*) FILTER (b.minute = t.minute) AS shared_minutes,
       count(*) FILTER (top > high OR bottom < low) AS price_conflicts,
       CAST(sum(b.volume) FILTER (b.minute = t.minute) AS BIGINT) AS bar_volume,
       CAST(sum(t.volume) FILTER (b.minute = t.minute) AS BIGINT) AS trade_volume
FROM b FULL JOIN t ON b.ticker = t.ticker AND b.minute = t.minute GROUP BY 1, 2
"""

PRICE_IMPACT_SQL = f"""
WITH t AS (SELECT *, ts::DATE AS day FROM ({_TRADES}) WHERE averagePrice > 0),
s AS (SELECT ticker, day, ts, avg(averagePrice) AS price, max(ts) OVER (PARTITION BY ticker, day) AS closes
      FROM t GROUP BY ticker, day, ts),
m AS (SELECT t.*, CAST(minutes AS INTEGER) AS minutes, ts + to_minutes(minutes) AS due FROM t, unnest([1, 5, 30]) AS u(minutes))
SELECT minutes, investorType, orderType, count(*) AS trades, avg((price / averagePrice - 1) * 100) AS mean_move
FROM m ASOF JOIN s ON m.ticker = s.ticker AND m.day = s.day AND m.due >= s.ts
WHERE closes >= due GROUP BY ALL
"""

RESTATED_METRICS_SQL = f"""
WITH {_decoded("bar_messages", BAR_FIELD_TYPES)},
l AS (SELECT *, CAST("timestamp" AT TIME ZONE 'UTC' AS TIMESTAMP) + INTERVAL 7 HOUR AS local FROM dec),
x AS (SELECT local, unnest(records) AS r FROM l),
b AS (SELECT local, r.ticker AS ticker, r."companyType" AS company_type, r.volume AS volume, r.high AS high, r.low AS low,
             {_TS.replace("time,", 'r."time",')} AS ts FROM x),
r AS (SELECT run_at FROM (SELECT unnest(generate_series(date_trunc('week', min(local)) + INTERVAL '5 days 10 hours 25 minutes',
                                      max(local) + INTERVAL 7 DAY, INTERVAL 7 DAY)) AS run_at FROM l)
      WHERE run_at > (SELECT min(local) FROM l))
SELECT run_at, ticker, company_type,
       CAST(sum(volume) FILTER (local < run_at) AS BIGINT) AS published_volume, CAST(sum(volume) AS BIGINT) AS volume,
       max(high) FILTER (local < run_at) AS published_high, max(high) AS high,
       min(low) FILTER (local < run_at) AS published_low, min(low) AS low,
       sum(volume) FILTER (local < run_at) IS DISTINCT FROM sum(volume)
         OR max(high) FILTER (local < run_at) IS DISTINCT FROM max(high)
         OR min(low) FILTER (local < run_at) IS DISTINCT FROM min(low) AS changed
FROM b JOIN r ON ts < date_trunc('week', run_at)
WHERE ticker IS NOT NULL AND company_type IS NOT NULL GROUP BY run_at, ticker, company_type
"""

TICKER_PEERS_SQL = f"""
WITH r AS (SELECT ticker, day, (close / before - 1) * 100 AS ret FROM ({_CLOSES}) WHERE before IS NOT NULL),
p AS (SELECT a.ticker, b.ticker AS peer, a.ret, b.ret AS peer_ret FROM r a JOIN r b ON a.day = b.day AND a.ticker <> b.ticker),
c AS (SELECT ticker, peer, corr(ret, peer_ret) AS correlation, count(*) AS shared_days FROM p GROUP BY ticker, peer
      HAVING count(*) >= 20 AND max(ret) > min(ret) AND max(peer_ret) > min(peer_ret))
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS INTEGER) AS rank,
       peer, correlation, shared_days
FROM c QUALIFY rank <= 5
"""

TRADES_WITH_LAST_BAR_SQL = f"""
WITH b AS (SELECT ticker, {_TS} AS bar_time, max(close) AS bar_close FROM bar_archive
           WHERE ticker IS NOT NULL AND close IS NOT NULL AND {_TS} IS NOT NULL GROUP BY ALL),
k AS (SELECT *, CAST(bar_time AS DATE) AS day, bar_time + INTERVAL 1 MINUTE AS ended FROM b),
t AS (SELECT *, CAST(ts AS DATE) AS day FROM ({_TRADES}))
SELECT t.ticker, ts AS traded_at, orderType, investorType, volume, averagePrice, bar_time, bar_close,
       (averagePrice / nullif(bar_close, 0) - 1) * 100 AS premium
FROM t ASOF LEFT JOIN k ON t.ticker = k.ticker AND t.day = k.day AND t.ts >= k.ended
"""

TRADING_BURSTS_SQL = f"""
WITH t AS (SELECT *, CAST(ts AS DATE) AS day, lag(ts) OVER (PARTITION BY ticker, CAST(ts AS DATE) ORDER BY ts) AS before
           FROM ({_TRADES})),
s AS (SELECT *, count(*) FILTER (before IS NULL OR ts > before + INTERVAL 1 MINUTE)
                OVER (PARTITION BY ticker, day ORDER BY ts) AS spell FROM t)
SELECT ticker, min(ts) AS started, max(ts) AS ended, count(*) AS trades, CAST(sum(volume) AS BIGINT) AS volume,
       max(averagePrice) AS high, min(averagePrice) AS low,
       coalesce(sum(volume) FILTER (orderType LIKE 'Buy%'), 0) / nullif(sum(volume), 0) AS buy_share
FROM s GROUP BY ticker, day, spell HAVING count(*) >= 5
"""
