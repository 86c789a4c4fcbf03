"""DuckDB SQL stating what the batch reports return.

Each constant is a query over the same tables, registered as views under
their table names, and serves as an independent check of the Spark plan in
``reports``. Only reports with one exact answer have a statement here
(reports that may pick any of several tied rows, or approximate, do not).

DuckDB rounds a double through its exact binary value, while Spark rounds
through the shortest decimal text; rounding the text form as a decimal gives
Spark's result. Integer sums are cast back to BIGINT.
"""

# Wire time text parsed to a timestamp; other shapes give null.
_TS = (
    "CASE WHEN regexp_full_match(time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END"
)


def _earliest(value: str, ts: str = "ts") -> str:
    """Value at the earliest time; ties to the smallest non-null value
    (values beyond +-2^29 compare as equal to the bound, as in the Spark key)."""
    code = f"least(greatest({value}, -536870911), 536870910)"
    return f"arg_min_null({value}, CASE WHEN {ts} IS NOT NULL THEN ({ts}, {value} IS NULL, {code}) END)"


def _latest(value: str, ts: str = "ts") -> str:
    """Value at the latest time; ties to the largest non-null value."""
    code = f"least(greatest({value}, -536870911), 536870910)"
    return f"arg_max_null({value}, CASE WHEN {ts} IS NOT NULL THEN ({ts}, {value} IS NOT NULL, {code}) END)"


def _pct(numerator: str, denominator: str) -> str:
    ratio = f"(({numerator}) / NULLIF({denominator}, 0) * 100)"
    return f"CAST(round(CAST(CAST({ratio} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"


_KEYED = f"""
  SELECT ticker, companyType AS company_type, {_TS} AS ts,
         open, high, low, close, volume
  FROM bar_archive"""

_SUMMARY_COLUMNS = f"""
         CAST(sum(volume) AS BIGINT) AS total_volume,
         CAST(max(high) AS DOUBLE) AS max_high,
         CAST(min(low) AS DOUBLE) AS min_low,
         min(ts) AS first_time,
         CAST({_earliest("open")} AS DOUBLE) AS first_open_value,
         max(ts) AS end_time,
         CAST({_latest("open")} AS DOUBLE) AS end_open_value"""

_METRIC_SELECT = f"""
  ticker, company_type, total_volume, max_high, min_low, first_time, first_open_value,
  end_time, end_open_value,
  {_pct('max_high - min_low', 'first_open_value')} AS price_range_percent,
  {_pct('end_open_value - first_open_value', 'first_open_value')} AS growth"""

TICKER_METRICS_SQL = f"""
WITH b AS ({_KEYED}
  WHERE ticker IS NOT NULL AND companyType IS NOT NULL),
s AS (SELECT ticker, company_type, {_SUMMARY_COLUMNS}
  FROM b GROUP BY ticker, company_type)
SELECT {_METRIC_SELECT} FROM s
"""

FIRST_OPEN_SQL = f"""
WITH b AS ({_KEYED})
SELECT ticker, company_type, min(ts) AS first_time,
       CAST({_earliest("open")} AS DOUBLE) AS first_open_value
FROM b GROUP BY ticker, company_type
"""

END_OPEN_SQL = f"""
WITH b AS ({_KEYED})
SELECT ticker, company_type, max(ts) AS end_time,
       CAST({_latest("open")} AS DOUBLE) AS end_open_value
FROM b GROUP BY ticker, company_type
"""

VOLUME_EXTREMES_SQL = f"""
WITH b AS ({_KEYED})
SELECT ticker, company_type, CAST(sum(volume) AS BIGINT) AS total_volume,
       CAST(max(high) AS DOUBLE) AS max_high, CAST(min(low) AS DOUBLE) AS min_low
FROM b GROUP BY ticker, company_type
"""

JOIN_SUMMARIES_SQL = f"""
WITH b AS ({_KEYED}
  WHERE ticker IS NOT NULL AND companyType IS NOT NULL)
SELECT ticker, company_type, {_SUMMARY_COLUMNS}
FROM b GROUP BY ticker, company_type
"""

GROWTH_SQL = f"""
SELECT ticker, company_type,
       {_pct('end_open_value - first_open_value', 'first_open_value')} AS growth
FROM metrics_snapshot
"""

PRICE_RANGE_PERCENT_SQL = f"""
SELECT ticker, company_type,
       {_pct('max_high - min_low', 'first_open_value')} AS price_range_percent
FROM metrics_snapshot
"""

SELECT_RENAME_SQL = """
SELECT ticker, company_type AS companyType, total_volume, max_high, min_low, first_time,
       first_open_value, end_time, end_open_value, price_range_percent, growth
FROM metrics_snapshot
"""

METRICS_PREVIEW_SQL = f"""
SELECT * FROM ({TICKER_METRICS_SQL}) m ORDER BY ticker, company_type LIMIT 35
"""

TOP_GROWTH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY growth DESC, ticker, company_type) AS INTEGER) AS rank,
       ticker, company_type, growth
FROM ({TICKER_METRICS_SQL}) m WHERE growth IS NOT NULL
ORDER BY growth DESC, ticker, company_type LIMIT 10
"""

COMPANY_TYPE_ROLLUP_SQL = f"""
SELECT company_type, CAST(count(DISTINCT ticker) AS BIGINT) AS tickers,
       CAST(sum(total_volume) AS BIGINT) AS total_volume, avg(growth) AS mean_growth
FROM ({TICKER_METRICS_SQL}) m GROUP BY company_type
"""

PREVIOUS_WEEK_SQL = f"""
SELECT time, open, high, low, close, volume, ticker, companyType
FROM bar_archive
WHERE {_TS} >= TIMESTAMP '2024-10-21 00:00:00' AND {_TS} < TIMESTAMP '2024-10-28 00:00:00'
"""

WEEKLY_METRICS_SQL = TICKER_METRICS_SQL.replace(
    "WHERE ticker IS NOT NULL AND companyType IS NOT NULL",
    f"WHERE ticker IS NOT NULL AND companyType IS NOT NULL "
    f"AND {_TS} >= TIMESTAMP '2024-10-21 00:00:00' AND {_TS} < TIMESTAMP '2024-10-28 00:00:00'",
)

WEEKLY_METRICS_HISTORY_SQL = f"""
WITH b AS ({_KEYED}
  WHERE ticker IS NOT NULL AND companyType IS NOT NULL),
s AS (SELECT ticker, company_type, CAST(date_trunc('week', ts) AS DATE) AS week_start,
             {_SUMMARY_COLUMNS}
  FROM b WHERE ts IS NOT NULL GROUP BY ticker, company_type, CAST(date_trunc('week', ts) AS DATE))
SELECT {_METRIC_SELECT}, week_start FROM s
"""

METRICS_CHANGES_SQL = f"""
WITH f AS ({TICKER_METRICS_SQL})
SELECT coalesce(f.ticker, s.ticker) AS ticker,
       coalesce(f.company_type, s.company_type) AS company_type,
       CASE WHEN s.ticker IS NULL THEN 'new'
            WHEN f.ticker IS NULL THEN 'gone'
            WHEN f.total_volume IS NOT DISTINCT FROM s.total_volume
             AND f.max_high IS NOT DISTINCT FROM s.max_high
             AND f.min_low IS NOT DISTINCT FROM s.min_low
             AND f.first_time IS NOT DISTINCT FROM s.first_time
             AND f.first_open_value IS NOT DISTINCT FROM s.first_open_value
             AND f.end_time IS NOT DISTINCT FROM s.end_time
             AND f.end_open_value IS NOT DISTINCT FROM s.end_open_value
             AND f.price_range_percent IS NOT DISTINCT FROM s.price_range_percent
             AND f.growth IS NOT DISTINCT FROM s.growth THEN 'unchanged'
            ELSE 'changed' END AS status
FROM f FULL OUTER JOIN metrics_snapshot s
  ON f.ticker = s.ticker AND f.company_type = s.company_type
"""

_DAILY = f"""
WITH b AS ({_KEYED}
  WHERE ticker IS NOT NULL AND companyType IS NOT NULL),
d AS (SELECT ticker, company_type, CAST(ts AS DATE) AS day,
             {_earliest("open")} AS open, max(high) AS high, min(low) AS low,
             {_latest("close")} AS close, CAST(sum(volume) AS BIGINT) AS volume,
             CAST(count(*) AS BIGINT) AS bars
      FROM b WHERE ts IS NOT NULL GROUP BY ticker, company_type, CAST(ts AS DATE)),
w AS (SELECT *,
        close - lag(close) OVER (PARTITION BY ticker, company_type ORDER BY day) AS change,
        row_number() OVER (PARTITION BY ticker, company_type ORDER BY day) AS n
      FROM d),
i AS (SELECT *,
        CASE WHEN n >= 14 THEN avg(close) OVER (PARTITION BY ticker, company_type ORDER BY day
             ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS ma_14,
        CASE WHEN n >= 30 THEN avg(close) OVER (PARTITION BY ticker, company_type ORDER BY day
             ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS ma_30,
        coalesce(sum(CASE WHEN change > 0 THEN change END) OVER (PARTITION BY ticker, company_type
             ORDER BY day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW), 0) AS g,
        coalesce(sum(CASE WHEN change < 0 THEN -change END) OVER (PARTITION BY ticker, company_type
             ORDER BY day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW), 0) AS l,
        100 * (CAST(close AS DOUBLE) / NULLIF(lag(close) OVER (PARTITION BY ticker, company_type
             ORDER BY day), 0) - 1) AS ret
      FROM w),
x AS (SELECT *, CASE WHEN n > 14 THEN CASE WHEN g + l = 0 THEN 50.0
                ELSE 100.0 * g / (g + l) END END AS rsi FROM i)"""

DAILY_BARS_SQL = f"""{_DAILY}
SELECT ticker, company_type, day, open, high, low, close, volume, bars FROM x
"""

MA_14_SQL = f"""{_DAILY}
SELECT ticker, company_type, day, ma_14 FROM x
"""

MA_30_SQL = f"""{_DAILY}
SELECT ticker, company_type, day, ma_30 FROM x
"""

RSI_SQL = f"""{_DAILY}
SELECT ticker, company_type, day, rsi FROM x
"""

DAILY_INDICATORS_SQL = f"""{_DAILY}
SELECT ticker, company_type, day, close, ma_14, ma_30, rsi FROM x
"""

VOLATILITY_SQL = f"""{_DAILY}
SELECT ticker, company_type, stddev_samp(ret) AS volatility FROM x GROUP BY ticker, company_type
"""

_VWAP_PARTS = """
  SELECT ticker, companyType AS company_type,
         sum(CASE WHEN high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                   AND volume IS NOT NULL
             THEN (CAST(high AS HUGEINT) + low + close) * volume END) AS pv,
         sum(CASE WHEN high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
             THEN volume END) AS pv_volume
  FROM bar_archive WHERE ticker IS NOT NULL AND companyType IS NOT NULL
  GROUP BY ticker, companyType"""

VWAP_SQL = f"""
SELECT ticker, company_type, CAST(pv AS DOUBLE) / NULLIF(CAST(3 * pv_volume AS DOUBLE), 0) AS vwap
FROM ({_VWAP_PARTS}) p
"""

EXTENDED_METRICS_SQL = f"""{_DAILY},
last_day AS (SELECT ticker, company_type, max(day) AS last_day,
                    stddev_samp(ret) AS volatility
             FROM x GROUP BY ticker, company_type),
ld AS (SELECT x.ticker, x.company_type, x.ma_14, x.ma_30, x.rsi, l.volatility
       FROM x JOIN last_day l ON x.ticker = l.ticker AND x.company_type = l.company_type
        AND x.day = l.last_day),
m AS ({TICKER_METRICS_SQL}),
v AS ({VWAP_SQL})
SELECT m.*, ld.rsi, v.vwap, ld.volatility, ld.ma_14, ld.ma_30
FROM m LEFT JOIN ld ON m.ticker = ld.ticker AND m.company_type = ld.company_type
LEFT JOIN v ON m.ticker = v.ticker AND m.company_type = v.company_type
"""

_MEMBERS = """
SELECT DISTINCT upper(trim(ticker)) AS ticker FROM watchlists WHERE list_name = 'LARGECAP'"""

TICKER_UNIVERSE_SQL = f"""
SELECT time, open, high, low, close, volume, ticker, companyType
FROM bar_archive WHERE ticker IN ({_MEMBERS})
"""

UNIVERSE_METRICS_SQL = f"""
SELECT * FROM ({TICKER_METRICS_SQL}) m WHERE ticker IN ({_MEMBERS})
"""

_LATEST_PROFILE = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetchedAt DESC, rowInFetch) AS rk
  FROM listings) WHERE rk = 1"""

LATEST_PROFILE_SQL = f"""
SELECT ticker, fetchedAt, rowInFetch, companyType, exchange, industry, shortName,
       establishedYear, noEmployees, outstandingShare, website
FROM ({_LATEST_PROFILE}) p
"""

ENRICH_COMPANY_TYPE_SQL = f"""
SELECT b.time, b.open, b.high, b.low, b.close, b.volume, b.ticker, p.companyType
FROM bar_archive b LEFT JOIN ({_LATEST_PROFILE}) p ON b.ticker = p.ticker
"""

INVESTOR_FLOW_SQL = """
SELECT ticker, orderType, investorType, CAST(count(*) AS BIGINT) AS trades,
       CAST(sum(volume) AS BIGINT) AS volume
FROM (SELECT DISTINCT * FROM trade_log) t
GROUP BY ticker, orderType, investorType
"""

TICK_REPLAY_REPORT_SQL = f"""
WITH t AS (SELECT *, CAST({_TS} AS DATE) AS trade_date FROM trade_log
           WHERE ticker IS NOT NULL AND {_TS} IS NOT NULL),
c AS (SELECT ticker, time, orderType, investorType, volume, averagePrice, orderCount,
             prevPriceChange, trade_date, count(*) AS copies
      FROM t GROUP BY ALL)
SELECT ticker, trade_date, CAST(sum(copies) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_rows, CAST(max(copies) AS BIGINT) AS max_copies
FROM c GROUP BY ticker, trade_date
"""

NORMALIZE_TIME_SQL = f"""
SELECT time AS raw_time, {_TS} AS ts, strftime({_TS}, '%Y-%m-%d %H:%M:%S') AS time
FROM trade_log
"""

COMPANY_TYPE_CONFLICTS_SQL = """
SELECT ticker, list_sort(list(DISTINCT companyType)) AS company_types,
       CAST(count(*) AS BIGINT) AS bars
FROM bar_archive WHERE ticker IS NOT NULL AND companyType IS NOT NULL
GROUP BY ticker HAVING count(DISTINCT companyType) >= 2
"""

BAR_REPLAY_REPORT_SQL = f"""
WITH b AS (SELECT *, CAST({_TS} AS DATE) AS trade_date FROM bar_archive
           WHERE ticker IS NOT NULL AND {_TS} IS NOT NULL),
c AS (SELECT time, open, high, low, close, volume, ticker, companyType, trade_date,
             count(*) AS copies FROM b GROUP BY ALL),
t AS (SELECT ticker, trade_date, time, sum(copies) AS rows, count(*) AS distinct_rows
      FROM c GROUP BY ticker, trade_date, time)
SELECT ticker, trade_date, CAST(sum(rows) AS BIGINT) AS rows,
       CAST(sum(distinct_rows) AS BIGINT) AS distinct_rows,
       CAST(count(*) FILTER (WHERE distinct_rows >= 2) AS BIGINT) AS conflicting_times
FROM t GROUP BY ticker, trade_date
"""

BAR_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT time, open, high, low, close, volume, ticker, companyType,
    CASE WHEN {_TS} IS NULL THEN 'time'
         WHEN ticker IS NULL THEN 'ticker'
         WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price'
         WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive'
         WHEN high < low THEN 'high_low'
         WHEN open < low OR open > high OR close < low OR close > high THEN 'outside'
         WHEN volume IS NULL OR volume < 0 OR volume > 2147483647 THEN 'volume'
    END AS reason
  FROM bar_archive) WHERE reason IS NOT NULL
"""

PAYLOAD_TEXT_SQL = """
SELECT decode(value) AS value FROM bar_messages
"""

DAILY_VWAP_SQL = f"""
WITH b AS ({_KEYED}
  WHERE ticker IS NOT NULL AND companyType IS NOT NULL)
SELECT ticker, company_type, CAST(ts AS DATE) AS day,
       CAST(sum(CASE WHEN high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                 AND volume IS NOT NULL THEN (CAST(high AS HUGEINT) + low + close) * volume END) AS DOUBLE)
       / NULLIF(CAST(3 * sum(CASE WHEN high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                 THEN volume END) AS DOUBLE), 0) AS vwap
FROM b WHERE ts IS NOT NULL
GROUP BY ticker, company_type, CAST(ts AS DATE)
"""

INDUSTRY_ROLLUP_SQL = f"""
SELECT p.industry, CAST(count(DISTINCT m.ticker) AS BIGINT) AS tickers,
       CAST(sum(m.total_volume) AS BIGINT) AS total_volume, avg(m.growth) AS mean_growth
FROM ({TICKER_METRICS_SQL}) m LEFT JOIN ({_LATEST_PROFILE}) p ON m.ticker = p.ticker
GROUP BY p.industry
"""

INTRADAY_VOLUME_PROFILE_SQL = f"""
WITH t AS (SELECT ticker, {_TS} AS ts, volume FROM bar_archive
           WHERE ticker IS NOT NULL AND volume IS NOT NULL),
m AS (SELECT ticker, CAST(ts AS DATE) AS day, strftime(ts, '%H:%M') AS minute_of_day,
             sum(volume) AS minute_volume
      FROM t WHERE ts IS NOT NULL GROUP BY ALL),
d AS (SELECT ticker, CAST(ts AS DATE) AS day, sum(volume) AS day_volume
      FROM t WHERE ts IS NOT NULL GROUP BY ALL)
SELECT m.ticker, m.minute_of_day,
       avg(CAST(m.minute_volume AS DOUBLE) / NULLIF(CAST(d.day_volume AS DOUBLE), 0)) AS mean_share,
       CAST(count(*) AS BIGINT) AS days
FROM m JOIN d ON m.ticker = d.ticker AND m.day = d.day
GROUP BY m.ticker, m.minute_of_day
"""

ARCHIVE_COMPACTION_SQL = f"""
SELECT {_TS} AS ts, CAST({_TS} AS DATE) AS trade_date, open, high, low, close, volume, ticker,
       companyType AS company_type
FROM bar_archive
"""

MESSAGE_SINK_SQL = """
SELECT key, value FROM bar_messages WHERE value IS NOT NULL
"""

_DAILY_CLOSES = f"""
b AS ({_KEYED}
  WHERE ticker IS NOT NULL AND companyType IS NOT NULL),
d AS (SELECT ticker, company_type, CAST(ts AS DATE) AS day,
             CAST({_latest("close")} AS DOUBLE) AS close
      FROM b WHERE ts IS NOT NULL GROUP BY ticker, company_type, CAST(ts AS DATE)),
n AS (SELECT *, row_number() OVER (PARTITION BY ticker, company_type ORDER BY day) AS n,
             close - lag(close) OVER (PARTITION BY ticker, company_type ORDER BY day) AS change
      FROM d)"""

EMA_CLOSE_SQL = f"""
WITH RECURSIVE {_DAILY_CLOSES},
e(ticker, company_type, n, ema) AS (
  SELECT ticker, company_type, n, close FROM n WHERE n = 1
  UNION ALL
  SELECT n.ticker, n.company_type, n.n,
         CASE WHEN e.ema IS NULL THEN n.close
              WHEN n.close IS NULL THEN e.ema
              ELSE (2.0 / 15) * n.close + (1 - 2.0 / 15) * e.ema END
  FROM e JOIN n ON n.ticker = e.ticker AND n.company_type = e.company_type AND n.n = e.n + 1)
SELECT n.ticker, n.company_type, n.day, e.ema
FROM n JOIN e ON n.ticker = e.ticker AND n.company_type = e.company_type AND n.n = e.n
"""

WILDER_RSI_SQL = f"""
WITH RECURSIVE {_DAILY_CLOSES},
g AS (SELECT *, CASE WHEN change > 0 THEN change ELSE 0 END AS gain,
                CASE WHEN change < 0 THEN -change ELSE 0 END AS loss
      FROM n),
s AS (SELECT ticker, company_type, 15 AS n, sum(gain) / 14 AS ag, sum(loss) / 14 AS al
      FROM g WHERE n BETWEEN 2 AND 15 GROUP BY ticker, company_type HAVING max(n) = 15),
r(ticker, company_type, n, ag, al) AS (
  SELECT * FROM s
  UNION ALL
  SELECT g.ticker, g.company_type, g.n, (r.ag * 13 + g.gain) / 14, (r.al * 13 + g.loss) / 14
  FROM r JOIN g ON g.ticker = r.ticker AND g.company_type = r.company_type AND g.n = r.n + 1)
SELECT g.ticker, g.company_type, g.day,
       CASE WHEN r.n IS NULL THEN NULL WHEN r.ag + r.al = 0 THEN 50.0
            ELSE 100.0 * r.ag / (r.ag + r.al) END AS rsi
FROM g LEFT JOIN r ON g.ticker = r.ticker AND g.company_type = r.company_type AND g.n = r.n
"""

_PAYLOADS = """
m AS (SELECT topic, "partition", "offset", value FROM bar_messages
      UNION ALL
      SELECT topic, "partition", "offset", value FROM tick_messages),
t AS (SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS doc FROM m),
k AS (SELECT *, json_type(doc) AS kind,
             CASE WHEN json_type(doc) = 'ARRAY' THEN json_array_length(doc) END AS n,
             CASE WHEN json_type(doc) = 'ARRAY' THEN list_bool_and(list_transform(
                 json_extract(doc, '$[*]'), lambda x: json_type(x) IN ('OBJECT', 'NULL'))) END AS objects
      FROM t)"""

PAYLOAD_VALIDATION_SQL = f"""
WITH {_PAYLOADS},
s AS (SELECT topic, "partition", "offset",
             CASE WHEN value IS NULL THEN 'null'
                  WHEN kind = 'OBJECT' THEN 'ok'
                  WHEN kind = 'ARRAY' AND n = 0 THEN 'empty'
                  WHEN kind = 'ARRAY' AND objects THEN 'ok'
                  ELSE 'invalid' END AS status,
             CASE WHEN kind = 'OBJECT' THEN 1 ELSE n END AS n
      FROM k)
SELECT topic, "partition", "offset", status,
       CAST(CASE WHEN status = 'ok' THEN n ELSE 0 END AS INTEGER) AS records
FROM s
"""


def _record_fields(fields: list[tuple[str, str]]) -> str:
    """``struct_pack`` of one decoded record ``x`` (a JSON value) by field type."""
    parts = []
    for name, kind in fields:
        path = f"'$.\"{name}\"'"
        t = f"json_type(x, {path})"
        text = f"json_extract_string(x, {path})"
        if kind == "string":
            expr = f"CASE WHEN {t} = 'VARCHAR' THEN {text} WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(x, {path}) AS VARCHAR) END"
        elif kind in ("bigint", "int"):
            target = "BIGINT" if kind == "bigint" else "INTEGER"
            expr = f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS {target}) END"
        else:
            expr = f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({text} AS DOUBLE) END"
        parts.append(f'"{name}" := {expr}')
    return "struct_pack(" + ", ".join(parts) + ")"


BAR_FIELD_TYPES = [
    ("time", "string"), ("open", "bigint"), ("high", "bigint"), ("low", "bigint"),
    ("close", "bigint"), ("volume", "bigint"), ("ticker", "string"), ("companyType", "string"),
]
TRADE_FIELD_TYPES = [
    ("ticker", "string"), ("time", "string"), ("orderType", "string"), ("investorType", "string"),
    ("volume", "bigint"), ("averagePrice", "double"), ("orderCount", "int"), ("prevPriceChange", "double"),
]


def _decoded(table: str, fields: list[tuple[str, str]]) -> str:
    """Per message of ``table``: partition, offset, timestamp and ``records``."""
    return f"""
t AS (SELECT "partition", "offset", "timestamp",
             CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS doc
      FROM {table}),
k AS (SELECT *, json_type(doc) AS kind FROM t),
e AS (SELECT *, CASE WHEN kind = 'OBJECT' THEN [doc]
                     WHEN kind = 'ARRAY' THEN json_extract(doc, '$[*]') END AS elements
      FROM k),
dec AS (SELECT "partition", "offset", "timestamp",
               CASE WHEN elements IS NULL THEN NULL
                    WHEN NOT coalesce(list_bool_and(list_transform(elements,
                         lambda x: json_type(x) IN ('OBJECT', 'NULL'))), true) THEN NULL
                    ELSE list_transform(elements, lambda x: {_record_fields(fields)}) END AS records
        FROM e)"""


DECODE_BARS_SQL = f"""
WITH {_decoded("bar_messages", BAR_FIELD_TYPES)}
SELECT "partition", "offset", records FROM dec
"""

DECODE_TICKS_SQL = f"""
WITH {_decoded("tick_messages", TRADE_FIELD_TYPES)}
SELECT "partition", "offset", records FROM dec
"""

EXPLODE_RECORDS_SQL = f"""
WITH {_decoded("bar_messages", BAR_FIELD_TYPES)}
SELECT "partition", "offset", CAST(pos - 1 AS INTEGER) AS pos, records[pos] AS r
FROM dec, range(1, len(records) + 1) AS p(pos)
WHERE records IS NOT NULL
"""


def flattened(table: str, fields: list[tuple[str, str]]) -> str:
    """Every decoded record of ``table`` as a row of its fields."""
    columns = ", ".join(f'r."{name}" AS "{name}"' for name, _ in fields)
    return f"""
WITH {_decoded(table, fields)},
u AS (SELECT unnest(records) AS r FROM dec WHERE records IS NOT NULL)
SELECT {columns} FROM u
"""


FLATTEN_RECORDS_SQL = flattened("bar_messages", BAR_FIELD_TYPES)

LATE_MESSAGE_REPORT_SQL = f"""
WITH {_decoded("tick_messages", TRADE_FIELD_TYPES)},
w AS (SELECT "partition", "offset", "timestamp",
             list_max(list_transform(records, lambda x:
               CASE WHEN regexp_full_match(x."time", '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                    THEN try_strptime(x."time", '%Y-%m-%d %H:%M:%S') END)) AS newest_time
      FROM dec)
SELECT "partition", "offset", newest_time,
       CAST(floor(epoch("timestamp")) + 7 * 3600 - epoch(newest_time) AS BIGINT) AS lag_seconds
FROM w WHERE newest_time IS NOT NULL
"""

GAP_REPORT_SQL = f"""
WITH b AS (SELECT ticker, {_TS} AS ts FROM bar_archive WHERE ticker IS NOT NULL),
m AS (SELECT ticker, CAST(ts AS DATE) AS trade_date, hour(ts) * 60 + minute(ts) AS m, count(*) AS n
      FROM b WHERE ts IS NOT NULL GROUP BY ALL),
s AS (SELECT *, (m >= 555 AND m < 690) OR (m >= 780 AND m < 870) OR m = 885 AS in_session FROM m)
SELECT ticker, trade_date, CAST(count(*) FILTER (WHERE in_session) AS BIGINT) AS bar_minutes,
       CAST(226 - count(*) FILTER (WHERE in_session) AS BIGINT) AS missing_minutes,
       CAST(coalesce(sum(n) FILTER (WHERE NOT in_session), 0) AS BIGINT) AS off_session_bars
FROM s GROUP BY ticker, trade_date
"""

BARS_FROM_TRADES_SQL = f"""
WITH t AS (SELECT DISTINCT ticker, time, orderType, investorType, volume, averagePrice, orderCount,
                  prevPriceChange FROM trade_log),
b AS (SELECT *, {_TS} AS ts FROM t WHERE ticker IS NOT NULL)
SELECT ticker, date_trunc('minute', ts) AS minute,
       {_earliest("averagePrice")} AS open, max(averagePrice) AS high, min(averagePrice) AS low,
       {_latest("averagePrice")} AS close, CAST(sum(volume) AS BIGINT) AS volume,
       CAST(count(*) AS BIGINT) AS trades
FROM b WHERE ts IS NOT NULL GROUP BY ticker, date_trunc('minute', ts)
"""

LATEST_TICKS_SQL = f"""
WITH t AS (SELECT *, {_TS} AS ts FROM trade_log WHERE ticker IS NOT NULL),
r AS (SELECT *, row_number() OVER (
        PARTITION BY ticker
        ORDER BY ts DESC, time ASC NULLS FIRST, orderType ASC NULLS FIRST,
                 investorType ASC NULLS FIRST, volume ASC NULLS FIRST,
                 averagePrice ASC NULLS FIRST, orderCount ASC NULLS FIRST,
                 prevPriceChange ASC NULLS FIRST) AS rk
      FROM t WHERE ts IS NOT NULL)
SELECT ticker, time, orderType, investorType, volume, averagePrice, orderCount, prevPriceChange
FROM r WHERE rk <= 100
"""

_BAR_ENTRY = (
    "struct_pack(ts := ts, key := struct_pack("
    + ", ".join(f"{c}_null := {c} IS NULL, {c} := {c}" for c in [f for f, _ in BAR_FIELD_TYPES])
    + "), bar := struct_pack("
    + ", ".join(f"{c} := {c}" for c in [f for f, _ in BAR_FIELD_TYPES])
    + "))"
)

PACK_MESSAGES_SQL = f"""
WITH b AS (SELECT *, {_TS} AS ts FROM bar_archive WHERE ticker IS NOT NULL),
w AS (SELECT ticker,
             CAST(ts AS DATE) - CAST((dayofweek(CAST(ts AS DATE)) + 6) % 7 AS INTEGER) AS week_start,
             list_sort(list({_BAR_ENTRY})) AS entries
      FROM b WHERE ts IS NOT NULL GROUP BY ALL)
SELECT encode(ticker) AS key, week_start,
       encode(CAST(to_json(list_transform(entries, lambda e: e.bar)) AS VARCHAR)) AS value
FROM w
"""

WEEKLY_BAR_MESSAGES_SQL = f"""
WITH mem AS (SELECT DISTINCT upper(trim(ticker)) AS ticker FROM watchlists
             WHERE list_name = 'LARGECAP' AND added_on <= DATE '2024-10-30'
               AND (removed_on IS NULL OR removed_on > DATE '2024-10-30')),
p AS ({_LATEST_PROFILE}),
a AS (SELECT *, {_TS} AS ts FROM bar_archive),
b AS (SELECT a.time, a.open, a.high, a.low, a.close, a.volume, a.ticker, p.companyType, a.ts
      FROM a LEFT JOIN p ON a.ticker = p.ticker
      WHERE a.ticker IN (SELECT ticker FROM mem)
        AND a.ts >= TIMESTAMP '2024-10-21 00:00:00' AND a.ts < TIMESTAMP '2024-10-28 00:00:00'),
w AS (SELECT ticker, list_sort(list({_BAR_ENTRY})) AS entries FROM b GROUP BY ticker)
SELECT ticker, CAST(len(entries) AS INTEGER) AS records,
       encode(CAST(to_json(list_transform(entries, lambda e: e.bar)) AS VARCHAR)) AS value
FROM w
"""
