"""Property tests: random bars against a brute-force statement of the metrics."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.rows import bars_df
from tickvault.operators import indicators, metrics

TIMES = [None, "bad time"] + [f"2024-11-0{d} 09:{m:02d}:00" for d in (4, 5, 6) for m in (15, 16)]
PRICES = st.one_of(st.none(), st.integers(min_value=0, max_value=400))

bar_rows = st.lists(
    st.tuples(
        st.sampled_from(TIMES),
        PRICES,
        PRICES,
        PRICES,
        PRICES,
        st.one_of(st.none(), st.integers(min_value=0, max_value=10**6)),
        st.sampled_from(["AAA", "BBB", None]),
        st.sampled_from(["CT", "NH", None]),
    ),
    min_size=1,
    max_size=25,
)


def parse(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError):
        return None


def pct(numerator, denominator):
    if numerator is None or denominator in (None, 0):
        return None
    value = numerator / denominator * 100
    return float(Decimal(repr(value)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def brute_metrics(rows):
    """Per key: the metrics row, with the sets of opens allowed at the first and last time."""
    groups = {}
    for r in rows:
        if r[6] is not None and r[7] is not None:
            groups.setdefault((r[6], r[7]), []).append(r)
    out = {}
    for key, group in groups.items():
        volumes = [r[5] for r in group if r[5] is not None]
        highs = [r[2] for r in group if r[2] is not None]
        lows = [r[3] for r in group if r[3] is not None]
        timed = [(parse(r[0]), r[1]) for r in group if parse(r[0]) is not None]
        first = min((t for t, _ in timed), default=None)
        last = max((t for t, _ in timed), default=None)
        out[key] = {
            "total_volume": sum(volumes) if volumes else None,
            "max_high": float(max(highs)) if highs else None,
            "min_low": float(min(lows)) if lows else None,
            "first_time": first,
            "end_time": last,
            "first_opens": {o for t, o in timed if t == first} if first else {None},
            "end_opens": {o for t, o in timed if t == last} if last else {None},
        }
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=bar_rows)
def test_ticker_metrics_match_brute_force(spark, rows):
    want = brute_metrics(rows)
    got = {(r.ticker, r.company_type): r for r in metrics.ticker_metrics(bars_df(spark, rows)).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert g.total_volume == w["total_volume"]
        assert g.max_high == w["max_high"] and g.min_low == w["min_low"]
        assert g.first_time == w["first_time"] and g.end_time == w["end_time"]
        first = None if g.first_open_value is None else int(g.first_open_value)
        end = None if g.end_open_value is None else int(g.end_open_value)
        assert first in w["first_opens"] and end in w["end_opens"]
        high_low = None if g.max_high is None or g.min_low is None else g.max_high - g.min_low
        change = None if g.end_open_value is None or g.first_open_value is None else g.end_open_value - g.first_open_value
        assert g.price_range_percent == pct(high_low, g.first_open_value)
        assert g.growth == pct(change, g.first_open_value)


closes = st.lists(st.one_of(st.none(), st.integers(min_value=1, max_value=50)), min_size=1, max_size=40)


def brute_ma(values, n):
    out = []
    for i in range(len(values)):
        window = [v for v in values[max(0, i - n + 1) : i + 1] if v is not None]
        out.append(sum(window) / len(window) if i + 1 >= n and window else None)
    return out


def brute_rsi(values, n=14):
    out = []
    changes = [None] + [None if a is None or b is None else b - a for a, b in zip(values, values[1:])]
    for i in range(len(values)):
        if i < n:
            out.append(None)
            continue
        window = [c for c in changes[i - n + 1 : i + 1] if c is not None]
        gains = sum(c for c in window if c > 0)
        losses = sum(-c for c in window if c < 0)
        out.append(50.0 if gains + losses == 0 else 100.0 * gains / (gains + losses))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=closes)
def test_daily_indicators_match_brute_force(spark, values):
    start = dt.date(2024, 1, 1)
    rows = [
        (f"{(start + dt.timedelta(days=i)).isoformat()} 10:00:00", 1, 1, 1, v, 1, "AAA", "CT")
        for i, v in enumerate(values)
    ]
    got = indicators.daily_indicators(bars_df(spark, rows)).orderBy("day").collect()
    for column, want in [("ma_14", brute_ma(values, 14)), ("ma_30", brute_ma(values, 30)), ("rsi", brute_rsi(values))]:
        for g, w in zip([r[column] for r in got], want):
            assert (g is None and w is None) or abs(g - w) < 1e-9


field_values = st.one_of(
    st.none(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(max_size=6),
)
TEXT_FIELDS = {"ticker", "time"}
# A fractional number in a text field is rendered by Spark's JSON writer
# (1.0E7), not kept as its source text; that case is pinned separately.
records = st.dictionaries(
    st.sampled_from(["ticker", "time", "volume", "averagePrice", "orderCount", "Volume", "extra"]),
    field_values,
    max_size=6,
).map(lambda d: {k: v for k, v in d.items() if not (k in TEXT_FIELDS and isinstance(v, float))})
payloads = st.one_of(
    st.lists(st.one_of(records, st.none()), max_size=4).map(json.dumps),
    records.map(json.dumps),
    st.lists(records, min_size=1, max_size=3).map(lambda r: json.dumps(r)[:-1]),
    st.lists(st.one_of(records, st.integers()), min_size=1, max_size=3).map(json.dumps),
    st.sampled_from(["", "null", "5", '"text"', "[]", "not json"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(st.one_of(st.none(), payloads), min_size=1, max_size=30))
def test_trade_decoding_matches_the_plain_rules(spark, batch):
    from pyspark.sql import functions as F

    from tests.plain_decoder import decode
    from tickvault.functions.codec import decode_records
    from tickvault.schemas import TRADE_RECORD

    df = spark.createDataFrame([(i, p) for i, p in enumerate(batch)], "i int, v string")
    got = {
        r.i: None if r.records is None else [tuple(x) for x in r.records]
        for r in df.select("i", decode_records(F.col("v").cast("binary"), TRADE_RECORD).alias("records")).collect()
    }
    for i, payload in enumerate(batch):
        want = decode(None if payload is None else payload.encode(), TRADE_RECORD)
        assert got[i] == want, (payload, got[i], want)


def test_fraction_in_a_text_field_takes_the_json_writer_form(spark):
    from pyspark.sql import functions as F

    from tickvault.functions.codec import decode_records
    from tickvault.schemas import TRADE_RECORD

    df = spark.createDataFrame([('[{"ticker": 10000000.0, "time": 12}]',)], "v string")
    (rec,) = df.select(decode_records(F.col("v").cast("binary"), TRADE_RECORD).alias("r")).first().r
    assert (rec.ticker, rec.time) == ("1.0E7", "12")


bar_records = st.dictionaries(
    st.sampled_from(["time", "open", "high", "close", "volume", "ticker", "companyType", "Open"]),
    field_values,
    max_size=7,
).map(lambda d: {k: v for k, v in d.items() if not (k in {"time", "ticker", "companyType"} and isinstance(v, float))})
bar_payloads = st.one_of(
    st.lists(st.one_of(bar_records, st.none()), max_size=4).map(json.dumps),
    bar_records.map(json.dumps),
    st.sampled_from(["", "[1]", "{}", "[{}]", "[null]"]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(st.one_of(st.none(), bar_payloads), min_size=1, max_size=30))
def test_bar_decoding_matches_the_plain_rules(spark, batch):
    from pyspark.sql import functions as F

    from tests.plain_decoder import decode
    from tickvault.functions.codec import decode_records
    from tickvault.schemas import BAR_RECORD

    df = spark.createDataFrame([(i, p) for i, p in enumerate(batch)], "i int, v string")
    got = {
        r.i: None if r.records is None else [tuple(x) for x in r.records]
        for r in df.select("i", decode_records(F.col("v").cast("binary"), BAR_RECORD).alias("records")).collect()
    }
    for i, payload in enumerate(batch):
        want = decode(None if payload is None else payload.encode(), BAR_RECORD)
        assert got[i] == want, (payload, got[i], want)
