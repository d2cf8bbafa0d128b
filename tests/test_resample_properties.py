"""Randomised period sums against a direct Python computation."""

import datetime as dt
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from rankfolio.functions.periods import MONTHLY, QUARTERLY, WEEKLY, YEARLY
from rankfolio.operators.resample import period_sums

days = st.dates(min_value=dt.date(2019, 1, 1), max_value=dt.date(2021, 12, 31))
values = st.one_of(st.none(), st.floats(-0.5, 0.5, allow_nan=False))
rows = st.lists(st.tuples(st.integers(1, 3), days, values), min_size=1, max_size=40)


def _label(d, freq):
    if freq is MONTHLY:
        nxt = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
        return nxt - dt.timedelta(days=1)
    if freq is QUARTERLY:
        q_end_month = ((d.month - 1) // 3 + 1) * 3
        nxt = dt.date(d.year + (q_end_month == 12), q_end_month % 12 + 1, 1)
        return nxt - dt.timedelta(days=1)
    if freq is YEARLY:
        return dt.date(d.year, 12, 31)
    return d + dt.timedelta(days=(6 - d.weekday()))


def _step(label, freq):
    if freq is WEEKLY:
        return label + dt.timedelta(days=7)
    months = {MONTHLY: 1, QUARTERLY: 3, YEARLY: 12}[freq]
    first = label.replace(day=1)
    y, m = first.year, first.month + months
    y, m = y + (m - 1) // 12, (m - 1) % 12 + 1
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def _expected(data, freq):
    sums = defaultdict(float)
    spans = {}
    for asset, d, v in data:
        lab = _label(d, freq)
        sums[(asset, lab)] += v or 0.0
        lo, hi = spans.get(asset, (lab, lab))
        spans[asset] = (min(lo, lab), max(hi, lab))
    out = {}
    for asset, (lo, hi) in spans.items():
        p = lo
        while p <= hi:
            out[(asset, p)] = sums.get((asset, p), 0.0)
            p = _step(p, freq)
    return out


@settings(max_examples=8, deadline=None)
@given(data=rows, freq=st.sampled_from([MONTHLY, QUARTERLY, YEARLY, WEEKLY]))
def test_period_sums_fill_each_span(spark, data, freq):
    df = spark.createDataFrame(data, "asset long, date date, v double")
    got = {(r.asset, r.period_end): r.v for r in period_sums(df, "asset", "date", "v", freq).collect()}
    want = _expected(data, freq)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9
