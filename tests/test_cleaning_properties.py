"""Cleaning against a plain-Python statement of the same rules, on generated rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.operators import cleaning
from storepulse.schema import MISSING_TOKENS, RAW_SCHEMA_DDL

# Generated rows are made up for the test: prices, quantities and dates in the
# export's text forms, with missing markers mixed in.
prices = st.one_of(
    st.sampled_from(MISSING_TOKENS),
    st.none(),
    st.decimals(min_value=0, max_value=9999, places=2).map(str),
    st.decimals(min_value=0, max_value=9999, places=2).map(lambda d: f"${d}"),
)
quantities = st.one_of(
    st.sampled_from(MISSING_TOKENS),
    st.none(),
    st.integers(min_value=-1, max_value=10).map(str),
    st.integers(min_value=1, max_value=10).map(lambda q: f"{q}.0"),
)
dates = st.one_of(
    st.none(),
    st.sampled_from(["NA", ""]),
    st.dates(min_value=dt.date(1969, 1, 1), max_value=dt.date(2068, 12, 31)).map(
        lambda d: f"{d.day}/{d.month}/{d.year % 100:02d}"
    ),
)
margins = st.one_of(st.none(), st.sampled_from(["0.05", "0.33", "0.65", "NA"]))


def expected_row(invoice, price, quantity, date, margin):
    def present(v):
        return v is not None and v not in MISSING_TOKENS

    if not (present(price) and present(quantity)):
        return None
    p = Decimal(price.replace("$", "")).quantize(Decimal("0.01"))
    q = Decimal(quantity).quantize(Decimal("0.001"))
    d = None
    if present(date):
        day, month, yy = (int(x) for x in date.split("/"))
        d = dt.date(1900 + yy if yy >= 69 else 2000 + yy, month, day)
    m = Decimal(margin).quantize(Decimal("0.0001")) if present(margin) else None
    revenue = (p * q).quantize(Decimal("0.00001"))
    profit = (revenue * m).quantize(Decimal("0.000000001")) if m is not None else None
    return (invoice, p, q, d, revenue, profit)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(prices, quantities, dates, margins), min_size=1, max_size=30))
def test_clean_matches_plain_rules(spark, generated):
    raw_rows = [
        (i, "B1", "Alder", "Food", p, q, d, "10:00:00", "Cash", "5.0", m, "f", dt.datetime(2021, 1, 1))
        for i, (p, q, d, m) in enumerate(generated)
    ]
    raw = spark.createDataFrame(raw_rows, RAW_SCHEMA_DDL)
    got = sorted(
        tuple(r)
        for r in cleaning.clean_receipts(raw)
        .select("invoice_id", "unit_price", "quantity", "date", "total_revenue", "profit")
        .collect()
    )
    expected = sorted(
        r for r in (expected_row(i, *g) for i, g in enumerate(generated)) if r is not None
    )
    assert got == expected
    read, kept, dropped = cleaning.cleaning_audit(raw).first()
    assert (read, kept, dropped) == (len(generated), len(expected), len(generated) - len(expected))
