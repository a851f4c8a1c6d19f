"""Exact rounding of ratios against Python's exact fractions."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storepulse.functions.numeric import ratio_half_up, round_half_up


def exact_half_up(num: Decimal, den: Decimal, factor: int, scale: int) -> Decimal | None:
    if den == 0:
        return None
    q = Fraction(num) * factor / Fraction(den)
    unit = Fraction(1, 10**scale)
    steps = abs(q) / unit
    whole = int(steps)
    if steps - whole >= Fraction(1, 2):
        whole += 1
    value = Decimal(whole) / Decimal(10**scale)
    return (-value if q < 0 else value).quantize(Decimal(1).scaleb(-scale))


money = st.decimals(min_value=Decimal("-1e12"), max_value=Decimal("1e12"), places=5)
counts = st.integers(min_value=-10**6, max_value=10**9)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(money, counts), min_size=1, max_size=40))
def test_ratio_matches_exact_fraction(spark, pairs):
    df = spark.createDataFrame(
        [(i, n, d) for i, (n, d) in enumerate(pairs)], "i int, n decimal(23,5), d bigint"
    )
    got = dict(
        (r[0], (r[1], r[2]))
        for r in df.select(
            "i", ratio_half_up(F.col("n"), F.col("d")), ratio_half_up(F.col("n"), F.col("d"), 100, 4)
        ).collect()
    )
    for i, (n, d) in enumerate(pairs):
        assert got[i] == (exact_half_up(n, Decimal(d), 1, 2), exact_half_up(n, Decimal(d), 100, 4))


def test_rounding_of_exact_halves(spark):
    df = spark.createDataFrame(
        [(Decimal("2.345"),), (Decimal("-2.345"),), (Decimal("0.005"),), (Decimal("-0.005"),)],
        "x decimal(10,3)",
    )
    got = [r[0] for r in df.select(round_half_up(F.col("x"))).collect()]
    expected = [Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_UP) for v in ("2.345", "-2.345", "0.005", "-0.005")]
    assert got == expected
