"""Conformed labels and the views built on them, against DuckDB, and the rules they keep."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from decimal import Decimal
from fractions import Fraction

import pytest
from conftest import data_dir, duck_over, plan_text, rows
from pyspark.sql import functions as F

from storepulse.operators import members, planning, planning_sql
from storepulse.plans import entrypoints
from storepulse.schema import FACT_WITH_LANDING_COLUMNS
from storepulse.sources import sinks

ORDERED = (
    "staffing_by_open_hours", "monthly_revenue_restatements", "member_retention_cohorts", "member_category_affinity",
)
UNORDERED = ("conform_sales_labels", "publish_sales_star_schema", "member_value_scores")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_over(folder)


@pytest.mark.parametrize("name", ORDERED + UNORDERED)
def test_matches_plain_sql(spark, folder, duck, name):
    got = rows(getattr(entrypoints, name)(spark, folder))
    expected = duck.sql(getattr(planning_sql, name.upper() + "_SQL")).fetchall()
    if name in UNORDERED:
        got, expected = sorted(map(repr, got)), sorted(map(repr, expected))
    assert len(got) > 0 and got == expected


def test_reorder_plan_equals_a_filled_in_calendar(spark, folder, duck):
    got = rows(entrypoints.inventory_reorder_plan(spark, folder))
    expected = duck.sql(planning_sql.INVENTORY_REORDER_PLAN_SQL).fetchall()
    assert [r[:2] for r in got] == [r[:2] for r in expected]
    for a, b in zip(got, expected, strict=True):
        assert a[2:] == pytest.approx(b[2:], rel=1e-9, abs=1e-9)


# Made-up rows: spellings of the same labels in different Unicode forms, cases and with spaces.
SPELLINGS = [
    ("b1", "Café", "Food", "Cash"), ("B1", "Café", "food ", " cash"), ("B1", "CAFÉ", "Food", "CASH"), ("B1", " Café ", None, "cash"),
    ("B 1", "Cafe", "  ", "card"), (None, "Café", "FOOD", "Card"),
]


def small_sales(spark, labels):
    typed = "branch string, city string, category string, payment_method string"
    return spark.createDataFrame(labels, typed).withColumn("n", F.monotonically_increasing_id())


def test_no_row_or_sum_changes(spark, folder):
    clean, same = entrypoints.sales(spark, folder), entrypoints.conform_sales_labels(spark, folder)
    totals = [F.count("*"), F.sum("total_revenue"), F.sum("profit"), F.sum("rating"), F.count("branch")]
    assert same.columns == list(FACT_WITH_LANDING_COLUMNS)
    assert rows(clean.agg(*totals)) == rows(same.agg(*totals))


def test_every_fact_key_finds_one_member(spark):
    entrypoints.publish_sales_star_schema(spark, data_dir("odd")).count()
    root = os.path.join(spark.conf.get("spark.storepulse.output.dir"), "star_schema")
    fact = sinks.read_current(spark, f"{root}/fact")
    assert fact.count() == entrypoints.sales(spark, data_dir("odd")).count()
    for name in ("branch", "category", "payment_method", "date"):
        keys = [r["key"] for r in sinks.read_current(spark, f"{root}/{name}").collect()]
        assert None not in keys and len(keys) == len(set(keys))
        assert {r[0] for r in fact.select(f"{name}_key").distinct().collect()} <= set(keys)
    days = [r["date"] for r in sinks.read_current(spark, f"{root}/date").where("date is not null").collect()]
    assert len(days) == (max(days) - min(days)).days + 1


@pytest.mark.parametrize("ranges", [3, 64])
def test_members_are_counted_below_without_one_large_sort(spark, ranges):
    numbers = random.Random(ranges)
    values = [(Decimal(numbers.randrange(-40, 400)) / 8, dt.date(2020, 1, 1) + dt.timedelta(numbers.randrange(90))) for _ in range(700)]
    df = spark.createDataFrame(values, "v decimal(20,5), d date")
    out = members.with_count_below(df, {"v": "below_v", "d": "below_d"}, ranges)
    windows = re.findall(r"Window \[.*", plan_text(out, "simple"))
    assert windows and all("[_range_" in w for w in windows)
    found = out.collect()
    assert len(found) == 700
    for r in found:
        assert (r["below_v"], r["below_d"]) == (sum(v < r["v"] for v, _ in values), sum(d < r["d"] for _, d in values))


def test_revenue_effects_add_up(spark, folder):
    found = entrypoints.revenue_change_bridge(spark, folder).collect()
    assert len(found) > 100
    for r in found:
        assert abs(r["volume_effect"] + r["mix_effect"] + r["price_effect"] - r["revenue_change"]) <= Decimal("0.02")


def test_revenue_effects_by_hand(spark):
    # Made-up sales of two categories in one month of two years.
    sold = [("a", "2021-03-05", "10.00", 4), ("b", "2021-03-09", "1.00", 6), ("a", "2022-03-01", "12.00", 3), ("b", "2022-03-30", "1.00", 4), ("b", "2022-04-01", "1.00", 1)]
    sales = spark.createDataFrame(sold, "category string, date string, price string, quantity long")
    sales = sales.withColumns({"date": F.to_date("date"), "quantity": F.col("quantity").cast("decimal(10,3)")})
    sales = sales.withColumn("total_revenue", F.col("price").cast("decimal(12,2)") * F.col("quantity"))
    found = {r["category"]: r for r in planning.revenue_change_bridge(sales).collect()}
    assert set(found) == {"a", "b"} and {r["sales_month"] for r in found.values()} == {"2022-03"}
    volume = Fraction(40) * (Fraction(7, 10) - 1)
    mix = Fraction(10) * (3 - 4 * Fraction(7, 10))
    a = found["a"]
    assert (a["total_revenue"], a["revenue_change"], a["volume_effect"], a["mix_effect"], a["price_effect"]) == (36, -4, volume, mix, 6)


def test_restatements_end_at_the_monthly_revenue(spark, folder):
    last = {}
    for r in entrypoints.monthly_revenue_restatements(spark, folder).collect():
        last[r["sales_month"]] = r["known_revenue"]
    assert last == {r["sales_month"]: r["total_revenue"] for r in entrypoints.monthly_revenue_trend(spark, folder).collect()}


def test_all_newcomers_are_active_in_their_first_month(spark, folder):
    first = entrypoints.member_retention_cohorts(spark, folder).where("months_since_first = 0").collect()
    assert first and all(r["retention_pct"] == 100 and r["active_members"] == r["cohort_members"] for r in first)
