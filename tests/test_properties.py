"""Properties that hold whatever the data: partition independence and totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows
from storepulse.operators import breakdowns, measures, reports
from storepulse.plans import entrypoints

FOLDER = data_dir("odd")
UNLIMITED = {
    "top_selling_products": reports.top_selling_products,
    "branch_performance": reports.branch_performance,
    "monthly_revenue_trend": reports.monthly_revenue_trend,
    "payment_method_trends": reports.payment_method_trends,
    "day_of_week_pattern": reports.day_of_week_pattern,
    "time_of_day_pattern": reports.time_of_day_pattern,
    "rating_vs_spend": reports.rating_vs_spend,
    "category_by_payment_method": reports.category_by_payment_method,
    "branch_monthly_scorecard": breakdowns.branch_monthly_scorecard,
    "hourly_demand_profile": breakdowns.hourly_demand_profile,
    "price_band_demand": breakdowns.price_band_demand,
}


@pytest.fixture(scope="module")
def sales(spark):
    return entrypoints.sales(spark, FOLDER).cache()


@pytest.mark.parametrize("name", sorted(UNLIMITED))
def test_counts_add_up_to_the_fact_rows(sales, name):
    total = UNLIMITED[name](sales).agg(F.sum("transaction_count")).first()[0]
    assert total == sales.count()


@pytest.mark.parametrize(
    "name", ["branch_performance", "branch_rank_within_city", "underperforming_branches", "high_revenue_cities"]
)
def test_results_do_not_depend_on_partitioning(sales, name):
    fn = {**reports.CORE_REPORTS, **reports.CUSTOMER_REPORTS}[name]
    baseline = rows(fn(sales))
    assert rows(fn(sales.repartition(13))) == baseline
    assert rows(fn(sales.repartition(3, "category").sortWithinPartitions("invoice_id"))) == baseline


def test_every_underperforming_branch_is_below_the_mean(sales):
    for row in rows(reports.underperforming_branches(sales, limit=None)):
        assert row[4] <= 0 and row[2] <= row[3]


def test_rollup_levels_agree(sales):
    out = breakdowns.city_branch_revenue_rollup(sales)
    by_level = {r[0]: r[1:] for r in out.groupBy("level").agg(F.sum("transaction_count"), F.count(F.lit(1))).collect()}
    assert by_level["total"] == (sales.count(), 1)
    assert by_level["branch"][0] == by_level["city"][0] == sales.count()


def test_scorecard_sums_to_branch_report(sales):
    card = breakdowns.branch_monthly_scorecard(sales).groupBy("branch", "city").agg(F.sum("transaction_count"))
    branch = reports.branch_performance(sales).select("branch", "city", "transaction_count")
    assert sorted(map(repr, rows(card))) == sorted(map(repr, rows(branch)))


def test_shares_sum_to_one_hundred(sales):
    mix = breakdowns.payment_method_by_branch(sales).groupBy("branch").agg(F.sum("pct_of_branch_transactions").alias("s"))
    for branch, total in rows(mix):
        assert abs(float(total) - 100.0) <= 0.01 * 12


def test_network_revenue_is_sum_of_rounded_branch_revenue(sales):
    branch = reports.branch_performance(sales)
    expected = sum(r[0] for r in rows(branch.select("total_revenue")))
    assert rows(measures.total_network_revenue(branch)) == [(expected,)]
