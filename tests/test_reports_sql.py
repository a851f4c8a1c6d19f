"""Every report stated in plain SQL equals DuckDB's answer to that SQL, row for row and in order."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck_over, rows
from storepulse.operators import reports_sql
from storepulse.plans import entrypoints

STATED_IN_SQL = {
    name: getattr(reports_sql, name.upper() + "_SQL")
    for name in (
        "top_selling_products",
        "highest_revenue_categories",
        "branch_performance",
        "high_revenue_cities",
        "monthly_revenue_trend",
        "category_profitability",
        "payment_method_trends",
        "day_of_week_pattern",
        "branch_rank_within_city",
        "underperforming_branches",
        "underperforming_branches_all",
        "time_of_day_pattern",
        "rating_vs_spend",
        "category_by_payment_method",
        "lowest_rated_branches",
        "branch_monthly_scorecard",
        "category_monthly_trend",
        "city_monthly_trend",
        "branch_month_over_month_growth",
        "branch_category_mix",
        "price_band_demand",
        "basket_size_distribution",
        "city_branch_revenue_rollup",
        "hourly_demand_profile",
        "weekday_by_time_of_day",
        "payment_method_by_branch",
        "region_performance",
        "revenue_per_floor_area",
        "branch_city_conflicts",
        "unregistered_branches",
        "sales_after_branch_closure",
        "late_arrival_profile",
        "executive_kpis",
        "cleaning_audit",
        "total_network_revenue",
        "weighted_avg_rating",
        "revenue_gap_ratio",
        "rating_spend_uplift",
        "duplicate_receipt_rows",
        "branch_rating_leaders",
        "category_weekday_mix",
        "partner_branch_performance",
        "combined_retailer_branch_performance",
        "multi_line_baskets",
        "category_price_trend",
        "branch_cohort_performance",
    )
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_over(folder)


@pytest.mark.parametrize("name", sorted(STATED_IN_SQL))
def test_matches_plain_sql(spark, folder, duck, name):
    got = rows(getattr(entrypoints, name)(spark, folder))
    expected = [tuple(r) for r in duck.sql(STATED_IN_SQL[name]).fetchall()]
    assert got == expected


def test_clean_rows_match_plain_sql(spark, folder, duck):
    got = sorted(map(repr, rows(entrypoints.clean_receipts(spark, folder))))
    expected = sorted(map(repr, [tuple(r) for r in duck.sql(reports_sql.CLEAN_RECEIPTS_SQL).fetchall()]))
    assert got == expected
