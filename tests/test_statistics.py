"""Approximate and model outputs against exact brute-force answers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir, rows
from storepulse.plans import entrypoints

FOLDER = data_dir("sf0.01")


@pytest.fixture(scope="module")
def facts(spark) -> pd.DataFrame:
    df = entrypoints.clean_receipts(spark, FOLDER).select(
        "invoice_id", "branch", "category", "date", "rating", "total_revenue", "quantity"
    )
    return df.toPandas()


def test_approx_distinct_within_five_percent(spark, facts):
    got = {r[0]: (r[1], r[2]) for r in rows(entrypoints.approx_distinct_invoices_by_month(spark, FOLDER))}
    months = pd.to_datetime(facts["date"]).dt.strftime("%Y-%m")
    exact = facts.assign(m=months).groupby("m", dropna=False)["invoice_id"].agg(["nunique", "size"])
    assert len(got) == len(exact)
    for month, (n_distinct, n_rows) in exact.iterrows():
        key = None if pd.isna(month) else month
        estimate, count = got[key]
        assert count == n_rows
        assert abs(estimate - n_distinct) <= 0.05 * n_distinct


def test_quantiles_have_rank_within_tolerance(spark, facts):
    out = rows(entrypoints.basket_value_quantiles_by_branch(spark, FOLDER))
    groups = {k: np.sort(g["total_revenue"].astype(float).to_numpy()) for k, g in facts.groupby("branch", dropna=False)}
    for branch, n, median, p90 in out:
        values = groups[branch if branch is not None else np.nan] if branch is not None else groups.get(np.nan)
        if values is None:
            values = np.sort(facts[facts["branch"].isna()]["total_revenue"].astype(float).to_numpy())
        assert n == len(values)
        for q, v in ((0.5, median), (0.9, p90)):
            lo = np.searchsorted(values, float(v), "left")
            hi = np.searchsorted(values, float(v), "right")
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1


def test_regression_matches_numpy(spark, facts):
    (n, slope, intercept, r2), = rows(entrypoints.rating_spend_regression(spark, FOLDER))
    rated = facts.dropna(subset=["rating"])
    x = rated["rating"].astype(float).to_numpy()
    y = rated["total_revenue"].astype(float).to_numpy()
    b, a = np.polyfit(x, y, 1)
    assert n == len(x)
    assert slope == pytest.approx(b, rel=1e-6) and intercept == pytest.approx(a, rel=1e-6)
    assert r2 == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2, rel=1e-6)


def test_anomalies_match_brute_force(spark, facts):
    got = {(r[0], r[1]): r[3] for r in rows(entrypoints.branch_day_revenue_anomalies(spark, FOLDER))}
    days = facts.dropna(subset=["date"]).assign(rev=lambda d: d["total_revenue"].astype(float))
    daily = days.groupby(["branch", "date"], dropna=False)["rev"].sum().reset_index()
    stats = daily.groupby("branch", dropna=False)["rev"].agg(["mean", lambda s: s.std(ddof=0)])
    stats.columns = ["mean", "sd"]
    daily = daily.join(stats, on="branch")
    daily = daily[daily["sd"] > 0]
    daily["z"] = (daily["rev"] - daily["mean"]) / daily["sd"]
    expected = daily[daily["z"].abs() > 3]
    assert len(got) == len(expected)
    for _, r in expected.iterrows():
        branch = None if pd.isna(r["branch"]) else r["branch"]
        assert got[(branch, r["date"])] == pytest.approx(r["z"], rel=1e-6)


def test_forecast_covers_each_category(spark, facts):
    out = entrypoints.category_demand_forecast(spark, FOLDER).toPandas()
    cats = facts.dropna(subset=["date"])["category"].nunique(dropna=False)
    assert len(out) == 3 * cats
    assert (out["forecast_units"] >= 0).all() and (out["forecast_revenue"] >= 0).all()
    assert set(out["months_ahead"]) == {1, 2, 3}


def test_segments_assign_each_branch_once(spark, facts):
    out = entrypoints.branch_segments(spark, FOLDER).toPandas()
    assert len(out) == facts["branch"].nunique(dropna=False)
    assert out["segment"].between(0, 3).all()
    assert out["transactions"].sum() == len(facts)
