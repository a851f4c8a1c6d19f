"""Golden results on the hand-made edge export, computed by hand with exact fractions."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException

from conftest import rows
from edge_fixture import write_edge_csv
from storepulse.operators import cleaning, measures, reports
from storepulse.sources.tables import read_receipt_csv


@pytest.fixture(scope="module")
def raw(spark, scratch):
    path = write_edge_csv(os.path.join(scratch, "edge"))
    return read_receipt_csv(spark, path)


@pytest.fixture(scope="module")
def sales(raw):
    return cleaning.clean_receipts(raw).cache()


def test_audit(raw):
    assert rows(cleaning.cleaning_audit(raw)) == [(11, 9, 2)]


def test_clean_values(sales):
    by_id = {r["invoice_id"]: r for r in sales.collect()}
    assert sorted(by_id) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert sales.count() == 9  # the repeated row 5 stays twice
    assert by_id[5]["unit_price"] == D("7.50") and by_id[5]["time"] is None
    assert by_id[6]["date"] == dt.date(2068, 12, 31)
    assert by_id[7]["date"] == dt.date(1969, 1, 1)
    assert by_id[4]["date"] == dt.date(2019, 2, 1)
    assert by_id[8]["date"] is None
    assert by_id[7]["profit"] is None and by_id[7]["total_revenue"] == D("10.01000")
    assert by_id[3]["profit"] == D("15.000000000")


def test_top_selling_products(sales):
    assert rows(reports.top_selling_products(sales)) == [
        ("Food", D("11.000"), 3, D("70.01")),
        ("Toys", D("8.000"), 2, D("60.00")),
        ("Free", D("3.000"), 1, D("0.00")),
        ("Home", D("3.000"), 3, D("122.00")),
    ]


def test_highest_revenue_categories(sales):
    assert rows(reports.highest_revenue_categories(sales)) == [
        ("Home", D("122.00"), D("40.67"), 1),
        ("Food", D("70.01"), D("8.34"), 2),
        ("Toys", D("60.00"), D("7.50"), 3),
        ("Free", D("0.00"), D("0.00"), 4),
    ]


def test_branch_performance(sales):
    assert rows(reports.branch_performance(sales)) == [
        ("B03", "Birch", 3, D("160.00"), D("22.00"), D("53.33"), D("8.00")),
        ("B01", "Alder", 2, D("40.00"), D("15.00"), D("20.00"), D("5.95")),
        ("B02", "Alder", 1, D("40.00"), D("15.00"), D("40.00"), D("7.90")),
        ("B04", "Alder", 2, D("10.01"), D("0.00"), D("5.01"), D("4.13")),
        ("B05", "Cedar", 1, D("2.00"), D("1.00"), D("2.00"), None),
    ]


def test_high_revenue_cities(sales):
    assert rows(reports.high_revenue_cities(sales)) == [
        ("Birch", 1, D("160.00"), D("160.00")),
        ("Alder", 3, D("90.01"), D("30.00")),
        ("Cedar", 1, D("2.00"), D("2.00")),
    ]


def test_monthly_revenue_trend(sales):
    assert rows(reports.monthly_revenue_trend(sales)) == [
        (None, D("2.00"), 1, D("2.00")),
        ("1969-01", D("10.01"), 1, D("10.01")),
        ("2019-01", D("80.00"), 3, D("26.67")),
        ("2019-02", D("160.00"), 3, D("53.33")),
        ("2068-12", D("0.00"), 1, D("0.00")),
    ]


def test_category_profitability(sales):
    assert rows(reports.category_profitability(sales)) == [
        ("Food", D("70.01"), D("25.00"), D("35.71")),
        ("Toys", D("60.00"), D("12.00"), D("20.00")),
        ("Home", D("122.00"), D("16.00"), D("13.11")),
        ("Free", D("0.00"), D("0.00"), None),
    ]


def test_payment_method_trends(sales):
    assert rows(reports.payment_method_trends(sales)) == [
        ("Cash", 6, D("66.67"), D("22.00")),
        ("Ewallet", 2, D("22.22"), D("10.00")),
        ("Credit card", 1, D("11.11"), D("100.00")),
    ]


def test_day_of_week_pattern(sales):
    assert rows(reports.day_of_week_pattern(sales)) == [
        (None, 1, D("2.00"), D("2.00")),
        ("Sunday", 1, D("20.00"), D("20.00")),
        ("Monday", 1, D("0.00"), D("0.00")),
        ("Wednesday", 1, D("10.01"), D("10.01")),
        ("Thursday", 1, D("40.00"), D("40.00")),
        ("Friday", 3, D("160.00"), D("53.33")),
        ("Saturday", 1, D("20.00"), D("20.00")),
    ]


def test_branch_rank_within_city(sales):
    assert rows(reports.branch_rank_within_city(sales)) == [
        ("Alder", "B01", D("15.00"), 1),
        ("Alder", "B02", D("15.00"), 1),
        ("Alder", "B04", D("0.00"), 3),
        ("Birch", "B03", D("22.00"), 1),
        ("Cedar", "B05", D("1.00"), 1),
    ]


def test_underperforming_branches(sales):
    assert rows(reports.underperforming_branches(sales)) == [
        ("B05", "Cedar", D("2.00"), D("50.40"), D("-48.40")),
        ("B04", "Alder", D("10.01"), D("50.40"), D("-40.39")),
        ("B01", "Alder", D("40.00"), D("50.40"), D("-10.40")),
        ("B02", "Alder", D("40.00"), D("50.40"), D("-10.40")),
    ]


def test_time_of_day_pattern(sales):
    assert rows(reports.time_of_day_pattern(sales)) == [
        ("1. Morning (before 12pm)", 4, D("8.00"), D("4.72")),
        ("2. Afternoon (12-5pm)", 2, D("30.00"), D("6.95")),
        ("3. Evening (after 5pm)", 3, D("53.33"), D("8.00")),
    ]


def test_rating_vs_spend(sales):
    assert rows(reports.rating_vs_spend(sales)) == [
        ("1. Low (below 6)", 3, D("10.00"), D("2.00")),
        ("2. Medium (6-8)", 2, D("30.00"), D("4.50")),
        ("3. High (8+)", 4, D("40.50"), D("2.50")),
    ]


def test_category_by_payment_method(sales):
    assert rows(reports.category_by_payment_method(sales)) == [
        ("Cash", "Food", 3, D("70.01")),
        ("Cash", "Toys", 2, D("60.00")),
        ("Cash", "Home", 1, D("2.00")),
        ("Credit card", "Home", 1, D("100.00")),
        ("Ewallet", "Home", 1, D("20.00")),
        ("Ewallet", "Free", 1, D("0.00")),
    ]


def test_lowest_rated_branches_thresholds(sales):
    assert rows(reports.lowest_rated_branches(sales)) == []
    assert rows(reports.lowest_rated_branches(sales, min_transactions=2)) == [
        ("B04", "Alder", 2, D("4.13")),
        ("B01", "Alder", 2, D("5.95")),
        ("B03", "Birch", 3, D("8.00")),
    ]
    assert rows(reports.lowest_rated_branches(sales, min_transactions=1)) == [
        ("B05", "Cedar", 1, None),
        ("B04", "Alder", 2, D("4.13")),
        ("B01", "Alder", 2, D("5.95")),
        ("B02", "Alder", 1, D("7.90")),
        ("B03", "Birch", 3, D("8.00")),
    ]


def test_measures(sales):
    branch = reports.branch_performance(sales)
    assert rows(measures.executive_kpis(sales)) == [(D("252.01"), D("53.00"), D("6.01"), 5)]
    assert rows(measures.total_network_revenue(branch)) == [(D("252.01"),)]
    gap = measures.revenue_gap_ratio(reports.underperforming_branches(sales))
    assert rows(gap) == [(D("-2.1744"),)]
    assert rows(measures.weighted_avg_rating(branch)) == [(D("5.78"),)]
    assert rows(measures.rating_spend_uplift(reports.rating_vs_spend(sales))) == [(D("305.00"),)]


def test_volume_vs_margin(sales):
    assert rows(measures.volume_vs_margin(sales)) == [
        ("Food", D("11.000"), D("35.71"), 1, 1),
        ("Toys", D("8.000"), D("20.00"), 2, 2),
        ("Free", D("3.000"), None, 3, 4),
        ("Home", D("3.000"), D("13.11"), 3, 3),
    ]


def test_key_insights_order_and_count(sales):
    suites = {**reports.CORE_REPORTS, **reports.CUSTOMER_REPORTS}
    out = rows(measures.key_insights({n: f(sales) for n, f in suites.items()}).orderBy("section", "position"))
    under = [r for r in out if r[0] == "underperforming_branches"]
    assert [r[2] for r in under] == ["B05", "B04", "B01", "B02", "count"]
    assert under[-1][1] == 5 and under[-1][3] == D("4.000")
    top = [r for r in out if r[0] == "top_selling_products"]
    assert [(r[1], r[2]) for r in top] == [(1, "Food"), (2, "Toys"), (3, "Free")]


def test_empty_input_gives_empty_reports(raw, sales):
    empty = sales.limit(0)
    for name, fn in {**reports.CORE_REPORTS, **reports.CUSTOMER_REPORTS}.items():
        assert fn(empty).count() == 0, name
    assert rows(measures.executive_kpis(empty)) == [(None, None, None, 0)]
    assert rows(cleaning.cleaning_audit(raw.limit(0))) == [(0, 0, 0)]


HEADER = "invoice_id,Branch,City,category,unit_price,quantity,date,time,payment_method,rating,profit_margin"


def _line(invoice: int, price: str, quantity: str, date: str) -> str:
    return f"{invoice},B01,Alder,Food,{price},{quantity},{date},10:00:00,Cash,5.0,0.30"


def test_unparsable_value_on_kept_row_fails(spark, scratch):
    # Made-up rows: a thousands separator in a price, an impossible date.
    for i, line in enumerate([_line(1, '"$1,200.50"', "1", "05/01/19"), _line(2, "$1.00", "1", "31/02/19")]):
        path = write_edge_csv(os.path.join(scratch, f"bad-{i}"), HEADER + "\n" + line + "\n")
        with pytest.raises(PySparkException, match="unparsable"):
            cleaning.clean_receipts(read_receipt_csv(spark, path)).collect()


def test_dropped_row_with_bad_date_does_not_fail(spark, scratch):
    text = "\n".join([HEADER, _line(1, "", "1", "not-a-date"), _line(2, "$1.00", "2", "05/01/19")]) + "\n"
    path = write_edge_csv(os.path.join(scratch, "dropped-bad"), text)
    out = rows(cleaning.clean_receipts(read_receipt_csv(spark, path)).select("invoice_id", "date"))
    assert out == [(2, dt.date(2019, 1, 5))]


def test_reordered_columns_give_same_rows(spark, scratch, sales):
    from edge_fixture import EDGE_CSV

    lines = [line.split(",") for line in EDGE_CSV.strip().splitlines()]
    order = list(reversed(range(len(lines[0]))))
    text = "\n".join(",".join(cells[i] for i in order) for cells in lines) + "\n"
    path = write_edge_csv(os.path.join(scratch, "reordered"), text)
    again = cleaning.clean_receipts(read_receipt_csv(spark, path))
    assert sorted(map(repr, rows(again))) == sorted(map(repr, rows(sales)))


def test_case_and_unicode_forms_are_distinct_groups(spark):
    # Made-up rows: one city name in composed, decomposed and upper-case forms.
    df = spark.createDataFrame(
        [("B1", "Némal"), ("B2", "Némal"), ("B3", "NÉMAL"), ("B4", "Némal")],
        "Branch string, City string",
    ).selectExpr(
        "1L AS invoice_id", "Branch", "City", "'Food' AS category", "'$1.00' AS unit_price",
        "'1' AS quantity", "'01/01/20' AS date", "'10:00' AS time", "'Cash' AS payment_method",
        "'5' AS rating", "'0.10' AS profit_margin",
    )
    out = reports.high_revenue_cities(cleaning.clean_receipts(df))
    assert out.count() == 3


def test_null_labels_give_missing_values_their_own_band(sales):
    bands = dict((r[0], r[1]) for r in rows(reports.time_of_day_pattern(sales, null_label="4. Unknown")))
    assert bands["4. Unknown"] == 2 and bands["3. Evening (after 5pm)"] == 1
    tiers = dict((r[0], r[1]) for r in rows(reports.rating_vs_spend(sales, null_label="4. Unrated")))
    assert tiers["4. Unrated"] == 3 and tiers["3. High (8+)"] == 1


def test_collation_merges_case_variants(spark, raw):
    # Made-up variant: one row's city written in upper case.
    from pyspark.sql import functions as F

    shouted = raw.withColumn("City", F.when(F.col("invoice_id") == 2, "ALDER").otherwise(F.col("City")))
    exact = reports.high_revenue_cities(cleaning.clean_receipts(shouted))
    folded = reports.high_revenue_cities(cleaning.clean_receipts(shouted, collation="UTF8_LCASE"))
    assert exact.count() == 4 and folded.count() == 3


def test_drop_policy_counts_and_keeps_malformed_rows(spark, scratch):
    # Made-up rows: one kept row has an impossible date, one a junk rating.
    text = "\n".join(
        [HEADER, _line(1, "$1.00", "1", "05/01/19"), _line(2, "$1.00", "1", "31/02/19"),
         _line(3, "$2.00", "2", "06/01/19").replace(",5.0,", ",five,"), _line(4, "", "1", "05/01/19")]
    ) + "\n"
    raw = read_receipt_csv(spark, write_edge_csv(os.path.join(scratch, "drop-policy"), text))
    kept = rows(cleaning.clean_receipts(raw, on_error="drop").select("invoice_id"))
    assert kept == [(1,)]
    assert rows(cleaning.cleaning_audit(raw, on_error="drop")) == [(4, 1, 3)]
    reasons = sorted(rows(cleaning.quarantine_rejected_rows(raw, on_error="drop").select("invoice_id", "reason")))
    assert reasons == [("2", "unparsable_value"), ("3", "unparsable_value"), ("4", "missing_price")]
    with pytest.raises(PySparkException, match="unparsable"):
        cleaning.clean_receipts(raw).collect()
