"""Plan shape: what each report asks of the cluster.

Fact rows must be reduced by a partial aggregate before any shuffle, scans must
read only the columns a report uses, no Python runs per row, and the only
broadcast is a one-row aggregate.
"""

from __future__ import annotations

import re

import pytest

from conftest import data_dir, plan_text, rows
from storepulse.operators import breakdowns, quality, reports
from storepulse.plans import entrypoints
from storepulse.sources import sinks

FOLDER = data_dir("sf0.01")
ALL = {**reports.CORE_REPORTS, **reports.CUSTOMER_REPORTS}


@pytest.fixture(scope="module")
def sales(spark):
    return entrypoints.sales(spark, FOLDER)


@pytest.mark.parametrize("name", sorted(ALL))
def test_report_plan(sales, name):
    plan = plan_text(ALL[name](sales))
    assert "partial_" in plan, "fact rows must be pre-aggregated map-side"
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    read_schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read_schema and all("source_file" not in s for s in read_schema)


def test_scan_reads_only_needed_columns(sales):
    plan = plan_text(reports.top_selling_products(sales))
    (schema,) = set(re.findall(r"ReadSchema: struct<([^>]*)>", plan))
    assert set(f.split(":")[0] for f in schema.split(",")) == {"category", "unit_price", "quantity"}


@pytest.mark.parametrize("name", ["underperforming_branches", "payment_method_trends"])
def test_network_totals_are_scalar_subqueries_not_joins(sales, name):
    plan = plan_text(ALL[name](sales), "simple")
    assert "Subquery" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_filters_reach_the_scan(spark):
    raw = entrypoints.read_receipt_export(spark, FOLDER).where("received_at >= '2023-01-01'")
    assert "GreaterThanOrEqual(received_at" in plan_text(raw)
    entrypoints.layout_sales_table(spark, FOLDER)
    stored = sinks.read_current(spark, f"{spark.conf.get('spark.storepulse.output.dir')}/layout/sales")
    plan = plan_text(stored.where("branch = 'B000001' AND sales_month = '2021-03'"))
    assert "EqualTo(branch,B000001)" in plan and "PartitionFilters: [isnotnull(sales_month" in plan


def test_layout_uses_an_adaptive_rebalance(spark):
    from storepulse.sources import sinks

    plan = plan_text(sinks.lay_out(entrypoints.sales(spark, FOLDER)), "simple")
    assert "REBALANCE_PARTITIONS_BY_COL" in plan and "rangepartitioning" not in plan


def test_duplicate_search_shuffles_a_hash_first(spark):
    plan = plan_text(entrypoints.duplicate_receipt_rows(spark, FOLDER), "simple")
    assert "xxhash64" in plan and "LeftSemi" in plan


def test_duplicate_search_never_shuffles_unique_rows(spark, monkeypatch):
    plan = plan_text(entrypoints.duplicate_receipt_rows(spark, FOLDER), "simple")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    found = rows(entrypoints.duplicate_receipt_rows(spark, FOLDER))
    monkeypatch.setattr(quality, "REPEAT_WORDS", 1)
    assert found and rows(entrypoints.duplicate_receipt_rows(spark, FOLDER)) == found
