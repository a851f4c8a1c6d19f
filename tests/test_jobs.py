"""Batch jobs: the table, CSV copy, exports and manifests they leave behind."""

from __future__ import annotations

import csv
import glob
import os

import pytest

from conftest import data_dir, plan_text, rows
from storepulse.operators import cleaning, reports
from storepulse.plans import entrypoints, jobs
from storepulse.schema import FACT_WITH_LANDING_COLUMNS
from storepulse.sources import sinks
from storepulse.sources.tables import read_table

FOLDER = data_dir("sf0.001")


def multiset(df) -> list[str]:
    return sorted(map(repr, rows(df)))


@pytest.fixture(scope="module")
def raw(spark):
    return read_table(spark, FOLDER, "receipt_export")


@pytest.fixture(scope="module")
def expected(raw):
    return multiset(cleaning.clean_receipts(raw).select(*FACT_WITH_LANDING_COLUMNS))


@pytest.fixture(scope="module")
def out(scratch):
    return os.path.join(scratch, "jobs")


def test_ingest_writes_table_csv_and_audit(spark, raw, expected, out):
    result = jobs.ingest_receipts(
        raw, f"{out}/table", csv_path=f"{out}/csv", table_name=None, audit_path=f"{out}/audit"
    )
    assert multiset(result.table) == expected
    audit = rows(spark.read.parquet(f"{out}/audit"))
    assert audit == rows(cleaning.cleaning_audit(raw))
    assert (result.counts.rows_read, result.counts.rows_kept) == (audit[0][0], audit[0][1])
    months = [d for d in os.listdir(sinks.current_version(spark, f"{out}/table").removeprefix("file:")) if d.startswith("sales_month=")]
    assert len(months) > 12
    copy = sinks.read_csv_folder(spark, f"{out}/csv", entrypoints.FACT_WITH_LANDING_DDL)
    assert multiset(copy) == expected


def test_failed_ingest_keeps_previous_table(spark, raw, expected, out):
    # Made-up defect: one kept row gets an impossible sale date.
    from pyspark.sql import functions as F

    broken = raw.withColumn(
        "date",
        F.when(F.col("invoice_id") == raw.first()["invoice_id"], F.lit("31/02/21")).otherwise(F.col("date")),
    )
    broken = broken.withColumn("unit_price", F.coalesce("unit_price", F.lit("$1.00")))
    broken = broken.withColumn("quantity", F.coalesce("quantity", F.lit("1")))
    with pytest.raises(ValueError, match="unparsable"):
        jobs.ingest_receipts(broken, f"{out}/table", table_name=None)
    assert multiset(sinks.read_current(spark, f"{out}/table").select(*FACT_WITH_LANDING_COLUMNS)) == expected


def test_rerun_replaces_table(spark, raw, out):
    half = raw.where("invoice_id % 2 = 0")
    jobs.ingest_receipts(half, f"{out}/rerun", table_name=None)
    jobs.ingest_receipts(raw, f"{out}/rerun", table_name=None)
    jobs.ingest_receipts(half, f"{out}/rerun", table_name=None)
    again = sinks.read_current(spark, f"{out}/rerun").select(*FACT_WITH_LANDING_COLUMNS)
    assert multiset(again) == multiset(cleaning.clean_receipts(half).select(*FACT_WITH_LANDING_COLUMNS))


def read_export(path: str) -> tuple[list[str], list[list[str]]]:
    with open(path, newline="", encoding="utf-8") as f:
        lines = list(csv.reader(f))
    return lines[0], lines[1:]


def as_text(value) -> str:
    return "" if value is None else str(value)


def test_full_refresh_exports_every_report_in_order(spark, raw, out):
    manifest, insights = jobs.run_full_refresh(raw, f"{out}/refresh_table", f"{out}/exports")
    got = dict(rows(manifest))
    suites = {**reports.CORE_REPORTS, **reports.CUSTOMER_REPORTS}
    assert set(got) == set(suites)
    sales = sinks.read_current(spark, f"{out}/refresh_table").select(*FACT_WITH_LANDING_COLUMNS)
    for name, fn in suites.items():
        report = fn(sales)
        header, data = read_export(f"{out}/exports/{name}.csv")
        assert header == report.columns
        assert len(data) == got[name]
        assert data == [[as_text(v) for v in r] for r in report.collect()]
    assert os.path.exists(f"{out}/exports/key_insights.csv")
    assert insights.count() > 0
    assert not [p for p in glob.glob(f"{out}/exports/*") if not p.endswith(".csv")]


def test_resume_after_partial_run_matches_clean_run(spark, raw, out):
    target = f"{out}/resume"
    os.makedirs(f"{target}/exports", exist_ok=True)
    # Leftovers of a stopped run: a truncated export and a partly written table.
    with open(f"{target}/exports/branch_performance.csv", "w") as f:
        f.write("branch,city\nB1,")
    jobs.ingest_receipts(raw.where("invoice_id % 3 = 0"), f"{target}/table", table_name=None)
    manifest, _ = jobs.run_full_refresh(raw, f"{target}/table", f"{target}/exports")
    clean_manifest, _ = jobs.run_full_refresh(raw, f"{out}/fresh/table", f"{out}/fresh/exports")
    assert sorted(rows(manifest)) == sorted(rows(clean_manifest))
    for name in list(reports.CORE_REPORTS) + list(reports.CUSTOMER_REPORTS):
        with open(f"{target}/exports/{name}.csv") as a, open(f"{out}/fresh/exports/{name}.csv") as b:
            assert a.read() == b.read(), name


def test_dashboard_measure_exports(spark, raw, out):
    sales = cleaning.clean_receipts(raw)
    table = jobs.dashboard_measure_exports(sales, f"{out}/measures")
    values = dict(rows(table))
    assert set(values) == {
        "total_revenue", "total_profit", "avg_rating", "branch_count", "total_network_revenue",
        "revenue_gap_ratio", "weighted_avg_rating", "rating_spend_uplift",
    }
    for name, value in values.items():
        header, data = read_export(f"{out}/measures/{name}.csv")
        assert header == ["measure_name", "value"] and data == [[name, as_text(value)]]


def test_single_csv_keeps_text_exact(spark, out):
    # Made-up values with quotes, commas, padding and a tiny decimal.
    df = spark.createDataFrame(
        [(' a "q" ', "x,y", None)], "s string, t string, n string"
    ).selectExpr("*", "CAST(0 AS DECIMAL(29,9)) AS d")
    rows_written = sinks.export_single_csv(df, f"{out}/text.csv", f"{out}/_staging_text")
    assert rows_written == 1
    with open(f"{out}/text.csv") as f:
        assert f.read() == 's,t,n,d\n" a ""q"" ","x,y",,0.000000000\n'


def test_layout_table_skips_files_for_a_month(spark, out):
    table = entrypoints.layout_sales_table(spark, FOLDER)
    full = sinks.read_current(spark, f"{spark.conf.get('spark.storepulse.output.dir')}/layout/sales")
    month = full.where("sales_month = '2021-03'")
    plan = plan_text(month)
    assert "PartitionFilters: [isnotnull(sales_month" in plan and "2021-03" in plan
    assert month.count() == table.where("date >= '2021-03-01' AND date < '2021-04-01'").count()


def test_adhoc_sql(spark):
    out = entrypoints.adhoc_sales_sql(spark, FOLDER, "SELECT COUNT(*) AS n FROM sales")
    assert rows(out) == [(entrypoints.clean_receipts(spark, FOLDER).count(),)]


def test_ingest_can_drop_malformed_rows(spark, raw, out):
    # Made-up defect: one kept row gets an impossible sale date.
    from pyspark.sql import functions as F

    victim = raw.where("unit_price IS NOT NULL AND quantity IS NOT NULL").first()["invoice_id"]
    broken = raw.withColumn(
        "date", F.when(F.col("invoice_id") == victim, F.lit("31/02/21")).otherwise(F.col("date"))
    )
    result = jobs.ingest_receipts(
        broken, f"{out}/dropping", table_name=None, on_error="drop", quarantine_path=f"{out}/dropping_q"
    )
    clean = cleaning.clean_receipts(broken, on_error="drop")
    assert multiset(result.table) == multiset(clean.select(*FACT_WITH_LANDING_COLUMNS))
    assert result.counts.rows_read == result.counts.rows_kept + result.counts.rows_dropped
    reasons = sinks.read_current(spark, f"{out}/dropping_q").where(F.col("invoice_id") == victim)
    assert "unparsable_value" in {r["reason"] for r in reasons.collect()}
