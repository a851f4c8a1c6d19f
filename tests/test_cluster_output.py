"""Jobs on a cluster whose warehouse is a mounted folder that all machines share."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir
from storepulse.plans import entrypoints
from storepulse.plans.locations import OUTPUT_DIR_KEY

JOBS = [
    "dashboard_measure_exports",
    "ingest_partner_export",
    "export_report_files",
    "ingest_receipts",
    "layout_sales_table",
    "publish_sales_star_schema",
    "quarantine_rejected_rows",
    "refresh_core_reports",
    "refresh_customer_reports",
    "resume_full_refresh",
    "run_full_refresh",
    "stream_daily_branch_revenue",
    "stream_drop_resent_rows",
    "stream_ingest_receipts",
    "stream_late_rows_quarantine",
    "stream_live_kpis",
    "write_clean_csv",
    "write_sales_table",
]


@pytest.fixture
def cluster(spark, monkeypatch):
    """The session as it looks on a cluster, without an output folder of its own."""
    output = spark.conf.get(OUTPUT_DIR_KEY)
    monkeypatch.setattr(spark.sparkContext, "master", "spark://main:7077")
    spark.conf.unset(OUTPUT_DIR_KEY)
    yield spark
    spark.conf.set(OUTPUT_DIR_KEY, output)


@pytest.mark.parametrize("job", JOBS)
def test_job_writes_into_the_warehouse(cluster, scratch, job):
    assert getattr(entrypoints, job)(cluster, data_dir("sf0.001")).count() > 0
    assert os.listdir(os.path.join(scratch, "warehouse", "storepulse"))
