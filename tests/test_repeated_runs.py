"""Tables replaced by repeated runs, and exports stored as folders of part files."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from storepulse.operators import measures
from storepulse.plans import entrypoints, jobs
from storepulse.sources import sinks
from storepulse.sources.tables import read_table


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    read_table(spark, data_dir("sf0.001"), "receipt_export").repartition(3).write.parquet(f"{folder}/receipt_export.parquet")
    return folder


def test_ingest_after_an_ad_hoc_query(spark):
    first = entrypoints.ingest_receipts(spark, data_dir("sf0.001")).count()
    assert entrypoints.adhoc_sales_sql(spark, data_dir("sf0.001")).count() > 0
    assert entrypoints.ingest_receipts(spark, data_dir("sf0.001")).count() == first
    assert spark.table(jobs.SALES_TABLE).count() == first


def test_a_failed_write_leaves_the_table_readable(spark, tmp_path):
    path = str(tmp_path / "table")
    before = sinks.write_table(spark.range(5), path)
    with pytest.raises(Exception, match="made up"):
        sinks.write_table(spark.range(3).select(F.raise_error(F.lit("made up")).cast("long").alias("id")), path)
    assert sinks.read_current(spark, path).count() == before.count() == 5
    sinks.write_table(spark.range(2), path)
    assert sinks.read_current(spark, path).count() == 2 and before.count() == 5


def test_margins_equal_to_six_places_rank_apart(spark):
    rows = [("a", 1, "4031.2344", "10000"), ("b", 1, "4031.2341", "10000"), ("c", 1, "8062.4688", "20000")]
    sales = spark.createDataFrame(rows, "category string, quantity long, profit string, total_revenue string")
    sales = sales.withColumns({c: F.col(c).cast("decimal(20,4)") for c in ("profit", "total_revenue")})
    ranks = {r.category: r.margin_rank for r in measures.volume_vs_margin(sales).collect()}
    assert ranks == {"a": 1, "c": 1, "b": 3}
