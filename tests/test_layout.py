"""The stored fact table: filters skip most of it, and old versions do not pile up."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from conftest import data_dir, rows
from pyspark.sql import functions as F

from storepulse.plans import entrypoints
from storepulse.sources import sinks


@pytest.fixture(scope="module")
def sales(spark):
    # Three months, so that each has many rows.
    return entrypoints.sales(spark, data_dir("sf0.1")).withColumn("date", F.expr("date_add(date'2022-01-01', cast(dayofyear(date) % 90 as int))"))


@pytest.fixture(scope="module")
def stored(spark, sales, scratch):
    path = os.path.join(scratch, "layout", "sales")
    # Files of a cluster are not merged into one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        sinks.write_laid_out_table(sales, path, cell_rows=10_000, row_group_bytes=40_000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    return path


@pytest.mark.parametrize("column", ["branch", "city", "category", "payment_method"])
def test_filters_skip_most_row_groups(spark, stored, column):
    groups = 0
    rows_of, groups_of = Counter(), Counter()
    for file in glob.glob(f"{sinks.current_version(spark, stored).removeprefix('file:')}/sales_month=2022-02/*.parquet"):
        parquet = pq.ParquetFile(file)
        for i in range(parquet.num_row_groups):
            values = Counter(parquet.read_row_group(i, [column]).column(0).to_pylist())
            groups += 1
            rows_of.update(values)
            groups_of.update(values.keys())
    having = {value: groups_of[value] / groups for value in rows_of}
    average = sum(having.values()) / len(having)
    assert groups > 30 and average < 0.4, (column, groups, average)
    # Also a filter on the most frequent value, a branch with a tenth of all rows among them.
    assert having[rows_of.most_common(1)[0][0]] < 0.5


def test_layout_keeps_every_row(spark, sales, stored):
    columns = sales.columns
    before, after = (df.select(*columns).agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))) for df in (sales, sinks.read_current(spark, stored)))
    assert rows(before) == rows(after)


def test_two_complete_versions_are_left_at_most(spark, scratch):
    path = os.path.join(scratch, "versions")
    for n in range(1, 5):
        sinks.write_table(spark.range(n), path)
        # Made up: every other write is stopped by a defective row.
        if n % 2:
            with pytest.raises(Exception, match="made up"):
                sinks.write_table(spark.range(3).select(F.raise_error(F.lit("made up")).cast("long").alias("id")), path)
        assert sinks.read_current(spark, path).count() == n
        assert len(os.listdir(path)) <= 2
    assert sorted(spark.read.parquet(f"{path}/{v}").count() for v in os.listdir(path)) == [3, 4]
