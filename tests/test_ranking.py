"""Ranking inside groups without sorting a whole group in one task."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import plan_text
from storepulse.operators.reports import with_rank_desc_within


def test_rank_matches_plain_window_on_a_hot_group(spark):
    # Made-up rows: two thirds of them in one group, with ties and null values.
    rnd = random.Random(7)
    data = []
    for i in range(6000):
        group = "hot" if i % 3 else rnd.choice(["a", "b", None])
        value = None if rnd.random() < 0.03 else rnd.randint(0, 300)
        data.append((group, f"k{i}", value))
    df = spark.createDataFrame(data, "g string, k string, v int")
    got = with_rank_desc_within(df, "g", "v", "r").select("g", "k", "r")
    window = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    expected = df.select("g", "k", F.rank().over(window).alias("r"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_hot_group_is_split_by_value_slices(spark):
    df = spark.range(1000).selectExpr("CAST(id % 2 AS STRING) AS g", "id % 17 AS v")
    plan = plan_text(with_rank_desc_within(df, "g", "v", "r"), "simple")
    window_lines = [line for line in plan.splitlines() if "Window [rank(" in line]
    assert window_lines and all("_slice" in line for line in window_lines)
    assert "percentile_approx" in plan
