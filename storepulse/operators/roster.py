"""Reports and checks that bring in the branch roster (master data).

The roster grows with the network (one row per registered branch), so it is never
broadcast blindly. Sales are first reduced to one row per branch (or per branch
and day) by a partial aggregate; only those rows meet the roster, in a join of two
branch-sized inputs that adaptive execution may still turn into a broadcast
when it measures one side small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.numeric import mean_half_up, ratio_half_up, round_half_up
from storepulse.operators.reports import asc


def _per_branch(sales: DataFrame) -> DataFrame:
    return sales.groupBy("branch").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("total_revenue").alias("_rev"),
        F.sum("profit").alias("_profit"),
        F.sum("rating").alias("_rs"),
        F.count("rating").alias("_rn"),
    )


def region_performance(sales: DataFrame, roster: DataFrame) -> DataFrame:
    """Revenue, profit, ratings and branch counts per sales region.

    Rows whose branch is not registered (case matters; null included) form the
    null region.
    """
    regions = roster.select(F.col("branch").alias("_rb"), "region")
    joined = _per_branch(sales).join(regions, F.col("branch") == F.col("_rb"), "left")
    g = joined.groupBy("region").agg(
        F.count("_rb").alias("branch_count"),
        F.sum("_n").alias("transaction_count"),
        F.sum("_rev").alias("_rev"),
        F.sum("_profit").alias("_profit"),
        F.sum("_rs").alias("_rs"),
        F.sum("_rn").alias("_rn"),
    )
    return g.select(
        "region",
        "branch_count",
        "transaction_count",
        round_half_up(F.col("_rev")).alias("total_revenue"),
        round_half_up(F.col("_profit")).alias("total_profit"),
        mean_half_up(F.col("_rs"), F.col("_rn")).alias("avg_customer_rating"),
    ).orderBy(asc("region"))


def revenue_per_floor_area(sales: DataFrame, roster: DataFrame) -> DataFrame:
    """Revenue per square metre of each registered branch with sales."""
    per_branch = sales.groupBy("branch").agg(F.sum("total_revenue").alias("_rev"))
    joined = per_branch.join(roster.select("branch", "store_format", "floor_area_m2"), "branch")
    return joined.select(
        "branch",
        "store_format",
        "floor_area_m2",
        round_half_up(F.col("_rev")).alias("total_revenue"),
        ratio_half_up(F.col("_rev"), F.col("floor_area_m2")).alias("revenue_per_m2"),
    ).orderBy(asc("branch"))


def branch_city_conflicts(raw_export: DataFrame, roster: DataFrame) -> DataFrame:
    """Registered branches whose receipts name another city, with row counts.

    Cities compare as exact text, so composed and decomposed forms, case and spaces
    all count as different; a missing city counts as different too.
    """
    pairs = raw_export.groupBy(F.col("Branch").alias("branch"), F.col("City").alias("receipt_city")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    registered = roster.select("branch", F.col("city").alias("registered_city"))
    joined = pairs.join(registered, "branch")
    return (
        joined.where(~F.col("receipt_city").eqNullSafe(F.col("registered_city")))
        .select("branch", "registered_city", "receipt_city", "rows")
        .orderBy(asc("branch"), asc("receipt_city"))
    )


def unregistered_branches(sales: DataFrame, roster: DataFrame) -> DataFrame:
    """Branch codes in the sales that are not registered, with rows and revenue at stake."""
    per_branch = sales.groupBy("branch").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_revenue").alias("_rev")
    )
    missing = per_branch.join(roster.select("branch"), "branch", "left_anti")
    return missing.select(
        "branch", "rows", round_half_up(F.col("_rev")).alias("total_revenue")
    ).orderBy(F.col("rows").desc(), asc("branch"))


def sales_after_branch_closure(sales: DataFrame, roster: DataFrame) -> DataFrame:
    """Sales booked on registered branches after their closing date.

    Sales are reduced to branch days before meeting the roster.
    """
    days = sales.where(F.col("date").isNotNull()).groupBy("branch", "date").agg(
        F.count(F.lit(1)).alias("_n")
    )
    closed = roster.where(F.col("closed_on").isNotNull()).select("branch", "closed_on")
    after = days.join(closed, "branch").where(F.col("date") > F.col("closed_on"))
    return (
        after.groupBy("branch", "closed_on")
        .agg(F.sum("_n").alias("rows"), F.max("date").alias("last_sale_date"))
        .select("branch", "closed_on", "rows", "last_sale_date")
        .orderBy(asc("branch"))
    )


def combined_retailer_branch_performance(own: DataFrame, partner: DataFrame) -> DataFrame:
    """Branch performance over both retailers' cleaned rows, labelled by source."""
    cols = ["branch", "city", "total_revenue", "profit", "rating"]
    both = own.select(F.lit("own").alias("source"), *cols).unionByName(
        partner.select(F.lit("partner").alias("source"), *cols)
    )
    g = both.groupBy("source", "branch", "city").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("total_revenue").alias("_rev"),
        F.sum("profit").alias("_profit"),
        F.sum("rating").alias("_rs"),
        F.count("rating").alias("_rn"),
    )
    return g.select(
        "source",
        "branch",
        "city",
        "transaction_count",
        round_half_up(F.col("_rev")).alias("total_revenue"),
        round_half_up(F.col("_profit")).alias("total_profit"),
        mean_half_up(F.col("_rs"), F.col("_rn")).alias("avg_customer_rating"),
    ).orderBy(asc("source"), F.col("total_revenue").desc_nulls_last(), asc("branch"), asc("city"))


def branch_cohort_performance(sales: DataFrame, roster: DataFrame) -> DataFrame:
    """Revenue per branch opening-year cohort and sale year, with year-over-year growth.

    Compares new and mature stores: registered branches are grouped by the year they
    opened; sales are reduced to (branch, sale year) before meeting the roster.
    Rows without a sale date or a registered branch are left out. Growth compares
    a cohort's revenue with its previous sale year that has rows.
    """
    yearly = (
        sales.where(F.col("date").isNotNull())
        .groupBy("branch", F.year("date").alias("sale_year"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_revenue").alias("_rev"))
    )
    cohorts = roster.select("branch", F.year("opened_on").alias("cohort_year"))
    g = (
        yearly.join(cohorts, "branch")
        .groupBy("cohort_year", "sale_year")
        .agg(
            F.count(F.lit(1)).alias("branches"),
            F.sum("_n").alias("transaction_count"),
            F.sum("_rev").alias("_rev"),
        )
    )
    prev = F.lag("_rev").over(Window.partitionBy("cohort_year").orderBy("sale_year"))
    return (
        g.select("*", prev.alias("_prev"))
        .select(
            "cohort_year",
            "sale_year",
            "branches",
            "transaction_count",
            round_half_up(F.col("_rev")).alias("total_revenue"),
            ratio_half_up(F.col("_rev") - F.col("_prev"), F.col("_prev"), 100).alias("growth_pct"),
        )
        .orderBy("cohort_year", "sale_year")
    )
