"""Dashboard measures and the headline rows printed after each run.

Measures are one-row DataFrames computed from the fact table or from already
rounded report rows, as a BI tool would compute them from the exported files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.labels import HIGH_RATING, LOW_RATING
from storepulse.functions.numeric import mean_half_up, ratio_half_up, round_half_up
from storepulse.operators.reports import asc


def executive_kpis(sales: DataFrame) -> DataFrame:
    """Total revenue, total profit, average rating and distinct branch count."""
    g = sales.agg(
        F.sum("total_revenue").alias("_rev"),
        F.sum("profit").alias("_profit"),
        F.sum("rating").alias("_rs"),
        F.count("rating").alias("_rn"),
        F.count_distinct("branch").alias("branch_count"),
    )
    return g.select(
        round_half_up(F.col("_rev")).alias("total_revenue"),
        round_half_up(F.col("_profit")).alias("total_profit"),
        mean_half_up(F.col("_rs"), F.col("_rn")).alias("avg_rating"),
        "branch_count",
    )


def total_network_revenue(branch_report: DataFrame) -> DataFrame:
    """Sum of the branch report's rounded revenues (may differ from the exact total)."""
    return branch_report.agg(
        F.sum("total_revenue").cast("decimal(38,2)").alias("total_network_revenue")
    )


def revenue_gap_ratio(underperforming: DataFrame) -> DataFrame:
    """Summed gap of the listed branches over their mean network average, to 4 places.

    sum(gap) / (sum(avg) / n) is computed as n * sum(gap) / sum(avg), exactly.
    """
    g = underperforming.agg(
        F.sum("revenue_gap_vs_avg").alias("_gap"),
        F.sum("network_avg_revenue").alias("_avg"),
        F.count(F.lit(1)).alias("_n"),
    )
    return g.select(
        ratio_half_up(F.col("_gap") * F.col("_n"), F.col("_avg"), 1, 4).alias("revenue_gap_ratio")
    )


def weighted_avg_rating(branch_report: DataFrame) -> DataFrame:
    """Transaction-weighted mean of the branch report's rounded ratings.

    Unrated branches add nothing to the numerator but their transactions still
    count in the denominator.
    """
    g = branch_report.agg(
        F.sum(F.coalesce(F.col("avg_customer_rating"), F.lit(0)) * F.col("transaction_count")).alias(
            "_num"
        ),
        F.sum("transaction_count").alias("_den"),
    )
    return g.select(ratio_half_up(F.col("_num"), F.col("_den")).alias("weighted_avg_rating"))


def volume_vs_margin(sales: DataFrame) -> DataFrame:
    """Units sold beside profit margin per category, with a rank for each."""
    g = sales.groupBy("category").agg(
        F.sum("quantity").alias("total_units_sold"),
        F.sum("profit").alias("_profit"),
        F.sum("total_revenue").alias("_rev"),
    )
    # Whole millionths divide without the rounding that a decimal quotient has after a few places.
    profit, revenue = ((F.col(c) * 1_000_000).cast("double") for c in ("_profit", "_rev"))
    exact_margin = F.when(F.col("_rev") != 0, F.round(profit / revenue, 15))
    ranked = g.select(
        "*",
        F.rank().over(Window.orderBy(F.col("total_units_sold").desc_nulls_last())).alias("units_rank"),
        F.rank().over(Window.orderBy(exact_margin.desc_nulls_last())).alias("margin_rank"),
    )
    return ranked.select(
        "category",
        "total_units_sold",
        ratio_half_up(F.col("_profit"), F.col("_rev"), 100).alias("profit_margin_pct"),
        F.col("units_rank").cast("int"),
        F.col("margin_rank").cast("int"),
    ).orderBy("units_rank", asc("category"))


def rating_spend_uplift(rating_report: DataFrame) -> DataFrame:
    """Percent more a high-rating basket is worth than a low-rating one."""
    g = rating_report.agg(
        F.max(F.when(F.col("rating_tier") == HIGH_RATING, F.col("avg_transaction_value"))).alias(
            "_high"
        ),
        F.max(F.when(F.col("rating_tier") == LOW_RATING, F.col("avg_transaction_value"))).alias(
            "_low"
        ),
    )
    return g.select(
        ratio_half_up(F.col("_high") - F.col("_low"), F.col("_low"), 100).alias(
            "rating_spend_uplift"
        )
    )


def _leading(report: DataFrame, section: str, label: str, value: str, k: int | None) -> DataFrame:
    """The first k rows of an ordered report as (section, position, label, value).

    Positions follow the report's own order: ids taken right after its sort grow
    with that order, and the rows are few (k, or a report of bounded size).
    """
    rows = report.limit(k) if k is not None else report
    tagged = rows.select(
        F.col(label).cast("string").alias("label"),
        F.col(value).cast("decimal(38,3)").alias("value"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    return tagged.select(
        F.lit(section).alias("section"),
        F.row_number().over(Window.orderBy("_seq")).cast("int").alias("position"),
        "label",
        "value",
    )


def key_insights(results: dict[str, DataFrame]) -> DataFrame:
    """The headline rows of a run: leading rows of several reports in one long table."""
    under = results["underperforming_branches"]
    parts = [
        _leading(results["top_selling_products"], "top_selling_products", "category", "total_units_sold", 3),
        _leading(results["branch_performance"], "branch_performance", "branch", "total_revenue", 5),
        _leading(results["high_revenue_cities"], "high_revenue_cities", "city", "total_revenue", 5),
        _leading(under, "underperforming_branches", "branch", "revenue_gap_vs_avg", 5),
        under.agg(F.count(F.lit(1)).alias("_n")).select(
            F.lit("underperforming_branches").alias("section"),
            (F.least(F.col("_n"), F.lit(5)) + 1).cast("int").alias("position"),
            F.lit("count").alias("label"),
            F.col("_n").cast("decimal(38,3)").alias("value"),
        ),
        _leading(results["category_profitability"], "category_profitability", "category", "profit_margin_pct", None),
        _leading(results["time_of_day_pattern"], "time_of_day_pattern", "time_of_day", "avg_transaction_value", None),
        _leading(results["rating_vs_spend"], "rating_vs_spend", "rating_tier", "avg_transaction_value", None),
        _leading(results["lowest_rated_branches"], "lowest_rated_branches", "branch", "avg_rating", None),
    ]
    return reduce(DataFrame.unionByName, parts)


def measure_rows(
    kpis: DataFrame, network: DataFrame, gap: DataFrame, weighted: DataFrame, uplift: DataFrame
) -> DataFrame:
    """All dashboard measures in long form: measure_name, value DECIMAL(38,4)."""

    def one(df: DataFrame, column: str, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("measure_name"), F.col(column).cast("decimal(38,4)").alias("value")
        )

    parts = [
        one(kpis, "total_revenue", "total_revenue"),
        one(kpis, "total_profit", "total_profit"),
        one(kpis, "avg_rating", "avg_rating"),
        one(kpis, "branch_count", "branch_count"),
        one(network, "total_network_revenue", "total_network_revenue"),
        one(gap, "revenue_gap_ratio", "revenue_gap_ratio"),
        one(weighted, "weighted_avg_rating", "weighted_avg_rating"),
        one(uplift, "rating_spend_uplift", "rating_spend_uplift"),
    ]
    return reduce(DataFrame.unionByName, parts)
