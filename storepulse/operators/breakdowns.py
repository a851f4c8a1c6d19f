"""Finer breakdowns of the sales fact table: by month, category, hour, price band.

Same plan shape as the core reports: a partial aggregate on the fact rows, one
shuffle on the group keys, then shares, previous-month values or subtotals over
the grouped rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.labels import price_band, time_of_day
from storepulse.functions.numeric import mean_half_up, ratio_half_up, round_half_up
from storepulse.functions.temporal import hour_of, sales_month, weekday_name
from storepulse.operators.reports import asc, desc


def _month():
    return sales_month(F.col("date")).alias("sales_month")


def branch_monthly_scorecard(sales: DataFrame) -> DataFrame:
    """Per branch, city and month: transactions, revenue, profit and average rating."""
    g = sales.groupBy("branch", "city", _month()).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("total_revenue").alias("_rev"),
        F.sum("profit").alias("_profit"),
        F.sum("rating").alias("_rs"),
        F.count("rating").alias("_rn"),
    )
    return g.select(
        "branch",
        "city",
        "sales_month",
        F.col("_n").alias("transaction_count"),
        round_half_up(F.col("_rev")).alias("total_revenue"),
        round_half_up(F.col("_profit")).alias("total_profit"),
        mean_half_up(F.col("_rs"), F.col("_rn")).alias("avg_customer_rating"),
    ).orderBy(asc("branch"), asc("city"), asc("sales_month"))


def category_monthly_trend(sales: DataFrame) -> DataFrame:
    """Per category and month: units, transactions and revenue (seasonality view)."""
    g = sales.groupBy("category", _month()).agg(
        F.sum("quantity").alias("total_units_sold"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("total_revenue").alias("_rev"),
    )
    return g.select(
        "category",
        "sales_month",
        "total_units_sold",
        "transaction_count",
        round_half_up(F.col("_rev")).alias("total_revenue"),
    ).orderBy(asc("category"), asc("sales_month"))


def city_monthly_trend(sales: DataFrame) -> DataFrame:
    """Per city and month: transactions, trading branches and revenue."""
    g = sales.groupBy("city", _month()).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct("branch").alias("branch_count"),
        F.sum("total_revenue").alias("_rev"),
    )
    return g.select(
        "city",
        "sales_month",
        "transaction_count",
        "branch_count",
        round_half_up(F.col("_rev")).alias("total_revenue"),
    ).orderBy(asc("city"), asc("sales_month"))


def branch_month_over_month_growth(sales: DataFrame) -> DataFrame:
    """Each branch's monthly revenue against its previous trading month.

    The previous month is the latest earlier month with rows for the same branch and
    city, found with lag() over that pair's monthly rows (a window partitioned by
    pair, over at most one row per month).
    """
    monthly = (
        sales.where(F.col("date").isNotNull())
        .groupBy("branch", "city", _month())
        .agg(F.sum("total_revenue").alias("_rev"))
    )
    w = Window.partitionBy("branch", "city").orderBy("sales_month")
    with_prev = monthly.select(
        "*",
        F.lag("sales_month").over(w).alias("prev_month"),
        F.lag("_rev").over(w).alias("_prev"),
    )
    return with_prev.select(
        "branch",
        "city",
        "sales_month",
        round_half_up(F.col("_rev")).alias("total_revenue"),
        "prev_month",
        round_half_up(F.col("_prev")).alias("prev_revenue"),
        ratio_half_up(F.col("_rev") - F.col("_prev"), F.col("_prev"), 100).alias("change_pct"),
    ).orderBy(asc("branch"), asc("city"), asc("sales_month"))


def branch_category_mix(sales: DataFrame) -> DataFrame:
    """Each branch's revenue per category and the category's share of the branch."""
    g = sales.groupBy("branch", "category").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("total_revenue").alias("_rev")
    )
    branch_rev = F.sum("_rev").over(Window.partitionBy("branch"))
    return g.select(
        "branch",
        "category",
        "transaction_count",
        round_half_up(F.col("_rev")).alias("total_revenue"),
        ratio_half_up(F.col("_rev"), branch_rev, 100).alias("share_pct"),
    ).orderBy(asc("branch"), desc("total_revenue"), asc("category"))


def price_band_demand(sales: DataFrame) -> DataFrame:
    """Units, revenue and average price per category and unit-price band."""
    g = sales.groupBy("category", price_band(F.col("unit_price")).alias("price_band")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("quantity").alias("total_units_sold"),
        F.sum("total_revenue").alias("_rev"),
        F.sum("unit_price").alias("_ps"),
        F.count("unit_price").alias("_pn"),
    )
    return g.select(
        "category",
        "price_band",
        "transaction_count",
        "total_units_sold",
        round_half_up(F.col("_rev")).alias("total_revenue"),
        mean_half_up(F.col("_ps"), F.col("_pn")).alias("avg_unit_price"),
    ).orderBy(asc("category"), asc("price_band"))


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Transactions and revenue per category and quantity: the basket size histogram."""
    g = sales.groupBy("category", "quantity").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("total_revenue").alias("_rev")
    )
    return g.select(
        "category",
        "quantity",
        "transaction_count",
        round_half_up(F.col("_rev")).alias("total_revenue"),
    ).orderBy(asc("category"), asc("quantity"))


def city_branch_revenue_rollup(sales: DataFrame) -> DataFrame:
    """Revenue per city and branch, per city and in total, in one drill-down table.

    A ROLLUP: the grouping id tells a subtotal row from a real null city or branch.
    """
    g = sales.rollup("city", "branch").agg(
        F.grouping_id().alias("_level"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("total_revenue").alias("_rev"),
    )
    level = (
        F.when(F.col("_level") == 0, "branch").when(F.col("_level") == 1, "city").otherwise("total")
    )
    return g.select(
        level.alias("level"),
        "city",
        "branch",
        "transaction_count",
        round_half_up(F.col("_rev")).alias("total_revenue"),
    ).orderBy(F.col("_level").desc(), asc("city"), asc("branch"))


def hourly_demand_profile(sales: DataFrame) -> DataFrame:
    """Transactions, units and revenue per hour of the day."""
    g = sales.groupBy(hour_of(F.col("time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("quantity").alias("total_units"),
        F.sum("total_revenue").alias("_rev"),
    )
    return g.select(
        "hour",
        F.col("_n").alias("transaction_count"),
        "total_units",
        round_half_up(F.col("_rev")).alias("total_revenue"),
        mean_half_up(F.col("_rev"), F.col("_n")).alias("avg_transaction_value"),
    ).orderBy(asc("hour"))


def weekday_by_time_of_day(sales: DataFrame) -> DataFrame:
    """Transactions and revenue per weekday and time-of-day band: the staffing grid."""
    g = sales.groupBy(
        weekday_name(F.col("date")).alias("day_of_week"),
        time_of_day(hour_of(F.col("time"))).alias("time_of_day"),
        F.dayofweek("date").alias("_day"),
    ).agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("total_revenue").alias("_rev"))
    return (
        g.orderBy(asc("_day"), asc("time_of_day"))
        .select(
            "day_of_week",
            "time_of_day",
            "transaction_count",
            round_half_up(F.col("_rev")).alias("total_revenue"),
        )
    )


def payment_method_by_branch(sales: DataFrame) -> DataFrame:
    """Payment mix within each branch: transactions, share of the branch and average."""
    g = sales.groupBy("branch", "payment_method").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_revenue").alias("_rev")
    )
    branch_n = F.sum("_n").over(Window.partitionBy("branch"))
    return g.select(
        "branch",
        "payment_method",
        F.col("_n").alias("transaction_count"),
        ratio_half_up(F.col("_n"), branch_n, 100).alias("pct_of_branch_transactions"),
        mean_half_up(F.col("_rev"), F.col("_n")).alias("avg_transaction_value"),
    ).orderBy(asc("branch"), F.col("transaction_count").desc(), asc("payment_method"))


def category_weekday_mix(sales: DataFrame) -> DataFrame:
    """Each weekday's revenue split across categories, with each category's share.

    Shows which categories carry which days, for day-specific staffing and
    promotions. Sales without a date form their own null weekday.
    """
    g = sales.groupBy(
        weekday_name(F.col("date")).alias("day_of_week"),
        F.dayofweek("date").alias("_day"),
        "category",
    ).agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("total_revenue").alias("_rev"))
    day_rev = F.sum("_rev").over(Window.partitionBy("_day"))
    return (
        g.select("*", ratio_half_up(F.col("_rev"), day_rev, 100).alias("share_pct"))
        .orderBy(asc("_day"), desc("_rev"), asc("category"))
        .select(
            "day_of_week",
            "category",
            "transaction_count",
            round_half_up(F.col("_rev")).alias("total_revenue"),
            "share_pct",
        )
    )


def multi_line_baskets(sales: DataFrame) -> DataFrame:
    """Invoices whose basket holds more than one distinct line: size, units, value.

    A basket is an invoice at one branch on one sale day. Repeated copies of the
    same line (exact copies and re-sends) count once here, so a re-sent single line
    is not mistaken for a basket. Both steps are aggregates, reduced map-side.
    """
    line = [
        "invoice_id", "branch", "city", "category", "unit_price", "quantity", "date",
        "time", "payment_method", "rating", "profit_margin", "total_revenue",
    ]
    lines = sales.select(*line).distinct()
    g = lines.groupBy("invoice_id", "branch", F.col("date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("total_revenue").alias("_value"),
        F.count_distinct("category").alias("categories"),
    )
    return (
        g.where(F.col("lines") >= 2)
        .select(
            "invoice_id",
            "branch",
            "sale_date",
            "lines",
            "units",
            round_half_up(F.col("_value")).alias("basket_value"),
            "categories",
        )
        .orderBy(desc("basket_value"), "invoice_id", asc("branch"), asc("sale_date"))
    )


def category_price_trend(sales: DataFrame) -> DataFrame:
    """Per category and month: average shelf price and realised revenue per unit.

    The pricing view: `avg_unit_price` is the plain mean of prices over rows;
    `revenue_per_unit` weighs by units sold (revenue sum over units sum, null when
    units sum to zero), so a gap between them shows where volume sells cheap or dear.
    """
    g = sales.groupBy("category", _month()).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("quantity").alias("total_units_sold"),
        F.sum("unit_price").alias("_ps"),
        F.count("unit_price").alias("_pn"),
        F.sum("total_revenue").alias("_rev"),
    )
    return g.select(
        "category",
        "sales_month",
        "transaction_count",
        "total_units_sold",
        mean_half_up(F.col("_ps"), F.col("_pn")).alias("avg_unit_price"),
        ratio_half_up(F.col("_rev"), F.col("total_units_sold")).alias("revenue_per_unit"),
    ).orderBy(asc("category"), asc("sales_month"))
