"""The core sales reports and the customer-trend reports over the sales fact table.

Each report takes the cleaned fact DataFrame and returns a lazy, fully ordered
DataFrame. The plan shape is the same everywhere: the fact rows are reduced by a
partial (map-side) hash aggregate before the only shuffle, so a hot branch or
category never lands whole in one task; ranks, shares and network averages are
then taken over the grouped rows, never over fact rows. Sums stay exact decimals
and are rounded half away from zero only at the end, and sorts always end in the
group keys, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.labels import rating_tier, time_of_day
from storepulse.functions.numeric import mean_half_up, ratio_half_up, round_half_up
from storepulse.functions.temporal import hour_of, sales_month, weekday_name, weekday_number

# Private names of exact aggregates, kept apart from the rounded output names.
_N = "_n"
_REV = "_rev"
_PROFIT = "_profit"
_RATING_SUM = "_rating_sum"
_RATING_N = "_rating_n"


def _n() -> Column:
    return F.count(F.lit(1)).alias(_N)


def _rev() -> Column:
    return F.sum("total_revenue").alias(_REV)


def _profit() -> Column:
    return F.sum("profit").alias(_PROFIT)


def _rating() -> list[Column]:
    return [F.sum("rating").alias(_RATING_SUM), F.count("rating").alias(_RATING_N)]


def asc(name: str) -> Column:
    """Ascending with nulls first."""
    return F.col(name).asc_nulls_first()


def desc(name: str) -> Column:
    """Descending with nulls last."""
    return F.col(name).desc_nulls_last()


def scalar_of(total: DataFrame) -> Column:
    """A one-row, one-column aggregate as a scalar value usable in expressions.

    Spark runs it once as a scalar subquery and hands the value to every task, so
    no join is planned; when the aggregate reads the same grouped rows as the outer
    query, adaptive execution reuses their shuffle instead of scanning twice.
    """
    return total.scalar()


RANK_SLICES = 64


def with_rank_desc_within(
    df: DataFrame, group: str, value: str, name: str, slices: int = RANK_SLICES
) -> DataFrame:
    """Append `rank() over (partition by group order by value desc nulls last)`.

    A plain window sorts each group in one task, so a group holding a large share
    of the rows would not split. Here each group's values are cut into up to
    `slices` value ranges at approximate quantiles (a mergeable sketch per group);
    equal values always fall in the same slice. A row's rank is its rank inside
    its (group, slice) plus the number of the group's rows in slices of larger
    values. Everything is deterministic, so recomputation gives the same ranks.
    """
    probs = [i / slices for i in range(1, slices)]
    cuts = df.groupBy(group).agg(
        F.percentile_approx(value, probs, 10 * slices).alias("_cuts")
    ).select(F.col(group).alias("_c_group"), "_cuts")
    with_cuts = df.join(cuts, F.col(group).eqNullSafe(F.col("_c_group"))).drop("_c_group")
    v = F.col(value)
    slice_of = F.when(v.isNull(), F.lit(slices)).otherwise(
        F.size(F.filter("_cuts", lambda c: c > v))
    )
    sliced = with_cuts.withColumn("_slice", slice_of).drop("_cuts")
    local = F.rank().over(Window.partitionBy(group, "_slice").orderBy(v.desc_nulls_last()))
    ranked = sliced.withColumn("_local", local)
    sizes = sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col(group).alias("_o_group"),
        F.col("_slice").alias("_o_slice"),
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
    )
    joined = ranked.join(
        offsets,
        F.col(group).eqNullSafe(F.col("_o_group")) & (F.col("_slice") == F.col("_o_slice")),
    )
    return joined.withColumn(name, (F.col("_before") + F.col("_local")).cast("int")).drop(
        "_slice", "_local", "_o_slice", "_o_group", "_before"
    )


# ----------------------------------------------------------------------------
# Core sales reports
# ----------------------------------------------------------------------------


def top_selling_products(sales: DataFrame) -> DataFrame:
    """Units sold, transactions and revenue per category, most units first."""
    g = sales.groupBy("category").agg(
        F.sum("quantity").alias("total_units_sold"), _n(), _rev()
    )
    return g.select(
        "category",
        "total_units_sold",
        F.col(_N).alias("transaction_count"),
        round_half_up(F.col(_REV)).alias("total_revenue"),
    ).orderBy(desc("total_units_sold"), asc("category"))


def highest_revenue_categories(sales: DataFrame) -> DataFrame:
    """Revenue, plain average unit price and revenue rank per category.

    The rank is taken on the unrounded sum (1, 1, 3 on ties). The window has no
    partition key, so it runs on one task; it sees one row per category label, a set
    that does not grow with the data.
    """
    g = sales.groupBy("category").agg(
        _rev(), F.sum("unit_price").alias("_price_sum"), F.count("unit_price").alias("_price_n")
    )
    ranked = g.withColumn("revenue_rank", F.rank().over(Window.orderBy(desc(_REV))))
    return ranked.select(
        "category",
        round_half_up(F.col(_REV)).alias("total_revenue"),
        mean_half_up(F.col("_price_sum"), F.col("_price_n")).alias("avg_unit_price"),
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
    ).orderBy(desc("total_revenue"), asc("category"))


def branch_totals(sales: DataFrame) -> DataFrame:
    """Exact per (branch, city) aggregates shared by the branch reports."""
    return sales.groupBy("branch", "city").agg(_n(), _rev(), _profit(), *_rating())


def branch_performance(sales: DataFrame) -> DataFrame:
    """Transactions, revenue, profit, basket value and rating per branch and city."""
    g = branch_totals(sales)
    return g.select(
        "branch",
        "city",
        F.col(_N).alias("transaction_count"),
        round_half_up(F.col(_REV)).alias("total_revenue"),
        round_half_up(F.col(_PROFIT)).alias("total_profit"),
        mean_half_up(F.col(_REV), F.col(_N)).alias("avg_basket_value"),
        mean_half_up(F.col(_RATING_SUM), F.col(_RATING_N)).alias("avg_customer_rating"),
    ).orderBy(desc("total_revenue"), asc("branch"), asc("city"))


def high_revenue_cities(sales: DataFrame, limit: int | None = 15) -> DataFrame:
    """The cities with the most revenue, with distinct branches and revenue per branch."""
    g = sales.groupBy("city").agg(F.count_distinct("branch").alias("branch_count"), _rev())
    top = g.orderBy(desc(_REV), asc("city"))
    if limit is not None:
        top = top.limit(limit)
    return top.select(
        "city",
        "branch_count",
        round_half_up(F.col(_REV)).alias("total_revenue"),
        ratio_half_up(F.col(_REV), F.col("branch_count")).alias("revenue_per_branch"),
    ).orderBy(desc("total_revenue"), asc("city"))


def monthly_revenue_trend(sales: DataFrame) -> DataFrame:
    """Revenue, transactions and average transaction value per calendar month."""
    g = sales.groupBy(sales_month(F.col("date")).alias("sales_month")).agg(_rev(), _n())
    return g.select(
        "sales_month",
        round_half_up(F.col(_REV)).alias("total_revenue"),
        F.col(_N).alias("transaction_count"),
        mean_half_up(F.col(_REV), F.col(_N)).alias("avg_transaction_value"),
    ).orderBy(asc("sales_month"))


def category_profitability(sales: DataFrame) -> DataFrame:
    """Revenue, profit and margin per category, a ratio of sums; best margin first.

    A row with a null margin adds revenue to the denominator only.
    """
    g = sales.groupBy("category").agg(_rev(), _profit())
    return g.select(
        "category",
        round_half_up(F.col(_REV)).alias("total_revenue"),
        round_half_up(F.col(_PROFIT)).alias("total_profit"),
        ratio_half_up(F.col(_PROFIT), F.col(_REV), 100).alias("profit_margin_pct"),
    ).orderBy(desc("profit_margin_pct"), asc("category"))


def payment_method_trends(sales: DataFrame) -> DataFrame:
    """Transactions, share of all transactions and average value per payment method."""
    g = sales.groupBy("payment_method").agg(_n(), _rev())
    all_rows = scalar_of(g.agg(F.sum(_N)))
    return g.select(
        "payment_method",
        F.col(_N).alias("transaction_count"),
        ratio_half_up(F.col(_N), all_rows, 100).alias("pct_of_all_transactions"),
        mean_half_up(F.col(_REV), F.col(_N)).alias("avg_transaction_value"),
    ).orderBy(desc("transaction_count"), asc("payment_method"))


def day_of_week_pattern(sales: DataFrame) -> DataFrame:
    """Transactions, revenue and average value per weekday, null first, then Sunday on."""
    g = sales.groupBy(
        weekday_name(F.col("date")).alias("day_of_week"),
        weekday_number(F.col("date")).alias("_day"),
    ).agg(_n(), _rev())
    return (
        g.orderBy(asc("_day"))
        .select(
            "day_of_week",
            F.col(_N).alias("transaction_count"),
            round_half_up(F.col(_REV)).alias("total_revenue"),
            mean_half_up(F.col(_REV), F.col(_N)).alias("avg_transaction_value"),
        )
    )


def branch_rank_within_city(sales: DataFrame) -> DataFrame:
    """Each branch's profit and its profit rank among the branches of its city.

    The rank is computed over branch-level rows without sorting a whole city in one
    task (see `with_rank_desc_within`), so a city with most of the branches still
    splits across tasks.
    """
    g = sales.groupBy("city", "branch").agg(_profit())
    ranked = with_rank_desc_within(g, "city", _PROFIT, "profit_rank_in_city")
    return ranked.select(
        "city",
        "branch",
        round_half_up(F.col(_PROFIT)).alias("total_profit"),
        "profit_rank_in_city",
    ).orderBy(asc("city"), F.col("profit_rank_in_city").asc(), asc("branch"))


def underperforming_branches(sales: DataFrame, limit: int | None = 15) -> DataFrame:
    """Branch and city pairs whose rounded revenue is below the network mean.

    t is the rounded revenue of a pair; the mean m = T / k over all k pairs is kept
    exact by comparing t * k < T, and the gap (t * k - T) / k is rounded only for
    output. Largest shortfall first, then branch and city; `limit=None` keeps all.
    """
    t = sales.groupBy("branch", "city").agg(round_half_up(F.sum("total_revenue")).alias("_t"))
    network = scalar_of(t.agg(F.struct(F.sum("_t").alias("total"), F.count(F.lit(1)).alias("k"))))
    joined = t.select("*", network["total"].alias("_total"), network["k"].alias("_k"))
    below = joined.where(F.col("_t") * F.col("_k") < F.col("_total"))
    ordered = below.orderBy(F.col("_t").asc(), asc("branch"), asc("city"))
    if limit is not None:
        ordered = ordered.limit(limit)
    gap = F.col("_t") * F.col("_k") - F.col("_total")
    return ordered.select(
        "branch",
        "city",
        F.col("_t").alias("total_revenue"),
        ratio_half_up(F.col("_total"), F.col("_k")).alias("network_avg_revenue"),
        ratio_half_up(gap, F.col("_k")).alias("revenue_gap_vs_avg"),
    ).orderBy(F.col("total_revenue").asc(), asc("branch"), asc("city"))


# ----------------------------------------------------------------------------
# Customer-trend reports
# ----------------------------------------------------------------------------


def time_of_day_pattern(sales: DataFrame, null_label: str | None = None) -> DataFrame:
    """Transactions, average value and rating per time-of-day band, for staffing.

    Sales without a readable clock time count as evening unless `null_label` gives
    them their own band.
    """
    band = time_of_day(hour_of(F.col("time")), null_label)
    g = sales.groupBy(band.alias("time_of_day")).agg(
        _n(), _rev(), *_rating()
    )
    return g.select(
        "time_of_day",
        F.col(_N).alias("transaction_count"),
        mean_half_up(F.col(_REV), F.col(_N)).alias("avg_transaction_value"),
        mean_half_up(F.col(_RATING_SUM), F.col(_RATING_N)).alias("avg_rating"),
    ).orderBy(asc("time_of_day"))


def rating_vs_spend(sales: DataFrame, null_label: str | None = None) -> DataFrame:
    """Transactions, basket value and items per basket per customer-rating tier.

    Unrated sales count in the high tier unless `null_label` gives them their own.
    """
    g = sales.groupBy(rating_tier(F.col("rating"), null_label).alias("rating_tier")).agg(
        _n(), _rev(), F.sum("quantity").alias("_units")
    )
    return g.select(
        "rating_tier",
        F.col(_N).alias("transaction_count"),
        mean_half_up(F.col(_REV), F.col(_N)).alias("avg_transaction_value"),
        mean_half_up(F.col("_units"), F.col(_N)).alias("avg_items_per_basket"),
    ).orderBy(asc("rating_tier"))


def category_by_payment_method(sales: DataFrame) -> DataFrame:
    """Transactions and revenue per payment method and category, in long form."""
    g = sales.groupBy("payment_method", "category").agg(_n(), _rev())
    return g.select(
        "payment_method",
        "category",
        F.col(_N).alias("transaction_count"),
        round_half_up(F.col(_REV)).alias("total_revenue"),
    ).orderBy(asc("payment_method"), desc("total_revenue"), asc("category"))


def lowest_rated_branches(
    sales: DataFrame, min_transactions: int = 30, limit: int | None = 10
) -> DataFrame:
    """The lowest-rated branch and city pairs with enough transactions.

    Unrated rows count as transactions; a pair with no ratings has a null average
    and sorts first.
    """
    g = sales.groupBy("branch", "city").agg(_n(), *_rating())
    out = (
        g.where(F.col(_N) >= min_transactions)
        .select(
            "branch",
            "city",
            F.col(_N).alias("transaction_count"),
            mean_half_up(F.col(_RATING_SUM), F.col(_RATING_N)).alias("avg_rating"),
        )
        .orderBy(asc("avg_rating"), asc("branch"), asc("city"))
    )
    return out.limit(limit) if limit is not None else out


def branch_rating_leaders(
    sales: DataFrame, min_transactions: int = 30, limit: int | None = 10
) -> DataFrame:
    """The highest-rated branch and city pairs with enough transactions.

    The counterpart of `lowest_rated_branches`: unrated rows count as transactions,
    pairs without any rating are left out (they cannot lead), best first.
    """
    g = sales.groupBy("branch", "city").agg(_n(), *_rating())
    out = (
        g.where((F.col(_N) >= min_transactions) & (F.col(_RATING_N) > 0))
        .select(
            "branch",
            "city",
            F.col(_N).alias("transaction_count"),
            mean_half_up(F.col(_RATING_SUM), F.col(_RATING_N)).alias("avg_rating"),
        )
        .orderBy(desc("avg_rating"), asc("branch"), asc("city"))
    )
    return out.limit(limit) if limit is not None else out


CORE_REPORTS = {
    "top_selling_products": top_selling_products,
    "highest_revenue_categories": highest_revenue_categories,
    "branch_performance": branch_performance,
    "high_revenue_cities": high_revenue_cities,
    "monthly_revenue_trend": monthly_revenue_trend,
    "category_profitability": category_profitability,
    "payment_method_trends": payment_method_trends,
    "day_of_week_pattern": day_of_week_pattern,
    "branch_rank_within_city": branch_rank_within_city,
    "underperforming_branches": underperforming_branches,
}

CUSTOMER_REPORTS = {
    "time_of_day_pattern": time_of_day_pattern,
    "rating_vs_spend": rating_vs_spend,
    "category_by_payment_method": category_by_payment_method,
    "lowest_rated_branches": lowest_rated_branches,
}
