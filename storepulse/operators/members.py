"""Loyalty members: how valuable they are, whether they return, and what they buy together.

A scan names the member of an invoice. Sales rows and scans meet on the invoice number, of
which no value is frequent; all else works on rows reduced to members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.numeric import ratio_half_up, round_half_up
from storepulse.operators.reports import scalar_of

#: Members are put into order in so many ranges of values, each by a task of its own.
VALUE_RANGES = 256


def member_sales(sales: DataFrame, scans: DataFrame) -> DataFrame:
    """Sales rows whose invoice has a loyalty scan, with `member_id`."""
    return sales.join(scans.select("invoice_id", "member_id"), "invoice_id")


def with_count_below(df: DataFrame, columns: dict[str, str], ranges: int = VALUE_RANGES) -> DataFrame:
    """Append, for each column of `columns`, how many rows have a strictly lower value, under the name it maps to.

    No task sorts all rows: values are cut into ranges at approximate quantiles, rows are
    ranked within their range, and the rows of all lower ranges are added. Values are never null.
    """
    probabilities = [i / ranges for i in range(1, ranges)]
    # percentile_approx takes numbers; any double that keeps the order will do to cut ranges.
    numbers = {c: F.unix_date(c).cast("double") if dict(df.dtypes)[c] == "date" else F.col(c).cast("double") for c in columns}
    cuts = scalar_of(df.agg(F.struct(*[F.percentile_approx(n, probabilities, 10 * ranges).alias(c) for c, n in numbers.items()])))

    def range_of(column: str) -> Column:
        return F.size(F.filter(F.array_distinct(F.col("_cuts")[column]), lambda cut: cut < numbers[column]))

    ranged = df.withColumn("_cuts", cuts).withColumns({f"_range_{c}": range_of(c) for c in columns}).drop("_cuts")
    out = ranged
    for column, name in columns.items():
        own = F.col(f"_range_{column}")
        sizes = ranged.groupBy(own.alias("range")).agg(F.count(F.lit(1)).alias("n")).agg(F.collect_list(F.struct("range", "n")))
        out = out.withColumn("_sizes", scalar_of(sizes))
        lower = F.aggregate(F.filter("_sizes", lambda s: s["range"] < own), F.lit(0).cast("long"), lambda total, s: total + s["n"])
        within = F.rank().over(Window.partitionBy(own).orderBy(column))
        out = out.withColumn(name, lower + within - 1)
    return out.drop("_sizes", *[f"_range_{c}" for c in columns])


def member_totals(sales: DataFrame, scans: DataFrame) -> DataFrame:
    """Per member: latest sale date, number of sale dates and exact revenue. Rows without a date are left out."""
    days = member_sales(sales.where("date is not null"), scans).groupBy("member_id", "date").agg(F.sum("total_revenue").alias("revenue"))
    return days.groupBy("member_id").agg(
        F.max("date").alias("last_purchase_date"), F.count(F.lit(1)).alias("purchase_days"), F.sum("revenue").alias("revenue")
    )


def member_value_scores(totals: DataFrame) -> DataFrame:
    """Scores from 1 (worst) to 5 for how recently, how often and for how much each member buys.

    `totals` has the rows of `member_totals`; it is read several times. A score is 1 plus
    the whole part of five times the share of members with a strictly lower value, so equal
    members get equal scores.
    """
    measures = {"last_purchase_date": "recency_score", "purchase_days": "frequency_score", "revenue": "value_score"}
    members = scalar_of(totals.agg(F.count(F.lit(1))))
    scored = with_count_below(totals, measures).withColumn("_members", members)
    score = {name: F.expr(f"cast(1 + (5 * {name}) div _members as int)") for name in measures.values()}
    return scored.withColumns(score).select(
        "member_id", "last_purchase_date", "purchase_days", round_half_up(F.col("revenue")).alias("total_revenue"), *measures.values()
    )


def member_retention_cohorts(sales: DataFrame, scans: DataFrame) -> DataFrame:
    """Per month of first purchase and months since then: how many of these members buy, and their revenue.

    A member is active in each calendar month with a sales row, returns included. Rows without a date are left out.
    """
    month = F.trunc("date", "month")
    active = member_sales(sales.where("date is not null"), scans).groupBy("member_id", month.alias("month")).agg(F.sum("total_revenue").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("member_id"))
    since = F.months_between("month", "first").cast("int").alias("months_since_first")
    cohorts = active.withColumn("first", first).groupBy("first", since).agg(F.count(F.lit(1)).alias("active_members"), F.sum("revenue").alias("revenue"))
    everyone = F.max(F.when(F.col("months_since_first") == 0, F.col("active_members"))).over(Window.partitionBy("first"))
    return cohorts.withColumn("cohort_members", everyone).select(
        F.date_format("first", "yyyy-MM").alias("first_month"), "months_since_first", "cohort_members", "active_members",
        ratio_half_up(F.col("active_members"), F.col("cohort_members"), 100).alias("retention_pct"),
        round_half_up(F.col("revenue")).alias("total_revenue"),
    ).orderBy("first_month", "months_since_first")


def member_category_affinity(sales: DataFrame, scans: DataFrame) -> DataFrame:
    """Per pair of categories: the members who buy both, and how much more often than by chance.

    Members are first counted by their set of categories, of which there are few, so sales
    are never joined with themselves. Rows without a category are left out.
    """
    bought = member_sales(sales.where("category is not null"), scans)
    sets = bought.groupBy("member_id").agg(F.sort_array(F.collect_set("category")).alias("own")).groupBy("own").agg(F.count(F.lit(1)).alias("n"))
    pairs = sets.select(F.posexplode("own").alias("i", "category_a"), "own", "n").select(
        "category_a", F.explode(F.expr("slice(own, i + 2, size(own))")).alias("category_b"), "n"
    )
    pairs = pairs.groupBy("category_a", "category_b").agg(F.sum("n").alias("members_both"))
    single = sets.select(F.explode("own").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("category").alias(f"category_{side}"), F.col("n").alias(f"members_{side}")), f"category_{side}")
    pairs = pairs.withColumn("_members", scalar_of(sets.agg(F.sum("n"))))
    wide = {name: F.col(column).cast("decimal(19,0)") for name, column in (("a", "members_a"), ("b", "members_b"), ("both", "members_both"), ("all", "_members"))}
    return pairs.select(
        "category_a", "category_b", "members_a", "members_b", "members_both",
        ratio_half_up(F.col("members_both"), F.col("members_a"), 100).alias("pct_of_a"),
        ratio_half_up(F.col("members_both"), F.col("members_b"), 100).alias("pct_of_b"),
        ratio_half_up(wide["both"] * wide["all"], wide["a"] * wide["b"], scale=4).alias("lift"),
    ).orderBy("category_a", "category_b")
