"""Views for planning stock, staff and prices, and for judging how final a month's figures are.

Every view first reduces sales rows to groups, such as a branch's day or a category's
month; all further steps work on those.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.labels import AFTERNOON, EVENING, MORNING, time_of_day
from storepulse.functions.numeric import ratio_half_up, round_half_up
from storepulse.functions.temporal import hour_of, sales_month
from storepulse.operators.reports import asc, scalar_of

#: Weeks of demand that count, weeks until ordered goods arrive, and standard deviations of demand to cover (95 % service).
DEMAND_WEEKS, LEAD_WEEKS, SERVICE_FACTOR = 52, 2, 1.645
#: Hours of the time-of-day bands.
BAND_HOURS = ((MORNING, 0, 12), (AFTERNOON, 12, 17), (EVENING, 17, 24))


def monthly_revenue_restatements(sales: DataFrame) -> DataFrame:
    """Per sale month and month of landing: revenue added, known by then, and its share of the final figure."""
    landed = F.date_format("received_at", "yyyy-MM").alias("landed_month")
    g = sales.groupBy(sales_month(F.col("date")).alias("sales_month"), landed).agg(F.count(F.lit(1)).alias("added_transactions"), F.sum("total_revenue").alias("added"))
    month = Window.partitionBy("sales_month")
    earlier = month.orderBy("landed_month").rowsBetween(Window.unboundedPreceding, -1)
    g = g.withColumns({"before": F.sum("added").over(earlier), "final": F.sum("added").over(month)})
    known = F.coalesce("before", F.lit(0)) + F.col("added")
    return g.select(
        "sales_month", "landed_month", "added_transactions",
        round_half_up(F.col("added")).alias("added_revenue"), round_half_up(known).alias("known_revenue"),
        ratio_half_up(F.col("added"), F.col("before"), 100).alias("change_pct"),
        ratio_half_up(known, F.col("final"), 100).alias("pct_of_final"),
    ).orderBy(asc("sales_month"), "landed_month")


def inventory_reorder_plan(
    sales: DataFrame, weeks: int = DEMAND_WEEKS, lead_weeks: int = LEAD_WEEKS, service_factor: float = SERVICE_FACTOR
) -> DataFrame:
    """Safety stock and reorder point per branch and category, from the demand of the last `weeks` weeks.

    The last week ends on the latest sale date of all rows. Returns lower a week's demand, a
    week without rows has none. Mean and sample deviation follow from the sums of demand and of its
    squares, so empty weeks need no rows. Groups without a row in these weeks are left out.
    """
    latest = scalar_of(sales.agg(F.max("date")))
    ago = F.floor(F.date_diff("_latest", "date") / 7)
    weekly = sales.withColumn("_latest", latest).withColumn("_week", ago).where(F.col("_week") < weeks)
    weekly = weekly.groupBy("branch", "category", "_week").agg(F.sum("quantity").cast("decimal(18,3)").alias("units"))
    g = weekly.groupBy("branch", "category").agg(F.sum("units").alias("s"), F.sum(F.col("units") * F.col("units")).alias("squares"))
    average = F.col("s").cast("double") / weeks
    # Exact up to the root, so that steady demand has a deviation of exactly 0.
    spread = (F.col("squares") * weeks - F.col("s").cast("decimal(18,3)") * F.col("s").cast("decimal(18,3)")).cast("double")
    g = g.select("branch", "category", average.alias("avg_weekly_units"), F.sqrt(spread / (weeks * (weeks - 1))).alias("stddev_weekly_units"))
    g = g.withColumn("safety_stock", service_factor * F.col("stddev_weekly_units") * lead_weeks**0.5)
    return g.withColumn("reorder_point", F.col("avg_weekly_units") * lead_weeks + F.col("safety_stock")).orderBy(asc("branch"), asc("category"))


def staffing_by_open_hours(sales: DataFrame, hours: DataFrame) -> DataFrame:
    """Per branch with listed hours and time of day: sales, the hours it was open on its sale dates, and sales per such hour.

    Sales outside the opening hours count too. Three rows for each branch with dated sales,
    also for a band without any. A day with a missing hour, or closing before it opens, adds no hours.
    """
    band = time_of_day(hour_of(F.col("time")))
    measures = {f"{m}{i}": agg(F.when(band == label, c)) for i, (label, _, _) in enumerate(BAND_HOURS) for m, agg, c in (("n", F.count, F.lit(1)), ("r", F.sum, F.col("total_revenue")))}
    days = sales.where("date is not null and branch is not null").groupBy("branch", "date").agg(*[v.alias(k) for k, v in measures.items()])
    days = days.join(hours.select("branch", "opens", "closes", "sunday_opens", "sunday_closes"), "branch")
    sunday = F.dayofweek("date") == 1
    opens, closes = F.when(sunday, F.col("sunday_opens")).otherwise(F.col("opens")), F.when(sunday, F.col("sunday_closes")).otherwise(F.col("closes"))

    def open_hours(first: int, end: int) -> Column:
        shared = F.least(closes, F.lit(end)) - F.greatest(opens, F.lit(first))
        return F.when(opens.isNotNull() & closes.isNotNull(), F.greatest(shared, F.lit(0))).otherwise(0).cast("long")

    bands = [
        F.struct(F.lit(label).alias("time_of_day"), F.sum(f"n{i}").alias("n"), F.coalesce(F.sum(f"r{i}"), F.lit(0)).alias("r"), F.sum(open_hours(first, end)).alias("h"))
        for i, (label, first, end) in enumerate(BAND_HOURS)
    ]
    return days.groupBy("branch").agg(F.array(*bands).alias("bands")).select("branch", F.inline("bands")).select(
        "branch", "time_of_day", F.col("n").alias("transaction_count"), round_half_up(F.col("r")).alias("total_revenue"), F.col("h").alias("open_hours"),
        ratio_half_up(F.col("n"), F.col("h"), scale=4).alias("transactions_per_open_hour"),
        ratio_half_up(F.col("r"), F.col("h"), scale=4).alias("revenue_per_open_hour"),
    ).orderBy("branch", "time_of_day")


def _rounded(value: Fraction) -> Decimal:
    """To two places, halves away from zero."""
    cents = (abs(value) * 200 + 1) // 2
    return Decimal(-cents if value < 0 else cents).scaleb(-2)


def _effects(r: pd.Series, q: pd.Series, all_q: pd.Series, r0: pd.Series, q0: pd.Series, all_q0: pd.Series) -> pd.DataFrame:
    """The three effects of each row; their products have more digits than Spark's decimals."""
    found = []
    for row in zip(r, q, all_q, r0, q0, all_q0, strict=True):
        r1, q1, a1, rp, qp, ap = map(Fraction, row)
        found.append((_rounded(rp * (a1 / ap - 1)), _rounded(rp / qp * (q1 - qp * a1 / ap)), _rounded(r1 - q1 * rp / qp)))
    return pd.DataFrame(found, columns=["volume_effect", "mix_effect", "price_effect"])


def revenue_change_bridge(sales: DataFrame) -> DataFrame:
    """Each category's revenue change against the same month a year earlier, split by cause.

    Volume is what the change of all units sold would have brought, mix what the category's
    changed share of them did, and price the rest. Categories and months without units a year
    earlier are left out. Only rows of a category and month, which are few, leave the JVM.
    """
    g = sales.where("date is not null").groupBy("category", F.trunc("date", "month").alias("month")).agg(F.sum("total_revenue").alias("r"), F.sum("quantity").alias("q"))
    g = g.withColumn("all_q", F.sum("q").over(Window.partitionBy("month")))
    before = g.select(F.col("category").alias("_category"), F.add_months("month", 12).alias("_month"), F.col("r").alias("r0"), F.col("q").alias("q0"), F.col("all_q").alias("all_q0"))
    both = g.join(before.where("q0 > 0 and all_q0 > 0"), F.col("category").eqNullSafe(F.col("_category")) & (F.col("month") == F.col("_month")))
    effects = F.pandas_udf(_effects, "volume_effect decimal(38,2), mix_effect decimal(38,2), price_effect decimal(38,2)")
    return both.withColumn("_e", effects("r", "q", "all_q", "r0", "q0", "all_q0")).select(
        "category", sales_month(F.col("month")).alias("sales_month"), round_half_up(F.col("r")).alias("total_revenue"),
        round_half_up(F.col("r0")).alias("previous_revenue"), round_half_up(F.col("r") - F.col("r0")).alias("revenue_change"), "_e.*",
    ).orderBy(asc("category"), "sales_month")
