"""One entry point per published dataset: each takes (spark, data_dir) and returns it.

`data_dir` is a folder holding the raw tables as Parquet (`receipt_export`,
`partner_export`, `branch_roster`). The entry points read whole tables and
return lazy DataFrames; jobs with side effects write under the session's output
folder (see `storepulse.plans.locations`).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import (
    breakdowns,
    cleaning,
    measures,
    members,
    planning,
    quality,
    reports,
    roster,
    statistics,
)
from storepulse.plans import conformed, jobs, locations
from storepulse.schema import FACT_LANDING_TYPES, FACT_TYPES, FACT_WITH_LANDING_COLUMNS
from storepulse.sources import sinks, tables
from storepulse.streaming import receipts as streams

FACT_WITH_LANDING_DDL = ", ".join(f"{n} {t}" for n, t in FACT_TYPES + FACT_LANDING_TYPES)


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned sales rows of the data folder's receipt export."""
    return cleaning.clean_receipts(tables.read_table(spark, data_dir, tables.RECEIPT_EXPORT))


# ----------------------------------------------------------------------------
# Raw scan and cleaning steps
# ----------------------------------------------------------------------------


def read_receipt_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export, every field as text, missing-value markers as nulls."""
    return tables.read_receipt_export(spark, data_dir)


def parse_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """invoice_id, the raw price text and its decimal value (null when missing)."""
    return cleaning.parse_unit_price(tables.read_table(spark, data_dir, tables.RECEIPT_EXPORT))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows whose price and quantity are both present; nothing is imputed."""
    return cleaning.drop_incomplete_rows(tables.read_table(spark, data_dir, tables.RECEIPT_EXPORT))


def parse_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """invoice_id, the raw date text and the parsed sale date of kept rows."""
    raw = tables.read_table(spark, data_dir, tables.RECEIPT_EXPORT)
    return cleaning.parse_sale_dates(cleaning.drop_incomplete_rows(raw))


def add_revenue_and_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned row's price, quantity, margin and exact revenue and profit."""
    return sales(spark, data_dir).select(
        "invoice_id", "unit_price", "quantity", "profit_margin", "total_revenue", "profit"
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows read, kept and dropped by the cleaning step (zeros when empty)."""
    return cleaning.cleaning_audit(tables.read_table(spark, data_dir, tables.RECEIPT_EXPORT))


def conform_partner_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename another retailer's columns to the raw export layout, keeping extra columns."""
    return cleaning.conform_partner_columns(tables.read_partner_export(spark, data_dir))


def clean_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's rows cleaned into typed sales rows."""
    return sales(spark, data_dir)


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dropped rows, with the reason, to the quarantine table; return it."""
    rejected = cleaning.quarantine_rejected_rows(
        tables.read_table(spark, data_dir, tables.RECEIPT_EXPORT)
    )
    return sinks.write_table(rejected, _out(spark, "quarantine", "rejected"), "sales_quarantine")


def column_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the raw export: real nulls, missing markers and present values."""
    return cleaning.column_missing_profile(
        tables.read_table(spark, data_dir, tables.RECEIPT_EXPORT)
    )


# ----------------------------------------------------------------------------
# Core and customer reports
# ----------------------------------------------------------------------------


def top_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold, transactions and revenue per category, most units first."""
    return reports.top_selling_products(sales(spark, data_dir))


def highest_revenue_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, plain average unit price and revenue rank per category."""
    return reports.highest_revenue_categories(sales(spark, data_dir))


def branch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, revenue, profit, basket value and rating per branch and city."""
    return reports.branch_performance(sales(spark, data_dir))


def high_revenue_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cities with the most revenue, with distinct branches and revenue per branch."""
    return reports.high_revenue_cities(sales(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, transactions and average transaction value per calendar month."""
    return reports.monthly_revenue_trend(sales(spark, data_dir))


def category_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit and margin per category, a ratio of sums; best margin first."""
    return reports.category_profitability(sales(spark, data_dir))


def payment_method_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, share of all transactions and average value per payment method."""
    return reports.payment_method_trends(sales(spark, data_dir))


def day_of_week_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, revenue and average value per weekday, null first, then Sunday on."""
    return reports.day_of_week_pattern(sales(spark, data_dir))


def branch_rank_within_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each branch's profit and its profit rank among the branches of its city."""
    return reports.branch_rank_within_city(sales(spark, data_dir))


def underperforming_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch and city pairs whose rounded revenue is below the network mean."""
    return reports.underperforming_branches(sales(spark, data_dir))


def branch_rating_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-rated branch and city pairs with enough transactions."""
    return reports.branch_rating_leaders(sales(spark, data_dir))


def underperforming_branches_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every branch and city pair below the network mean revenue, with no row limit."""
    return reports.underperforming_branches(sales(spark, data_dir), limit=None)


def time_of_day_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, average value and rating per time-of-day band, for staffing."""
    return reports.time_of_day_pattern(sales(spark, data_dir))


def rating_vs_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, basket value and items per basket per customer-rating tier."""
    return reports.rating_vs_spend(sales(spark, data_dir))


def category_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and revenue per payment method and category, in long form."""
    return reports.category_by_payment_method(sales(spark, data_dir))


def lowest_rated_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest-rated branch and city pairs with enough transactions."""
    return reports.lowest_rated_branches(sales(spark, data_dir))


# ----------------------------------------------------------------------------
# Breakdowns
# ----------------------------------------------------------------------------


def branch_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch, city and month: transactions, revenue, profit and average rating."""
    return breakdowns.branch_monthly_scorecard(sales(spark, data_dir))


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and month: units, transactions and revenue (seasonality view)."""
    return breakdowns.category_monthly_trend(sales(spark, data_dir))


def city_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and month: transactions, trading branches and revenue."""
    return breakdowns.city_monthly_trend(sales(spark, data_dir))


def branch_month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each branch's monthly revenue against its previous trading month."""
    return breakdowns.branch_month_over_month_growth(sales(spark, data_dir))


def branch_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each branch's revenue per category and the category's share of the branch."""
    return breakdowns.branch_category_mix(sales(spark, data_dir))


def price_band_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and average price per category and unit-price band."""
    return breakdowns.price_band_demand(sales(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and revenue per category and quantity: the basket size histogram."""
    return breakdowns.basket_size_distribution(sales(spark, data_dir))


def city_branch_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per city and branch, per city and in total, in one drill-down table."""
    return breakdowns.city_branch_revenue_rollup(sales(spark, data_dir))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, units and revenue per hour of the day."""
    return breakdowns.hourly_demand_profile(sales(spark, data_dir))


def weekday_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and revenue per weekday and time-of-day band: the staffing grid."""
    return breakdowns.weekday_by_time_of_day(sales(spark, data_dir))


def category_weekday_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekday's revenue split across categories, with each category's share."""
    return breakdowns.category_weekday_mix(sales(spark, data_dir))


def category_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and month: average shelf price and realised revenue per unit."""
    return breakdowns.category_price_trend(sales(spark, data_dir))


def multi_line_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose basket holds more than one distinct line: size, units, value."""
    return breakdowns.multi_line_baskets(sales(spark, data_dir))


def payment_method_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment mix within each branch: transactions, share of the branch and average."""
    return breakdowns.payment_method_by_branch(sales(spark, data_dir))


# ----------------------------------------------------------------------------
# Roster, partner and data-quality views
# ----------------------------------------------------------------------------


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit, ratings and branch counts per sales region."""
    return roster.region_performance(sales(spark, data_dir), tables.read_branch_roster(spark, data_dir))


def revenue_per_floor_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per square metre of each registered branch with sales."""
    return roster.revenue_per_floor_area(
        sales(spark, data_dir), tables.read_branch_roster(spark, data_dir)
    )


def branch_city_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered branches whose receipts name another city, with row counts."""
    return roster.branch_city_conflicts(
        tables.read_table(spark, data_dir, tables.RECEIPT_EXPORT), tables.read_branch_roster(spark, data_dir)
    )


def unregistered_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch codes in the sales that are not registered, with rows and revenue at stake."""
    return roster.unregistered_branches(
        sales(spark, data_dir), tables.read_branch_roster(spark, data_dir)
    )


def sales_after_branch_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales booked on registered branches after their closing date."""
    return roster.sales_after_branch_closure(
        sales(spark, data_dir), tables.read_branch_roster(spark, data_dir)
    )


def branch_cohort_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per branch opening-year cohort and sale year, with year-over-year growth."""
    return roster.branch_cohort_performance(
        sales(spark, data_dir), tables.read_branch_roster(spark, data_dir)
    )


def partner_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partner retailer's cleaned rows in the standard layout."""
    return cleaning.clean_partner_export(tables.read_partner_export(spark, data_dir))


def partner_branch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The branch report over the partner retailer's cleaned rows alone."""
    return reports.branch_performance(partner_sales(spark, data_dir))


def combined_retailer_branch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch performance over both retailers' cleaned rows, labelled by source."""
    return roster.combined_retailer_branch_performance(
        sales(spark, data_dir), partner_sales(spark, data_dir)
    )


def duplicate_receipt_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose content (invoice_id to profit_margin) occurs more than once."""
    return quality.duplicate_receipt_rows(tables.read_table(spark, data_dir, tables.RECEIPT_EXPORT))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rows land, per sale month: on time, up to a week late, later."""
    return quality.late_arrival_profile(sales(spark, data_dir))


# ----------------------------------------------------------------------------
# One spelling per label, and what builds on it
# ----------------------------------------------------------------------------


def conform_sales_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned rows with one spelling for each branch, city, category and payment method."""
    return conformed.conformed_sales(sales(spark, data_dir).select(*FACT_WITH_LANDING_COLUMNS))


def publish_sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fact table and branch, category, payment and date dimensions; return the facts with their members."""
    rows, roster = conform_sales_labels(spark, data_dir), tables.read_branch_roster(spark, data_dir)
    return conformed.publish_star_schema(rows, roster, _out(spark, "star_schema"))


def inventory_reorder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safety stock and reorder point per branch and category."""
    return planning.inventory_reorder_plan(conform_sales_labels(spark, data_dir))


def staffing_by_open_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per opening hour for each branch and time of day."""
    hours = tables.read_table(spark, data_dir, tables.BRANCH_HOURS)
    return planning.staffing_by_open_hours(conform_sales_labels(spark, data_dir), hours)


def revenue_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's revenue change within a year, split into volume, mix and price."""
    return planning.revenue_change_bridge(conform_sales_labels(spark, data_dir))


def monthly_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's revenue grew as late receipts landed."""
    return planning.monthly_revenue_restatements(sales(spark, data_dir))


# ----------------------------------------------------------------------------
# Loyalty members
# ----------------------------------------------------------------------------


def member_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's scores for how recently, how often and for how much they buy."""
    totals = members.member_totals(sales(spark, data_dir), tables.read_table(spark, data_dir, tables.LOYALTY_SCANS))
    return members.member_value_scores(locations.stored(totals))


def member_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many members of each month's newcomers buy again in later months."""
    return members.member_retention_cohorts(sales(spark, data_dir), tables.read_table(spark, data_dir, tables.LOYALTY_SCANS))


def member_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categories the same members buy, against what chance would give."""
    scans = tables.read_table(spark, data_dir, tables.LOYALTY_SCANS)
    return members.member_category_affinity(conform_sales_labels(spark, data_dir), scans)


# ----------------------------------------------------------------------------
# Dashboard measures
# ----------------------------------------------------------------------------


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue, total profit, average rating and distinct branch count."""
    return measures.executive_kpis(sales(spark, data_dir))


def total_network_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the branch report's rounded revenues (may differ from the exact total)."""
    return measures.total_network_revenue(reports.branch_performance(sales(spark, data_dir)))


def revenue_gap_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed gap of the listed branches over their mean network average, to 4 places."""
    return measures.revenue_gap_ratio(reports.underperforming_branches(sales(spark, data_dir)))


def weighted_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction-weighted mean of the branch report's rounded ratings."""
    return measures.weighted_avg_rating(reports.branch_performance(sales(spark, data_dir)))


def volume_vs_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold beside profit margin per category, with a rank for each."""
    return measures.volume_vs_margin(sales(spark, data_dir))


def rating_spend_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent more a high-rating basket is worth than a low-rating one."""
    return measures.rating_spend_uplift(reports.rating_vs_spend(sales(spark, data_dir)))


def key_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline rows of a run: leading rows of several reports in one long table."""
    s = sales(spark, data_dir)
    suites = {**reports.CORE_REPORTS, **reports.CUSTOMER_REPORTS}
    return measures.key_insights({name: fn(s) for name, fn in suites.items()})


# ----------------------------------------------------------------------------
# Sketches and models
# ----------------------------------------------------------------------------


def approx_distinct_invoices_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct invoices and exact rows per sale month."""
    return statistics.approx_distinct_invoices_by_month(sales(spark, data_dir))


def basket_value_quantiles_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of transaction value per branch."""
    return statistics.basket_value_quantiles_by_branch(sales(spark, data_dir))


def rating_spend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of transaction value on rating, with R squared."""
    return statistics.rating_spend_regression(sales(spark, data_dir))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units and revenue per category for the next months."""
    return statistics.category_demand_forecast(sales(spark, data_dir))


def branch_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group branches into k segments by category mix and basket profile (k-means)."""
    totals = locations.stored(statistics.branch_category_totals(sales(spark, data_dir)))
    return statistics.branch_segments(conformed.conformed_sales(totals, columns=("category",)))


def branch_day_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch days whose revenue is more than three standard deviations from the branch's usual day."""
    return statistics.branch_day_revenue_anomalies(sales(spark, data_dir))


# ----------------------------------------------------------------------------
# Jobs with side effects: they write under the session's output folder
# ----------------------------------------------------------------------------


def _out(spark: SparkSession, *parts: str) -> str:
    """A location under the session's output folder. Each job below keeps to its own
    area, so jobs run side by side never write into each other's folders."""
    return "/".join([locations.output_root(spark), *parts])


def write_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the plain `sales_plain` table; return it read back."""
    clean = sales(spark, data_dir).select(*FACT_WITH_LANDING_COLUMNS)
    return sinks.write_table(clean, _out(spark, "sales_table", "sales"), "sales_plain")


def layout_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact table by month folders, clustered by branch; return it read back."""
    clean = sales(spark, data_dir).select(*FACT_WITH_LANDING_COLUMNS)
    return sinks.write_laid_out_table(clean, _out(spark, "layout", "sales"), "sales_laid_out")


def write_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned CSV copy; return it read back with the fact types."""
    path = _out(spark, "clean_csv", "sales")
    sinks.write_csv_folder(sales(spark, data_dir).select(*FACT_WITH_LANDING_COLUMNS), path)
    return sinks.read_csv_folder(spark, path, FACT_WITH_LANDING_DDL)


def _ingest(spark: SparkSession, data_dir: str, area: str, table_name: str | None) -> DataFrame:
    result = jobs.ingest_receipts(
        tables.read_table(spark, data_dir, tables.RECEIPT_EXPORT),
        _out(spark, area, "sales"),
        csv_path=_out(spark, area, "sales_csv"),
        table_name=table_name,
        audit_path=_out(spark, area, "audit"),
        quarantine_path=_out(spark, area, "quarantine"),
    )
    return result.table


def _fact_table(spark: SparkSession, data_dir: str, area: str) -> DataFrame:
    """The fact table alone, for jobs that only report on it."""
    raw = tables.read_table(spark, data_dir, tables.RECEIPT_EXPORT)
    return jobs.ingest_receipts(raw, _out(spark, area, "sales"), table_name=None).table


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and load the export as the `sales` table; return the table."""
    return _ingest(spark, data_dir, "ingest", jobs.SALES_TABLE)


def ingest_partner_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the partner export as the `partner_sales` table; return the table."""
    result = jobs.ingest_partner_export(
        tables.read_partner_export(spark, data_dir),
        _out(spark, "partner", "partner_sales"),
        audit_path=_out(spark, "partner", "audit"),
    )
    return result.table


def refresh_core_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten core sales reports, exported as <report_name>.csv."""
    fact = _fact_table(spark, data_dir, "core_reports")
    return jobs.refresh_core_reports(fact, _out(spark, "core_reports", "exports"))[1]


def refresh_customer_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four customer-trend reports, exported as <report_name>.csv."""
    fact = _fact_table(spark, data_dir, "customer_reports")
    return jobs.refresh_customer_reports(fact, _out(spark, "customer_reports", "exports"))[1]


def export_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both suites exported; one manifest row per file."""
    fact = _fact_table(spark, data_dir, "report_files")
    return jobs.export_report_files(fact, _out(spark, "report_files", "exports"))


def dashboard_measure_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each dashboard measure as a one-row <measure_name>.csv; return them all."""
    fact = _fact_table(spark, data_dir, "measures")
    return jobs.dashboard_measure_exports(fact, _out(spark, "measures", "exports"))


def run_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, both report suites with exports, then the key insights."""
    manifest, _ = jobs.run_full_refresh(
        tables.read_table(spark, data_dir, tables.RECEIPT_EXPORT),
        _out(spark, "full_refresh", "sales"),
        _out(spark, "full_refresh", "exports"),
        csv_path=_out(spark, "full_refresh", "sales_csv"),
        table_name=None,
    )
    return manifest


def resume_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the full refresh in the same folders: every output is replaced, so a run
    stopped at any point ends as one uninterrupted run would."""
    return run_full_refresh(spark, data_dir)


# Analyst question asked when no SQL text is given: revenue by category and tender.
DEFAULT_ADHOC_SQL = """
SELECT category, payment_method, COUNT(*) AS transactions,
       ROUND(SUM(total_revenue), 2) AS revenue
FROM sales
GROUP BY category, payment_method
ORDER BY revenue DESC NULLS LAST, category, payment_method
"""


def adhoc_sales_sql(spark: SparkSession, data_dir: str, text: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Run analyst SQL over the cleaned fact rows, visible as `sales`."""
    return jobs.run_sql(spark, sales(spark, data_dir), text)


# ----------------------------------------------------------------------------
# Streaming jobs: the export file is read as a stream until it is exhausted
# ----------------------------------------------------------------------------


def _stream_run(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, str, str]:
    """Raw stream over the export, one file or a folder of parts, with its sink and checkpoint folders.

    They belong to the export's location, so a later call goes on where the one before it ended,
    and takes only files that landed since. They lie side by side, as neither is of use alone.
    """
    table = tables.table_path(data_dir, tables.RECEIPT_EXPORT)
    if sinks.is_folder(spark, table):
        raw = streams.read_receipt_stream(spark, table)
    else:
        raw = streams.read_receipt_stream(spark, data_dir, file_glob=f"{tables.RECEIPT_EXPORT}.parquet")
    run = _out(spark, "streams", name, hashlib.sha256(table.encode()).hexdigest()[:16])
    return raw, f"{run}/sink", f"{run}/checkpoint"


def stream_ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export; append each batch's cleaned rows to a fact table; return the table."""
    raw, sink, checkpoint = _stream_run(spark, data_dir, "ingest_receipts")
    streams.start_ingest(raw, f"{sink}/fact", f"{sink}/audit", checkpoint).awaitTermination()
    return streams.read_ingested(spark, f"{sink}/fact")


def stream_daily_branch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export; on-time revenue per branch and sale day, each day closed after its limit."""
    raw, sink, checkpoint = _stream_run(spark, data_dir, "daily_branch_revenue")
    streams.start_daily_branch_revenue(raw, sink, checkpoint).awaitTermination()
    return streams.read_daily_branch_revenue(spark, sink)


def stream_late_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export; divert rows that land after their day's limit to a quarantine table."""
    raw, sink, checkpoint = _stream_run(spark, data_dir, "late_rows_quarantine")
    streams.start_late_rows_quarantine(raw, sink, checkpoint).awaitTermination()
    return streams.read_late_rows(spark, sink)


def stream_live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export; the headline figures as updated after the last batch."""
    raw, sink, checkpoint = _stream_run(spark, data_dir, "live_kpis")
    streams.start_live_kpis(raw, sink, checkpoint).awaitTermination()
    return streams.read_live_kpis(spark, sink)


def stream_drop_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export; keep the first arrival of each transaction line, drop re-sent copies."""
    raw, sink, checkpoint = _stream_run(spark, data_dir, "drop_resent_rows")
    streams.start_drop_resent_rows(raw, f"{sink}/kept", checkpoint).awaitTermination()
    return streams.read_kept_rows(spark, f"{sink}/kept")
