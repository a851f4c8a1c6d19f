"""The batch jobs: ingest an export, refresh the report suites, export, full refresh.

Each job is idempotent: it replaces its table and files, so rerunning it after a
stop or a failure leaves exactly what one uninterrupted run leaves. Report
exports read the written fact table, so every export reflects the same ingest and
the cleaning lineage is cut at the table.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.missing import is_missing, null_if_missing
from storepulse.functions.temporal import SALE_DATE_FORMAT, parse_sale_date, sales_month
from storepulse.operators import cleaning, measures, reports
from storepulse.plans.locations import checkpoint_root, new_run_dir
from storepulse.schema import FACT_WITH_LANDING_COLUMNS
from storepulse.sources import sinks

log = logging.getLogger("storepulse")

SALES_TABLE = "sales"
PARTNER_SALES_TABLE = "partner_sales"


@dataclass(frozen=True)
class CleaningCounts:
    """Rows read, kept and dropped by one cleaning run."""

    rows_read: int
    rows_kept: int
    rows_dropped: int

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.rows_read, self.rows_kept, self.rows_dropped)],
            "rows_read bigint, rows_kept bigint, rows_dropped bigint",
        )


def validate_and_count(raw: DataFrame, on_error: str = "raise") -> tuple[CleaningCounts, Row]:
    """One pass over the raw rows: audit counts, a check of every kept value and what the table's layout needs to know.

    Runs before anything is replaced, so a present unparsable date or number on a
    kept row fails the job while the previous table stays in place. Only the
    checked columns are scanned. With `on_error="drop"` such rows are counted as
    dropped instead.
    """
    dropped = is_missing(F.col("unit_price")) | is_missing(F.col("quantity"))
    kept = ~dropped

    def bad_number(column: str, type_name: str, strip_dollar: bool = False):
        text = null_if_missing(F.col(column))
        if strip_dollar:
            text = F.replace(text, F.lit("$"), F.lit(""))
        return kept & text.isNotNull() & text.try_cast(type_name).isNull()

    date_text = null_if_missing(F.col("date"))
    bad_date = kept & date_text.isNotNull() & F.try_to_date(date_text, SALE_DATE_FORMAT).isNull()
    kept_text = {c: F.when(kept, null_if_missing(F.col(c))) for c in ("date", "category", "payment_method")}
    month = sales_month(parse_sale_date(kept_text["date"], strict=False))
    row = raw.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(dropped).alias("dropped"),
        F.count_if(bad_date).alias("bad_date"),
        F.count_if(bad_number("unit_price", cleaning.PRICE_TYPE, True)).alias("bad_price"),
        F.count_if(bad_number("quantity", cleaning.QUANTITY_TYPE)).alias("bad_quantity"),
        F.count_if(bad_number("rating", cleaning.RATING_TYPE)).alias("bad_rating"),
        F.count_if(bad_number("profit_margin", cleaning.MARGIN_TYPE)).alias("bad_margin"),
        (F.count_if(kept & cleaning.malformed(raw)) if on_error == "drop" else F.lit(0)).alias("malformed"),
        sinks.layout_profile(month, kept_text["category"], kept_text["payment_method"]).alias("profile"),
    ).first()
    bad = {k: row[k] for k in ("bad_date", "bad_price", "bad_quantity", "bad_rating", "bad_margin")}
    if on_error == "drop":
        dropped = row["dropped"] + row["malformed"]
    elif any(bad.values()):
        raise ValueError(f"kept rows hold unparsable values: {bad}")
    else:
        dropped = row["dropped"]
    counts = CleaningCounts(row["read"], row["read"] - dropped, dropped)
    log.info(
        "cleaned: %d rows read, %d kept, %d dropped for missing price or quantity",
        counts.rows_read,
        counts.rows_kept,
        counts.rows_dropped,
    )
    return counts, row["profile"]


@dataclass(frozen=True)
class IngestResult:
    table: DataFrame
    counts: CleaningCounts


def ingest_receipts(
    raw: DataFrame,
    table_path: str,
    csv_path: str | None = None,
    table_name: str | None = SALES_TABLE,
    audit_path: str | None = None,
    quarantine_path: str | None = None,
    on_error: str = "raise",
) -> IngestResult:
    """Clean the raw export and replace the sales fact table (laid out for skipping).

    Writes the cleaned CSV copy from the stored table and, if asked, a one-row audit
    of rows read, kept and dropped and a quarantine table of the dropped rows with
    the reason, beside the fact table.
    """
    spark = raw.sparkSession
    counts, profile = validate_and_count(raw, on_error)
    clean = cleaning.clean_receipts(raw, on_error=on_error).select(*FACT_WITH_LANDING_COLUMNS)
    table = sinks.write_laid_out_table(clean, table_path, table_name, profile)
    if quarantine_path:
        sinks.write_table(cleaning.quarantine_rejected_rows(raw, on_error), quarantine_path)
    if csv_path:
        sinks.write_csv_folder(table, csv_path)
    if audit_path:
        counts.as_frame(spark).coalesce(1).write.mode("overwrite").parquet(audit_path)
    return IngestResult(table, counts)


def ingest_partner_export(
    partner: DataFrame,
    table_path: str,
    table_name: str | None = PARTNER_SALES_TABLE,
    audit_path: str | None = None,
    on_error: str = "raise",
) -> IngestResult:
    """Map the partner export onto the standard layout, clean it and replace its table.

    Validation runs before the table is replaced, as for the own export; the counts
    of rows read, kept and dropped are logged and, if asked, written as an audit row.
    """
    conformed = cleaning.conform_partner_columns(partner)
    counts, _ = validate_and_count(conformed, on_error)
    clean = cleaning.clean_receipts(conformed, on_error=on_error)
    table = sinks.write_table(clean, table_path, table_name)
    if audit_path:
        counts.as_frame(partner.sparkSession).coalesce(1).write.mode("overwrite").parquet(audit_path)
    return IngestResult(table, counts)


def run_reports(
    sales: DataFrame, suite: dict, export_dir: str | None = None, parallelism: int = 4
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Run a report suite over the fact table; export each report if asked.

    Returns the reports and a manifest (report_name, row_count) in suite order. A
    failing report fails the run.
    """
    spark = sales.sparkSession
    results = {name: fn(sales) for name, fn in suite.items()}
    staging_root = new_run_dir(checkpoint_root(spark) + "/staging", "export")

    def run(name: str) -> int:
        df = results[name]
        if export_dir:
            return sinks.export_single_csv(
                df, f"{export_dir.rstrip('/')}/{name}.csv", f"{staging_root}/{name}"
            )
        return df.count()

    # Report jobs are independent: submitting them together lets the scheduler fill
    # the cluster while one report's final single-task write runs.
    with ThreadPoolExecutor(max_workers=min(parallelism, len(results)) or 1) as pool:
        counts = list(pool.map(run, results))
    manifest = list(zip(results, counts))
    for name, rows in manifest:
        log.info("report %s exported, row count %d", name, rows)
    sinks.remove_run_dir(spark, staging_root)
    return results, spark.createDataFrame(manifest, "report_name string, row_count bigint")


def refresh_core_reports(sales: DataFrame, export_dir: str | None = None):
    """The ten core sales reports, exported as <report_name>.csv."""
    return run_reports(sales, reports.CORE_REPORTS, export_dir)


def refresh_customer_reports(sales: DataFrame, export_dir: str | None = None):
    """The four customer-trend reports, exported as <report_name>.csv."""
    return run_reports(sales, reports.CUSTOMER_REPORTS, export_dir)


def export_report_files(sales: DataFrame, export_dir: str) -> DataFrame:
    """Both suites exported; one manifest row per file."""
    return run_reports(sales, {**reports.CORE_REPORTS, **reports.CUSTOMER_REPORTS}, export_dir)[1]


def measure_table(sales: DataFrame) -> DataFrame:
    """Every dashboard measure over one fact table, in long form."""
    branch = reports.branch_performance(sales)
    return measures.measure_rows(
        measures.executive_kpis(sales),
        measures.total_network_revenue(branch),
        measures.revenue_gap_ratio(reports.underperforming_branches(sales)),
        measures.weighted_avg_rating(branch),
        measures.rating_spend_uplift(reports.rating_vs_spend(sales)),
    )


def dashboard_measure_exports(sales: DataFrame, export_dir: str) -> DataFrame:
    """Write each dashboard measure as a one-row <measure_name>.csv; return them all."""
    spark = sales.sparkSession
    table = measure_table(sales)
    rows = table.collect()  # eight one-value measures, never data-sized
    staging_root = new_run_dir(checkpoint_root(spark) + "/staging", "measures")
    for row in rows:
        one = spark.createDataFrame([row], table.schema)
        sinks.export_single_csv(
            one, f"{export_dir.rstrip('/')}/{row['measure_name']}.csv", f"{staging_root}/{row['measure_name']}"
        )
    sinks.remove_run_dir(spark, staging_root)
    return spark.createDataFrame(rows, table.schema)


def run_full_refresh(
    raw: DataFrame,
    table_path: str,
    export_dir: str,
    csv_path: str | None = None,
    table_name: str | None = SALES_TABLE,
) -> tuple[DataFrame, DataFrame]:
    """Ingest, both report suites with exports, then the key insights.

    Returns the 14-row manifest and the key-insight rows (also exported as
    key_insights.csv). Every step replaces its outputs, so a rerun after a stop at
    any point ends in the same table and files as one uninterrupted run.
    """
    ingest = ingest_receipts(raw, table_path, csv_path, table_name=table_name)
    suites = {**reports.CORE_REPORTS, **reports.CUSTOMER_REPORTS}
    results, manifest = run_reports(ingest.table, suites, export_dir)
    insights = measures.key_insights(results)
    spark = raw.sparkSession
    staging = new_run_dir(checkpoint_root(spark) + "/staging", "insights")
    sinks.export_single_csv(
        insights.orderBy("section", "position"), f"{export_dir.rstrip('/')}/key_insights.csv", staging
    )
    sinks.remove_run_dir(spark, staging)
    return manifest, insights


def run_sql(spark: SparkSession, sales: DataFrame, text: str, args: dict | None = None) -> DataFrame:
    """Run analyst SQL over the fact table, visible to the query as `sales`."""
    sales.createOrReplaceTempView(SALES_TABLE)
    try:
        return spark.sql(text, args or None)
    finally:
        spark.catalog.dropTempView(SALES_TABLE)
