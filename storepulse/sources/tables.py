"""Readers of the landed raw exports and the branch roster.

Every reader selects columns by name, so the column order of the source does not
matter, and returns a lazy DataFrame: Catalyst prunes unused columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.missing import null_if_missing
from storepulse.schema import RAW_COLUMNS, RAW_TEXT_COLUMNS

RECEIPT_EXPORT = "receipt_export"
PARTNER_EXPORT = "partner_export"
BRANCH_ROSTER = "branch_roster"
LOYALTY_SCANS = "loyalty_scans"
BRANCH_HOURS = "branch_hours"


def table_path(data_dir: str, name: str) -> str:
    """Location of one Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def null_missing_tokens(raw: DataFrame, columns=RAW_TEXT_COLUMNS) -> DataFrame:
    """Turn missing-value markers into nulls in the given text columns, by name."""
    return raw.withColumns({c: null_if_missing(F.col(c)) for c in columns if c in raw.columns})


def read_receipt_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw till export with missing-value markers as nulls; other text is untouched."""
    raw = read_table(spark, data_dir, RECEIPT_EXPORT)
    return null_missing_tokens(raw.select(*RAW_COLUMNS))


def read_receipt_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV export read by column name, every field as text.

    Nothing is inferred, trimmed or case-folded; missing-value markers become nulls.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    text = [F.col(c).cast("string").alias(c) for c in raw.columns]
    return null_missing_tokens(raw.select(*text))


def read_partner_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partner retailer's raw export under its own column names."""
    return read_table(spark, data_dir, PARTNER_EXPORT)


def read_branch_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered branches: one row per branch code."""
    return read_table(spark, data_dir, BRANCH_ROSTER)
