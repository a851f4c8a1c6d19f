"""Data-quality checks on the raw export and its landing metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.temporal import sales_month
from storepulse.operators.reports import asc
from storepulse.schema import RAW_CONTENT_COLUMNS

#: Repeated rows are marked in a table of so many 64-bit words at most.
REPEAT_WORDS = 1 << 20


def duplicate_receipt_rows(raw_export: DataFrame) -> DataFrame:
    """Raw rows whose content (invoice_id to profit_margin) occurs more than once.

    Copies compare as exact text with nulls equal to nulls, whatever their landing
    file and time say. Almost every row is unique, so a first pass shuffles only a
    64-bit hash of each row's content to find the hashes seen twice. Each of these sets
    one bit of a table of bounded size, which is broadcast. Rows whose bit is not set are
    unique and are never shuffled; the others, a small share, are grouped on their full
    content, which discards those that only share a bit.
    """
    hashed = raw_export.withColumn("_h", F.xxhash64(*[F.col(c) for c in RAW_CONTENT_COLUMNS]))
    word, bit = F.pmod("_h", F.lit(REPEAT_WORDS)), F.shiftrightunsigned("_h", 58).cast("int")
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    table = repeated.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    is_set = F.call_function("getbit", F.col("_bits"), bit) == 1
    candidates = hashed.join(F.broadcast(table), (word == F.col("_word")) & is_set, "left_semi")
    g = candidates.groupBy(*RAW_CONTENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return g.where(F.col("copies") >= 2).orderBy(
        *[asc(c) for c in RAW_CONTENT_COLUMNS]
    )


def late_arrival_profile(sales: DataFrame) -> DataFrame:
    """How late rows land, per sale month: on time, up to a week late, later.

    lag_days counts calendar days from the sale date to the landing date; rows with
    no sale date count only in `rows`.
    """
    lag = F.datediff(F.to_date("received_at"), F.col("date"))
    g = sales.groupBy(sales_month(F.col("date")).alias("sales_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag <= 1).alias("on_time"),
        F.count_if((lag >= 2) & (lag <= 7)).alias("late_1w"),
        F.count_if(lag > 7).alias("late_more"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )
    return g.orderBy(asc("sales_month"))
