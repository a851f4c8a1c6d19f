"""Writers: the fact table, its laid-out form, CSV copies, single-file exports, JDBC.

Every writer goes through Spark's own committers, so a lost executor only
re-runs its tasks. Files are moved with Hadoop's FileSystem API, which works the
same on local disks, HDFS and object stores.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storepulse.functions.temporal import sales_month
from storepulse.schema import JDBC_COLUMN_TYPES

# Text written as it is: no trimming, quotes doubled, nulls as empty fields.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# Column layout of the stored fact table: folders by sale month, files clustered by
# the columns reports and analysts filter on.
LAYOUT_PARTITION = "sales_month"
LAYOUT_CLUSTER = ("branch", "city", "category", "payment_method")
# A month is divided further for so many rows each, about one file; row groups are small
# enough that a file has several.
CELL_ROWS = 2_000_000
ROW_GROUP_BYTES = 16 << 20
# Months (two-digit years give 1,200) and labels whose rows are counted to plan the layout.
PROFILE_MONTHS, PROFILE_LABELS = 1200, 64

# A table's versions take turns in these two folders.
VERSION_PLACES = ("version-a", "version-b")
VERSION_MARK = "_version-"


def plain_decimals(df: DataFrame) -> DataFrame:
    """Decimals as plain-notation text (Spark's CSV writer would print 0E-9)."""
    return df.select(
        *[
            F.col(f"`{f.name}`").cast("string").alias(f.name)
            if isinstance(f.dataType, DecimalType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Write rows as a headered CSV folder (one part per task), replacing the folder."""
    plain_decimals(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read a CSV folder written by `write_csv_folder` back with a typed schema."""
    return (
        spark.read.schema(schema_ddl)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .csv(path)
    )


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def export_single_csv(df: DataFrame, target_file: str, staging_dir: str) -> int:
    """Write an ordered result as exactly one headered CSV file; return its row count.

    The rows keep the frame's order: they are numbered where they were sorted, and the
    one writing task sorts by these numbers, in whatever order partitions reach it. It
    writes into a folder under `staging_dir`, made here for this file, and the single part file replaces `target_file`. Exports are
    report-sized (aggregates), not fact-sized.
    """
    spark = df.sparkSession
    obs = Observation()
    counted = plain_decimals(df).observe(obs, F.count(F.lit(1)).alias("rows"))
    numbered = counted.withColumn("_order", F.monotonically_increasing_id())
    numbered.repartition(1).sortWithinPartitions("_order").drop("_order").write.mode("overwrite").options(**CSV_OPTIONS).csv(staging_dir)
    staging, fs = _hadoop_path(spark, staging_dir)
    parts = [s.getPath() for s in fs.listStatus(staging) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging_dir}, found {len(parts)}")
    target, target_fs = _hadoop_path(spark, target_file)
    target_fs.mkdirs(target.getParent())
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, parts[0], target_fs, target, True, True, conf)
    fs.delete(staging, True)
    return int(obs.get["rows"])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at `path`."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when `path` is a folder rather than a file."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def read_parquet_or_empty(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Parquet rows at `path` with a fixed schema; no rows when nothing was written yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema_ddl).parquet(path)
    return spark.createDataFrame([], schema_ddl)


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created for itself in this run."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def _versions(spark: SparkSession, path: str) -> dict[str, int]:
    """The two places for versions of the table at `path`; each complete version's number, else 0.

    The number is in the name of an empty file, which is added after all others.
    """
    found = {}
    for place in VERSION_PLACES:
        folder, fs = _hadoop_path(spark, f"{path.rstrip('/')}/{place}")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        found[str(folder)] = max([int(n.removeprefix(VERSION_MARK)) for n in names if n.startswith(VERSION_MARK)], default=0)
    return found


def current_version(spark: SparkSession, path: str) -> str:
    """The folder of the latest version of the table at `path` that was written completely."""
    versions = _versions(spark, path)
    latest = max(versions, key=versions.get)
    if not versions[latest]:
        raise FileNotFoundError(f"no complete table version in {path}")
    return latest


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table at `path` as its last complete write left it."""
    return spark.read.parquet(current_version(spark, path))


def _write_version(df: DataFrame, path: str, partition_by: str | None = None, **options: str | int) -> str:
    """Write `df` as the next version of the table at `path` and return its folder.

    It takes the place of the version before the current one, or of what a stopped write
    left, so that besides the current version there is never more than one other.
    """
    spark = df.sparkSession
    versions = _versions(spark, path)
    folder = min(versions, key=versions.get)
    writer = df.write.mode("overwrite").options(**options)
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(folder)
    mark, fs = _hadoop_path(spark, f"{folder}/{VERSION_MARK}{max(versions.values()) + 1}")
    fs.create(mark).close()
    return folder


def write_table(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Write a new version of the table at `path` and (re)register it under `name`.

    The version before it stays, so running readers keep their files and a write that
    fails changes nothing. `df` must not read the table's version before that one.
    """
    version = _write_version(df, path)
    spark = df.sparkSession
    if name:
        register_table(spark, name, version)
    return spark.read.parquet(version)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Point the catalog name at the Parquet folder (an external table).

    The name is qualified, so a temporary view of that name is left alone, and a table
    that keeps its own data is never dropped.
    """
    table = f"spark_catalog.{spark.catalog.currentDatabase()}.{name}"
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType == "MANAGED":
            raise ValueError(f"{table} is a managed table and is not replaced")
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=path, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        spark.sql(f"MSCK REPAIR TABLE {table}")


def layout_profile(month: Column, category: Column, payment_method: Column) -> Column:
    """Aggregate: how many rows each month and the most frequent labels have, from sketches of bounded size."""
    sketches = [F.call_function("approx_top_k", c, F.lit(n), F.lit(10 * n)) for c, n in (
        (month, PROFILE_MONTHS), (category, PROFILE_LABELS), (payment_method, PROFILE_LABELS)
    )]
    return F.struct(*[s.alias(n) for s, n in zip(sketches, ("months", "category", "payment_method"), strict=True)])


def _part_of(column: str, counts: list, parts: Column) -> Column:
    """Which of `parts` nearly equal parts of the rows a label belongs to; labels without a count are in the last one."""
    total, before, position = sum(c["count"] for c in counts), 0, []
    for c in sorted(counts, key=lambda c: (-c["count"], c["item"] or "")):
        if c["item"] is not None:
            position += [F.lit(c["item"]), F.lit((before + c["count"] / 2) / total)]
        before += c["count"]
    share = F.coalesce(F.create_map(*position)[F.col(column)], F.lit(0.999)) if position else F.lit(0.0)
    return F.floor(share * parts).cast("int")


def lay_out(df: DataFrame, profile: Row | None = None, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Order fact rows so that a filter on month, branch, city, category or payment method skips most of them.

    A month with more than `cell_rows` rows is divided into a grid by payment method and
    category, with labels dealt to nearly equal parts by their number of rows. A rebalance on
    month and grid cell lets adaptive execution size the write tasks: large cells are split, small
    ones combined, and no sampling pass is needed. Within a task, rows are sorted by cell, then
    branch and city. So each stored row group has few payment methods and categories and a
    narrow range of branches. `profile` is the value of `layout_profile` over the rows, if known.
    """
    spark = df.sparkSession
    keyed = df.withColumn(LAYOUT_PARTITION, sales_month(F.col("date")))
    if profile is None:
        profile = keyed.agg(layout_profile(*[F.col(c) for c in (LAYOUT_PARTITION, "category", "payment_method")]).alias("p")).first()["p"]
    large = []
    for month in profile["months"]:
        cells = -(-month["count"] // cell_rows)
        if cells > 1:
            payments = math.ceil(math.sqrt(cells))
            large.append((month["item"], payments, math.ceil(cells / payments)))
    if large:
        # One row for each calendar month at most.
        grid = spark.createDataFrame(large, "_month string, _payments int, _categories int")
        keyed = keyed.join(F.broadcast(grid), F.col(LAYOUT_PARTITION).eqNullSafe(F.col("_month")), "left")
        payment = _part_of("payment_method", profile["payment_method"], F.coalesce("_payments", F.lit(1)))
        category = _part_of("category", profile["category"], F.coalesce("_categories", F.lit(1)))
        keyed = keyed.withColumn("_cell", payment * PROFILE_LABELS * PROFILE_LABELS + category).drop("_month", "_payments", "_categories")
    else:
        keyed = keyed.withColumn("_cell", F.lit(0))
    keys = [LAYOUT_PARTITION, "_cell", *LAYOUT_CLUSTER]
    return keyed.hint("rebalance", LAYOUT_PARTITION, "_cell").sortWithinPartitions(*keys).drop("_cell")


def write_laid_out_table(
    df: DataFrame,
    path: str,
    name: str | None = None,
    profile: Row | None = None,
    cell_rows: int = CELL_ROWS,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> DataFrame:
    """As `write_table`, stored by month folders in the order of `lay_out`."""
    options = {"parquet.block.size": row_group_bytes}
    version = _write_version(lay_out(df, profile, cell_rows), path, LAYOUT_PARTITION, **options)
    spark = df.sparkSession
    if name:
        register_table(spark, name, version)
    return spark.read.parquet(version).select(*df.columns)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    column_types: str = JDBC_COLUMN_TYPES,
) -> None:
    """Replace a relational table with the rows, inserting in batches.

    Text columns get declared widths so the database can index them; each task
    writes its own partition through its own connection.
    """
    (
        df.write.mode("overwrite")
        .option("batchsize", batch_size)
        .option("createTableColumnTypes", column_types)
        .jdbc(url, table, properties=properties or {})
    )
