"""Command line: run the full refresh, one dataset, or the streaming ingest.

    spark-submit storepulse/__main__.py refresh --data-dir DIR --table DIR --exports DIR
    python -m storepulse show branch_performance --data-dir DIR
    python -m storepulse stream-ingest --landing DIR --table DIR --audit DIR --checkpoint DIR

`refresh` cleans and validates the export, replaces the fact table (plus its CSV
copy if `--csv` is given), exports all fourteen reports and the key insights, and
prints the manifest. `show` prints any dataset of `storepulse.plans.entrypoints`.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="storepulse", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="ingest, export every report, key insights")
    refresh.add_argument("--data-dir", required=True, help="folder with receipt_export.parquet")
    refresh.add_argument("--table", required=True, help="folder of the sales fact table")
    refresh.add_argument("--exports", required=True, help="folder for <report>.csv files")
    refresh.add_argument("--csv", help="folder for the cleaned CSV copy")

    show = sub.add_parser("show", help="print one dataset")
    show.add_argument("name", help="an entry point name, e.g. branch_performance")
    show.add_argument("--data-dir", required=True)
    show.add_argument("--rows", type=int, default=20)

    stream = sub.add_parser("stream-ingest", help="append landing files to the fact table")
    stream.add_argument("--landing", required=True, help="folder where export files land")
    stream.add_argument("--table", required=True)
    stream.add_argument("--audit", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = (
        SparkSession.builder.appName(f"storepulse-{args.command}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.command == "refresh":
        from storepulse.plans import jobs
        from storepulse.sources import tables

        raw = tables.read_table(spark, args.data_dir, tables.RECEIPT_EXPORT)
        manifest, _ = jobs.run_full_refresh(raw, args.table, args.exports, csv_path=args.csv)
        manifest.show(truncate=False)
    elif args.command == "show":
        from storepulse.plans import entrypoints

        getattr(entrypoints, args.name)(spark, args.data_dir).show(args.rows, truncate=False)
    else:
        from storepulse.streaming import receipts

        raw = receipts.read_receipt_stream(spark, args.landing)
        trigger = {"availableNow": True} if args.once else {"processingTime": "1 minute"}
        query = receipts.start_ingest(raw, args.table, args.audit, args.checkpoint, trigger)
        query.awaitTermination()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
