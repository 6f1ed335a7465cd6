"""Command-line interface for ``spark-submit`` or ``python -m tablegate``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablegate.plans.catalog import all_jobs, get_job_summary
from tablegate.plans.dataset import ShopData
from tablegate.report import LoadRefused
from tablegate.shop.delivery import load_delivery
from tablegate.shop.tables import TABLES
from tablegate.sources.database import Database
from tablegate.sources.warehouse import Warehouse

# Signals a data quality failure to the scheduler, so it knows that a retry will not help.
EXIT_REFUSED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablegate").setLevel(logging.INFO)
    try:
        args.command(args)
    except LoadRefused:
        return EXIT_REFUSED
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablegate", description="Validated, all-or-nothing loads."
    )
    parser.add_argument(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web page while the job runs",
    )
    subparsers = parser.add_subparsers(required=True)

    load = subparsers.add_parser(
        "load", help="validate a CSV delivery and append it to a target"
    )
    load.set_defaults(command=_load)
    _add_input_arguments(load)
    target = load.add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="load into Parquet tables under this folder",
    )
    target.add_argument("--jdbc-url", metavar="URL", help="load into this database")
    load.add_argument(
        "--namespace", metavar="NAME", help="the warehouse's name in Spark's catalog"
    )
    load.add_argument(
        "--create-tables",
        action="store_true",
        help="first create the tables that are missing",
    )
    load.add_argument(
        "--create-views",
        action="store_true",
        help="create or replace the views afterwards",
    )
    load.add_argument(
        "--views-file",
        metavar="PATH",
        help="SQL to use in place of the two standard reports",
    )
    load.add_argument(
        "--rejects",
        metavar="FOLDER",
        help="also save the rejected rows to a new folder",
    )

    sql = subparsers.add_parser("sql", help="query the tables and views of a warehouse")
    sql.set_defaults(command=_sql)
    sql.add_argument("query")
    sql.add_argument("--warehouse", required=True, metavar="FOLDER")

    archive = subparsers.add_parser(
        "archive", help="keep a CSV delivery as tables, for the ready-made jobs"
    )
    archive.set_defaults(command=_register_archives)
    _add_input_arguments(archive)

    run = subparsers.add_parser("run", help="run a ready-made job")
    run.set_defaults(command=_run)
    run.add_argument("job", choices=all_jobs(), metavar="JOB")

    for subparser in (archive, run):
        subparser.add_argument(
            "--data",
            required=True,
            metavar="FOLDER",
            help="where the shop's tables lie",
        )
    for subparser in (sql, run):
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the result as Parquet to a new folder",
        )
    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def _add_input_arguments(parser: argparse.ArgumentParser) -> None:
    for table in TABLES:
        parser.add_argument(
            f"--{table.name}",
            required=True,
            metavar="PATH",
            help="a file, folder or glob",
        )


def _session(args: argparse.Namespace) -> SparkSession:
    builder = SparkSession.builder.appName("tablegate")
    return builder.config("spark.ui.enabled", args.spark_ui).getOrCreate()


def _load(args: argparse.Namespace) -> None:
    if args.warehouse:
        target = Warehouse(_session(args), args.warehouse, args.namespace)
    else:
        target = Database.from_settings(_session(args), args.jdbc_url)
    load_delivery(
        target,
        args.users,
        args.products,
        args.orders,
        create_tables=args.create_tables,
        create_views=args.create_views or bool(args.views_file),
        views_file=args.views_file,
        rejects_folder=args.rejects,
    )


def _sql(args: argparse.Namespace) -> None:
    spark = _session(args).newSession()
    spark.catalog.setCurrentDatabase(Warehouse(spark, args.warehouse).register())
    _write_or_show(spark.sql(args.query), args.output)


def _register_archives(args: argparse.Namespace) -> None:
    data = ShopData(_session(args), args.data)
    for table in TABLES:
        data.add_archive(table, getattr(args, table.name))


def _run(args: argparse.Namespace) -> None:
    _write_or_show(all_jobs()[args.job](_session(args), args.data), args.output)


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:30} {get_job_summary(job)}")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)
