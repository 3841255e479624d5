"""Command-line interface: ``python -m tallybeam {list,run,sql,lookup,diff} ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from tallybeam.ad_hoc import sql
from tallybeam.catalog import build_product, products
from tallybeam.plans.quality.evidence import LOOKUP_KEYS, get_posting_store
from tallybeam.plans.quality.version_diff import table_changes
from tallybeam.session import build_session
from tallybeam.settings import DEFAULTS, TARGETS, RevenueRules, Settings
from tallybeam.storage.warehouse import Warehouse, publish

# These commands read published tables and do not need source tables.
_READ_COMMANDS = ("lookup", "diff")


def _build_arg_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_option = common_parser.add_argument
    add_option(
        "--output",
        help="folder of the published tables (default: a new one under spark.checkpoint.dir)",
    )
    add_option("--target", choices=TARGETS, default=DEFAULTS.target)
    add_option(
        "--save", metavar="NAME", help="also publish the returned rows as reports/NAME"
    )
    add_option(
        "--rows",
        type=int,
        default=20,
        help="how many rows to show (default: %(default)s)",
    )
    add_option("--master", help="Spark master, if not started through spark-submit")

    build_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    add_option = build_parser.add_argument
    add_option("--source", required=True, help="folder that holds the source tables")
    add_option(
        "--as-of",
        type=date.fromisoformat,
        default=DEFAULTS.as_of,
        help="day to report on (default: %(default)s)",
    )
    add_option(
        "--close",
        type=date.fromisoformat,
        help="month end to restate (default: the one before --as-of)",
    )
    add_option(
        "--company",
        default=DEFAULTS.ledger_company,
        help="company of the general-ledger reports",
    )
    add_option("--job", default=DEFAULTS.traced_job, help="job for job_trace to follow")
    add_option(
        "--exclude-job",
        action="append",
        default=[],
        help="job to leave out of revenue; may be repeated",
    )
    add_option(
        "--tolerance",
        type=int,
        default=DEFAULTS.matching_tolerance_days,
        help="days between two paired lines",
    )

    parser = argparse.ArgumentParser(
        prog="tallybeam",
        description="Build a contractor's reporting tables with Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every product and say what it is for")
    run_parser = subparsers.add_parser(
        "run", parents=[build_parser], help="build one product"
    )
    run_parser.add_argument("product", help="a name shown by the list command")
    sql_parser = subparsers.add_parser(
        "sql",
        parents=[build_parser],
        help="run a Spark SQL query over sources and products",
    )
    sql_parser.add_argument("query")
    lookup_parser = subparsers.add_parser(
        "lookup",
        parents=[common_parser],
        help="fetch from the store of audit_evidence_lookup",
    )
    lookup_parser.add_argument("kind", choices=LOOKUP_KEYS)
    lookup_parser.add_argument("number")
    diff_parser = subparsers.add_parser(
        "diff",
        parents=[common_parser],
        help="compare two versions of a published table",
    )
    diff_parser.add_argument("table", help="such as prepared/revenue_model")
    diff_parser.add_argument(
        "--key",
        action="append",
        required=True,
        help="column to report changes by; may be repeated",
    )
    diff_parser.add_argument(
        "--old", type=int, help="version number (default: the one before --new)"
    )
    diff_parser.add_argument(
        "--new", type=int, help="version number (default: the newest)"
    )
    return parser


def _settings(options: argparse.Namespace) -> Settings:
    if options.command in _READ_COMMANDS:
        return Settings(output_dir=options.output, target=options.target)
    return Settings(
        as_of=options.as_of,
        close=options.close,
        output_dir=options.output,
        target=options.target,
        ledger_company=options.company,
        matching_tolerance_days=options.tolerance,
        traced_job=options.job,
        revenue=RevenueRules(excluded_jobs=tuple(options.exclude_job)),
    )


def _run_read_command(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> DataFrame:
    if options.command == "run":
        return build_product(options.product, spark, options.source, settings)
    if options.command == "sql":
        return sql(spark, options.source, options.query, settings)
    if options.command == "lookup":
        return (
            get_posting_store(spark, settings)
            .find(options.kind, options.number)
            .orderBy("entry_date", ascending=False)
        )
    return table_changes(
        Warehouse(spark, settings), options.table, options.key, options.old, options.new
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_arg_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, product in sorted(products().items()):
            print(f"{name:34}{inspect.getdoc(product).splitlines()[0]}")
        return
    if options.command == "run" and options.product not in products():
        parser.error(f"there is no product {options.product!r}; see the list command")
    if not options.output and (
        options.save or options.target == "prod" or options.command in _READ_COMMANDS
    ):
        parser.error("lookup, diff, --save and --target prod need --output")

    logging.basicConfig()
    logging.getLogger("tallybeam").setLevel(logging.INFO)
    spark = build_session(options.master)
    settings = _settings(options)
    result_df = _run_read_command(spark, settings, options)
    if options.save:
        result_df = publish(f"reports/{options.save}", result_df, settings)
    result_df.show(options.rows, truncate=False)


if __name__ == "__main__":
    main()
