"""Overdraft analytics for bank deposit-account extracts."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from overstrata import cohorts
from overstrata.analyses.own_codes import CLIENT_CODES, apply_client_profiles
from overstrata.functions.formats import STYLES
from overstrata.jobs.account_master import AccountMaster
from overstrata.jobs.data_book import export_accounts, export_data_books
from overstrata.jobs.deck import write_deck_tables
from overstrata.jobs.master_report import run_master_report
from overstrata.jobs.overdraft_report import run_overdraft_report
from overstrata.jobs.report_archive import ReportArchive
from overstrata.jobs.risk_kpis import run_risk_kpis
from overstrata.jobs.vintage_report import run_vintage_report
from overstrata.jobs.workbook import deliver_workbook
from overstrata.plans import (
    ingest,
    insights,
    jobs,
    kpis,
    models,
    portfolio,
    quality,
    reports,
)
from overstrata.session import build_session
from overstrata.sinks.books import Book, revise
from overstrata.sinks.store import FORMATS, ReportStore
from overstrata.sources.date_formats import DATE_FORMATS
from overstrata.sources.tables import read_aliases, read_table
from overstrata.streaming.files import Inbox
from overstrata.streaming.ingest import ExtractIngest
from overstrata.streaming.refresh_views import MonthlyStratification, Watchlist

_CODE_SETS = {
    "letter": cohorts.LETTER_CODES,
    "digit": cohorts.DIGIT_CODES,
    "any": cohorts.ANY_CODES,
}
_VIEWS = {"stratification": MonthlyStratification, "watchlist": Watchlist}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.run(build_session(f"overstrata {args.command}"), args)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``plans``, keyed by name."""
    return {
        name: query
        for module in (
            ingest,
            quality,
            reports,
            kpis,
            insights,
            portfolio,
            models,
            jobs,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _overdraft_report(spark: SparkSession, args: Namespace) -> None:
    """Write fifteen tables and a cover for each CSV extract with the standard headers."""
    run_overdraft_report(
        spark,
        args.input,
        args.output,
        args.report_date,
        bank_profiles=(
            spark.read.parquet(args.bank_profiles) if args.bank_profiles else None
        ),
        codes=_CODE_SETS[args.codes],
        **_get_read_options(args),
    )


def _master_report(spark: SparkSession, args: Namespace) -> None:
    """Check CSV files with a bank's own headers, and write nine tables and a cover for each."""
    codes = _CODE_SETS[args.codes]
    run_master_report(
        spark,
        args.input,
        args.output,
        args.report_date,
        codes=codes,
        **_get_read_options(args),
    )


def _risk_kpis(spark: SparkSession, args: Namespace) -> None:
    """Write account features, KPIs and risk flag counts for each CSV file."""
    run_risk_kpis(spark, args.input, args.output, **_get_read_options(args))


def _vintage_report(spark: SparkSession, args: Namespace) -> None:
    """Find the date format of each standard CSV extract, and write its table by year opened."""
    date_formats = args.date_format or DATE_FORMATS
    codes = _CODE_SETS[args.codes]
    run_vintage_report(spark, args.input, args.output, date_formats, codes=codes)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Add the new files of a stored delivery to an archive of one report per client and month."""
    archive = ReportArchive(spark, args.output, codes=_CODE_SETS[args.codes])
    files, lines = (
        read_table(spark, args.input, f"extract_{suffix}")
        for suffix in ("files", "lines")
    )
    archive.add(files, lines, read_aliases(spark, args.input))


def _revise(spark: SparkSession, args: Namespace) -> None:
    """Put a Parquet table into a stored report, in place of the dataset of that name if any."""
    revise(ReportStore(spark, args.output), args.name, spark.read.parquet(args.input))


def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Write the tables of a stored report as CSV sheets with readable headings."""
    deliver_workbook(
        ReportStore(spark, args.input), args.output, only=args.only, style=args.style
    )


def _data_book(spark: SparkSession, args: Namespace) -> None:
    """Write each client's rows and eleven summaries, from a Parquet account table."""
    export_data_books(
        spark.read.parquet(args.input), args.output, codes=_CODE_SETS.get(args.codes)
    )


def _deck(spark: SparkSession, args: Namespace) -> None:
    """Write each client's fifteen tables as slide text, from a Parquet account table."""
    accounts = spark.read.parquet(args.input)
    codes = _CODE_SETS[args.codes]
    if args.bank_profiles:
        bank_profiles = spark.read.parquet(args.bank_profiles)
        accounts = apply_client_profiles(accounts, bank_profiles, default=codes)
        codes = CLIENT_CODES
    write_deck_tables(accounts, args.output, codes=codes, style=args.style)


def _export_accounts(spark: SparkSession, args: Namespace) -> None:
    """Write the rows of a Parquet account table in one folder per client."""
    export_accounts(spark.read.parquet(args.input), args.output, args.format)


def _export_tables(spark: SparkSession, args: Namespace) -> None:
    """Write each dataset in the books of a stored report as a folder of its own."""
    Book.read(ReportStore(spark, args.input)).export(
        ReportStore(spark, args.output, args.format)
    )


def _update_master(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet table of refreshes, or a first extract, into the account master."""
    master = AccountMaster(spark, args.output, args.buckets)
    input_df = spark.read.parquet(args.input)
    if args.first_extract:
        master.load_extract(input_df)
    else:
        master.merge(input_df)
    if args.compact:
        master.compact()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table up to date from a folder in which Parquet files land."""
    source = Inbox(args.input, interval=args.interval)
    if args.table == "ingest":
        table = ExtractIngest(spark, args.output, date_formats=args.date_format)
    else:
        table = _VIEWS[args.table](spark, args.output)
        table.retires_folders = args.retire
    table.start(source).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of tables, and store the result under that name."""
    result = named_queries()[args.name](spark, args.input)
    ReportStore(spark, args.output, args.format).write(args.name, result)


def _get_read_options(args: Namespace) -> dict[str, object]:
    return {"multiline": args.multiline, "date_formats": args.date_format}


def _add_read_options(parser: ArgumentParser, *, multiline: bool) -> None:
    help_text = "whether quoted cells may hold line breaks"
    parser.add_argument(
        "--multiline", action=BooleanOptionalAction, default=multiline, help=help_text
    )
    _add_date_format_option(
        parser, "a further pattern for opening dates, such as dd-MMM-yyyy"
    )


def _add_date_format_option(parser: ArgumentParser, help_text: str) -> None:
    parser.add_argument(
        "--date-format", action="append", default=[], help=f"{help_text}; repeatable"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="overstrata", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", help="the file or folder to read")
        subparser.add_argument("output", help="the folder to write under")
        subparser.set_defaults(run=handler)
        return subparser

    subparser = add_command("overdraft-report", _overdraft_report)
    subparser.add_argument("--report-date", type=date.fromisoformat, required=True)
    subparser.add_argument(
        "--bank-profiles", help="a Parquet table with each client's report date"
    )
    subparser.add_argument("--codes", choices=_CODE_SETS, default="letter")
    _add_read_options(subparser, multiline=True)

    subparser = add_command("master-report", _master_report)
    subparser.add_argument("--report-date", type=date.fromisoformat, required=True)
    subparser.add_argument("--codes", choices=_CODE_SETS, default="digit")
    _add_read_options(subparser, multiline=False)

    _add_read_options(add_command("risk-kpis", _risk_kpis), multiline=False)

    subparser = add_command("vintage-report", _vintage_report)
    subparser.add_argument("--codes", choices=_CODE_SETS, default="letter")
    _add_date_format_option(subparser, "a pattern to try instead of the usual five")

    subparser = add_command("archive", _archive)
    subparser.add_argument("--codes", choices=_CODE_SETS, default="digit")

    add_command("revise", _revise).add_argument(
        "--name", required=True, help="the dataset's name"
    )

    subparser = add_command("deliver", _deliver)
    subparser.add_argument(
        "--only", action="append", default=[], help="a dataset; repeatable"
    )
    subparser.add_argument(
        "--style", choices=STYLES, help="show figures as text in this style"
    )

    subparser = add_command("data-book", _data_book)
    subparser.add_argument("--codes", choices=_CODE_SETS)

    subparser = add_command("deck", _deck)
    subparser.add_argument("--codes", choices=_CODE_SETS, default="letter")
    subparser.add_argument(
        "--bank-profiles", help="a Parquet table with each client's own codes"
    )
    subparser.add_argument("--style", choices=STYLES, default="deck")

    subparser = add_command("export-accounts", _export_accounts)
    subparser.add_argument("--format", choices=FORMATS, default="csv")

    subparser = add_command("export-tables", _export_tables)
    subparser.add_argument("--format", choices=FORMATS, default="csv")

    subparser = add_command("update-master", _update_master)
    subparser.add_argument("--first-extract", action="store_true")
    subparser.add_argument("--buckets", type=int, help="the partitions of a new master")
    subparser.add_argument(
        "--compact", action="store_true", help="then store one row per account"
    )

    subparser = add_command("stream", _stream)
    subparser.add_argument("--table", choices=["ingest", *_VIEWS], required=True)
    subparser.add_argument(
        "--retire", action="store_true", help="remove what this run supersedes"
    )
    _add_date_format_option(
        subparser, "for ingest, a further pattern for opening dates"
    )
    subparser.add_argument(
        "--interval", help="keep running and look this often, e.g. '5 minutes'"
    )

    subparser = add_command("query", _query)
    subparser.add_argument("--name", choices=named_queries(), required=True)
    subparser.add_argument("--format", choices=FORMATS, default="parquet")
    return parser
