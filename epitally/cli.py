"""Command-line interface: ``python -m epitally <command>``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from epitally import plans
from epitally.errors import EpitallyError
from epitally.functions.months import Period
from epitally.jobs import extracts, loading
from epitally.jobs.corrections import CorrectedTable
from epitally.jobs.publishing import publish_table
from epitally.jobs.report import build_report
from epitally.operators import reports
from epitally.operators.cleaning import prepare
from epitally.session import create_session_builder
from epitally.sources.deliveries import from_numbered_lines, read_numbered_lines
from epitally.sources.files import require_input
from epitally.sources.store import Store
from epitally.streaming import ingest, sessions, totals
from epitally.streaming.batches import STATE_PARTITIONS, read_table_stream

Arguments = argparse.Namespace

# Maps each configurable parameter of the predefined queries to its CLI flag.
_QUERY_OPTION_FLAGS = {
    "year": "--year",
    "regions": "--region",
    "period": "--period",
    "run_date": "--date",
    "fmt": "--format",
}


def report(spark: SparkSession, args: Arguments) -> None:
    """Build the full report from a directory of CSV deliveries."""
    result = build_report(
        spark,
        args.input,
        args.output,
        args.year,
        args.regions,
        args.format,
        args.prefix,
        args.date,
    )
    caption = result.caption.first().caption
    print(f"Year {result.year}: {caption}")
    result.panels.orderBy("panel", "position").show(100, truncate=False)
    result.cards.orderBy("card").select("card", "label", "detail").show(truncate=False)
    print(f"Extract: {result.extract}")


def load(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load new CSV deliveries from a directory into the clean table."""
    store = loading.load_new_files(spark, args.input, args.output)
    store.read_all(loading.LEDGER_TABLE).groupBy("status").count().show()


def validate(spark: SparkSession, args: Arguments) -> None:
    """Strictly validate a directory of CSV deliveries and quarantine invalid lines."""
    deliveries = from_numbered_lines(read_numbered_lines(spark, args.input))
    _, quarantined_df = loading.quarantine_lines(deliveries, args.output)
    quarantined_df.groupBy("reason").count().show()


def export(spark: SparkSession, args: Arguments) -> None:
    """Export a slice of the clean table as a date-stamped extract."""
    cases_df = Store(spark, args.input).read_all(loading.CASES_TABLE)
    export_options = (args.prefix, args.format, args.date)
    output_dir = extracts.selection_folder(args.output, args.format, args.regions)
    print(
        extracts.export_slice(
            cases_df, args.year, args.regions, output_dir, *export_options
        )
    )


def chart(spark: SparkSession, args: Arguments) -> None:
    """Show one chart's data for a slice of the clean table."""
    cases_df = Store(spark, args.input).read_all(loading.CASES_TABLE)
    reports.chart(cases_df, args.figure, args.year, args.regions).show(
        100, truncate=False
    )


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the clean table's small files and list the paths that can then be deleted."""
    store = Store(spark, args.input)
    loading.compact_cases(store)
    print(*store.unused_paths(), sep="\n")


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge Parquet files of raw reports or corrections into a corrected table."""
    require_input(spark, args.input)
    table = CorrectedTable(spark, args.output)
    clean_df = prepare(spark.read.parquet(args.input))
    if "correction_id" in clean_df.columns:
        table.add_corrections(clean_df)
    else:
        table.add_reports(clean_df)
    if args.compact:
        table.compact()
    table.totals(["year"]).orderBy("year").show()


def watch(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming query that updates a stored table as files arrive in a directory."""
    store = Store(spark, args.output)
    interval = args.interval
    if args.keep == "delivery-totals":
        totals.start_delivery_totals_stream(
            args.input, store, interval=interval
        ).awaitTermination()
        return
    if args.keep in ("intake", "corrected") and not args.second_input:
        raise EpitallyError(f"--keep {args.keep} needs --with")
    reports_stream = read_table_stream(spark, args.input, "case_reports")
    stateful_options = {"interval": interval, "state_partitions": args.state_partitions}
    if args.keep == "reports":
        streaming_query = ingest.start_report_ingest_stream(
            reports_stream, store, interval
        )
    elif args.keep == "summaries":
        streaming_query = totals.start_summaries_stream(
            reports_stream, store, **stateful_options
        )
    elif args.keep == "sessions":
        streaming_query = sessions.start_sessions_stream(
            reports_stream, store, interval=interval
        )
    elif args.keep == "intake":
        register_df = spark.read.parquet(args.second_input)
        streaming_query = totals.start_intake_windows_stream(
            reports_stream, register_df, store, **stateful_options
        )
    else:
        corrections_stream = read_table_stream(
            spark, args.second_input, "case_corrections"
        )
        table = CorrectedTable(spark, args.output)
        streaming_query = ingest.start_corrections_stream(
            reports_stream, corrections_stream, table, interval
        )
    streaming_query.awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a data directory."""
    require_input(spark, args.input)
    query_fn = plans.get_query_catalogue()[args.name]
    query_kwargs = {
        name: value for name, value in vars(args).items() if name in _QUERY_OPTION_FLAGS
    }
    if (
        unsupported := query_kwargs.keys()
        - inspect.signature(query_fn).parameters.keys()
    ):
        raise EpitallyError(
            f"{args.name} takes no {', '.join(sorted(map(_QUERY_OPTION_FLAGS.get, unsupported)))}"
        )
    result_df = query_fn(spark, args.input, **query_kwargs)
    if args.output:
        result_df = publish_table(result_df, args.output, args.name)
    result_df.show(truncate=40)


def _period(text: str) -> Period:
    first_year, _, last_year = text.partition("-")
    return Period(int(first_year), int(last_year or first_year))


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    description = (
        "Each query has defaults of its own; 'list' shows which choices it takes."
    )
    group = parser.add_argument_group(
        "choices", description, argument_default=argparse.SUPPRESS
    )
    group.add_argument("--year", type=int)
    region_group = group.add_mutually_exclusive_group()
    region_group.add_argument(
        "--region", dest="regions", action="append", help="may be repeated"
    )
    region_group.add_argument(
        "--all-regions", dest="regions", action="store_const", const=None
    )
    group.add_argument(
        "--period", type=_period, help="first and last year, such as 2020-2024"
    )
    group.add_argument(
        "--date", dest="run_date", type=date.fromisoformat, help="of an extract"
    )
    group.add_argument("--format", dest="fmt", type=str.lower, choices=extracts.WRITERS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="epitally", description="Case counts on Spark."
    )
    parser.add_argument("--log-level", default="ERROR", help="of Spark; default: ERROR")
    parser.add_argument(
        "--checkpoint-dir", help="a shared folder; default: spark.checkpoint.dir"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )

    subparsers = {}
    for handler in (
        report,
        load,
        validate,
        export,
        chart,
        compact,
        merge,
        watch,
        query,
    ):
        subparsers[handler] = commands.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparsers[handler].set_defaults(run=handler)
        if handler is query:
            subparsers[handler].add_argument(
                "name", choices=plans.get_query_catalogue(), metavar="name"
            )
        if handler is chart:
            subparsers[handler].add_argument("figure", choices=reports.FIGURES)
        subparsers[handler].add_argument("input", help="the folder to read")
        if handler not in (chart, compact):
            output_kwargs = {"nargs": "?"} if handler is query else {}
            subparsers[handler].add_argument(
                "output", help="the folder to write to", **output_kwargs
            )

    _add_query_options(subparsers[query])
    for subparser in (subparsers[report], subparsers[export], subparsers[chart]):
        subparser.add_argument("--year", type=int, help="default: the newest")
        subparser.add_argument(
            "--region",
            dest="regions",
            action="append",
            help="may be repeated; default: all",
        )
    for subparser in (subparsers[report], subparsers[export]):
        subparser.add_argument(
            "--format", type=str.lower, choices=extracts.WRITERS, default="csv"
        )
        subparser.add_argument(
            "--prefix", default="cases", help="start of the extract's name"
        )
        subparser.add_argument("--date", type=date.fromisoformat, help="default: today")
    subparsers[merge].add_argument(
        "--compact", action="store_true", help="rewrite the table after"
    )
    watch_targets = (
        "delivery-totals",
        "reports",
        "summaries",
        "sessions",
        "intake",
        "corrected",
    )
    subparsers[watch].add_argument("--keep", choices=watch_targets, required=True)
    subparsers[watch].add_argument(
        "--with",
        dest="second_input",
        help="the register (intake) or corrections (corrected)",
    )
    subparsers[watch].add_argument(
        "--interval", help="such as '1 minute'; default: catch up and end"
    )
    subparsers[watch].add_argument(
        "--state-partitions",
        type=int,
        default=STATE_PARTITIONS,
        help="for summaries and intake",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in the active SparkSession, creating one if needed; return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query_fn in plans.get_query_catalogue().items():
            flags = (
                _QUERY_OPTION_FLAGS[param]
                for param in inspect.signature(query_fn).parameters
                if param in _QUERY_OPTION_FLAGS
            )
            print(f"{name:27}", inspect.getdoc(query_fn).splitlines()[0], *flags)
        return 0
    logging.basicConfig(format="%(levelname)s: %(message)s")
    builder = create_session_builder().config("spark.log.level", args.log_level)
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    try:
        args.run(SparkSession.getActiveSession() or builder.getOrCreate(), args)
    except (EpitallyError, FileNotFoundError, FileExistsError) as error:
        print(f"epitally: {error}", file=sys.stderr)
        return 1
    return 0
