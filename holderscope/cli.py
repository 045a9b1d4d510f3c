"""Command-line interface to build the panel, run batch or streaming jobs, and extract sources."""

import argparse
from collections.abc import Sequence
from datetime import date
from itertools import groupby

from holderscope import catalog
from holderscope.jobs.extract import (
    DatabaseSources,
    TableNames,
    extract_sources,
    reconciliation_counts,
)
from holderscope.jobs.run import PARQUET_SOURCES, SourcePaths, run_build
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.session import create_session
from holderscope.sources.database import Database
from holderscope.sources.tables import get_table_path
from holderscope.streaming.filings import FilingRuns, LiveCalendar
from holderscope.streaming.market import LiveMarket
from holderscope.streaming.positions import (
    LiveOwnership,
    PositionIntake,
    VintageMatcher,
)

STREAMS = {
    "market": LiveMarket,
    "calendar": LiveCalendar,
    "filing-runs": FilingRuns,
    "position-intake": PositionIntake,
    "vintage-match": VintageMatcher,
    "ownership": LiveOwnership,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the chosen command."""
    args = _build_parser().parse_args(argv)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="holderscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument("--output", required=True, help="folder to write to")
    period_parser = argparse.ArgumentParser(add_help=False)
    period_parser.add_argument(
        "--start", type=date.fromisoformat, default=DEFAULT_PERIOD.start
    )
    period_parser.add_argument(
        "--end", type=date.fromisoformat, default=DEFAULT_PERIOD.end
    )
    sources_parser = argparse.ArgumentParser(add_help=False)
    sources_parser.add_argument(
        "--sources", required=True, help="folder with a <name>.parquet per source"
    )
    database_parser = argparse.ArgumentParser(add_help=False)
    database_parser.add_argument(
        "--url", required=True, help="JDBC URL, without credentials"
    )
    database_parser.add_argument("--connections", type=int, default=8)
    for source in PARQUET_SOURCES:
        option = "--" + source.replace("_", "-")
        database_parser.add_argument(
            option, required=True, type=_table_name, metavar="SCHEMA.TABLE"
        )
    build_parser = argparse.ArgumentParser(
        add_help=False, parents=[output_parser, period_parser]
    )
    build_parser.add_argument(
        "--class-file", required=True, help="the classification as published"
    )
    build_parser.add_argument(
        "--resume", action="store_true", help="keep outputs that are complete"
    )

    add_command("build", _build, sources_parser, build_parser)
    add_command(
        "build-from-database", _build_from_database, database_parser, build_parser
    )
    add_command("extract", _extract, database_parser, output_parser)
    add_command("list", _list)

    run_parser = add_command("run", _run, sources_parser, output_parser, period_parser)
    run_parser.add_argument(
        "job", choices=catalog.jobs(), metavar="job", help="see the list command"
    )

    stream_parser = add_command(
        "stream", _stream, sources_parser, output_parser, period_parser
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running at an interval such as '10 minutes'"
    )
    stream_parser.add_argument(
        "--buckets", type=int, help="parts of a new stream's state, per quarter"
    )
    return parser


def _table_name(text: str) -> tuple[str, str]:
    schema, separator, table = text.partition(".")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form SCHEMA.TABLE")
    return schema, table


def _build(args: argparse.Namespace) -> None:
    """Build and save the market, holdings and panel tables."""
    paths = {name: get_table_path(args.sources, name) for name in PARQUET_SOURCES}
    _save_outputs(SourcePaths(**paths, class_file=args.class_file), args)


def _build_from_database(args: argparse.Namespace) -> None:
    """Build and save the market, holdings and panel tables directly from a database."""
    _save_outputs(DatabaseSources(*_get_database_config(args), args.class_file), args)


def _get_database_config(args: argparse.Namespace) -> tuple[Database, TableNames]:
    table_names = {source: getattr(args, source) for source in PARQUET_SOURCES}
    return (
        Database.from_environment(args.url, connections=args.connections),
        table_names,
    )


def _save_outputs(
    sources: SourcePaths | DatabaseSources, args: argparse.Namespace
) -> None:
    period = Period(args.start, args.end)
    panel = run_build(create_session(), sources, args.output, period, args.resume)
    print(f"Saved a panel of {panel.count()} rows for {period} in {args.output}")


def _list(args: argparse.Namespace) -> None:
    """List the jobs that the run command accepts."""
    lines = []
    for package, jobs in groupby(
        catalog.jobs().values(), lambda job: job.__module__.split(".")[1]
    ):
        lines.append(f"{package}:")
        lines += [f"  {job.__name__:30} {job.__doc__.splitlines()[0]}" for job in jobs]
    print("\n".join(lines))


def _run(args: argparse.Namespace) -> None:
    """Run one job and save its result as Parquet."""
    job = catalog.jobs()[args.job]
    available_options = {"period": Period(args.start, args.end), "output": args.output}
    options = {
        name: value
        for name, value in available_options.items()
        if catalog.accepts_parameter(job, name)
    }
    path = f"{args.output}/results/{args.job}"
    job(create_session(), args.sources, **options).write.parquet(path, mode="overwrite")
    print(f"Saved {path}")


def _extract(args: argparse.Namespace) -> None:
    """Extract the four source tables from a database into a source folder."""
    reconciliation_counts(
        extract_sources(create_session(), *_get_database_config(args), args.output)
    ).show(50)


def _stream(args: argparse.Namespace) -> None:
    """Incrementally update a table as new files arrive in the source tables."""
    spark = create_session()
    period = Period(args.start, args.end)
    static_build = Build.from_folder(spark, args.sources, period)
    available_options = {
        "period": period,
        "static": static_build,
        "buckets": args.buckets,
    }
    stream_class = STREAMS[args.job]
    options = {
        name: value
        for name, value in available_options.items()
        if catalog.accepts_parameter(stream_class, name)
    }
    stream_class(spark, args.output, **options).follow(
        args.sources, args.every
    ).awaitTermination()
