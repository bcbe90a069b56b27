"""The command line: build, update, check and query a lake, or run a single query or stream."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from salesmart.catalog import QUERIES, QUERIES_BY_TOPIC
from salesmart.incremental.dimensions import apply_edits
from salesmart.incremental.merges import apply_delivery
from salesmart.jobs.erasure import RETENTION_DAYS, erase_expired, erasure_report
from salesmart.jobs.inventory import lake_totals
from salesmart.jobs.lake import Lake, LakeError, by_day, month_partitioned_table
from salesmart.jobs.refresh import previews, refresh_from_csv
from salesmart.plans.reports import REPORTS, register_views, run_report
from salesmart.quality.quarantine import quarantine
from salesmart.session import get_or_create_session
from salesmart.sources.csv_files import stream_csv
from salesmart.sources.files import Location
from salesmart.sources.schemas import SOURCES, TRANSACTIONS
from salesmart.sources.tables import Table, TableExistsError
from salesmart.streaming import jobs as streaming

# The streaming jobs that need only transaction files, each with the layout of the table it keeps.
STREAMS = {
    "bronze": (streaming.land_bronze, Table),
    "silver": (streaming.maintain_silver, by_day),
    "daily_sales": (
        streaming.maintain_daily_summary,
        lambda place: month_partitioned_table(place, "transaction_date"),
    ),
    "sliding_revenue": (streaming.maintain_sliding_revenue, streaming.window_table),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    try:
        options.command(options)
    except (AnalysisException, FileNotFoundError, LakeError, TableExistsError) as error:
        raise SystemExit(f"salesmart: {str(error).strip().splitlines()[0]}") from error


def refresh(options: argparse.Namespace) -> None:
    """Rebuild all tables of a lake from a folder of CSV files."""
    lake = Lake(_resolve_location(options.lake), options.format, options.mergeable)
    _show_tables(refresh_from_csv(_resolve_location(options.delivery), lake), options)


def update(options: argparse.Namespace) -> None:
    """Merge new, late, corrected and voided transactions into a mergeable lake."""
    lake = Lake.open(_resolve_location(options.lake), resuming="update")
    apply_delivery(lake, Table(_resolve_location(options.updates)).read())
    _show_tables(previews(lake), options)


def edit(options: argparse.Namespace) -> None:
    """Merge edited and new products and customers into a lake, so that all its sales show their current details."""
    lake = Lake.open(_resolve_location(options.lake), resuming="edit")
    apply_edits(
        lake,
        *[
            Table(_resolve_location(uri)).read() if uri else None
            for uri in (options.products, options.customers)
        ],
    )
    _show_tables(previews(lake), options)


def erase(options: argparse.Namespace) -> None:
    """Erase the personal details of inactive accounts from every table of a lake. This cannot be undone."""
    lake = Lake.open(_resolve_location(options.lake), resuming="erase")
    _show_tables(
        {"personal columns": erasure_report(lake, erase_expired(lake, options.days))},
        options,
    )


def check(options: argparse.Namespace) -> None:
    """Quarantine the bronze rows that cleaning discards, and fail unless all tables agree on revenue."""
    lake = Lake.open(_resolve_location(options.lake))
    shown = {"tables": lake_totals(lake)}
    for source in SOURCES:
        rejected = quarantine(
            lake.bronze(source).read(), source, lake.quarantine(source.name)
        )
        shown[f"rejected {source.name}"] = (
            rejected.groupBy("reason").count().orderBy("reason")
        )
    _show_tables(shown, options)
    if shown["tables"].select("revenue").dropna().distinct().count() > 1:
        raise LakeError(f"the tables of {options.lake} disagree on revenue; refresh it")


def preview(options: argparse.Namespace) -> None:
    """Show the first rows of the five summaries."""
    _show_tables(previews(Lake.open(_resolve_location(options.lake))), options)


def report(options: argparse.Namespace) -> None:
    """Run one of the standard SQL reports."""
    lake = Lake.open(_resolve_location(options.lake))
    _show_tables(
        {options.name: run_report(lake.spark, options.name, lake.gold_by_name())},
        options,
    )


def sql(options: argparse.Namespace) -> None:
    """Run a SQL statement over the gold tables."""
    lake = Lake.open(_resolve_location(options.lake))
    register_views(lake.gold_by_name())
    _show_tables({options.statement: lake.spark.sql(options.statement)}, options)


def queries(options: argparse.Namespace) -> None:
    """List the ready-made queries with their purposes."""
    for topic, members in QUERIES_BY_TOPIC.items():
        print(topic)
        for name, query in members.items():
            print(f"  {name:30} {inspect.getdoc(query)}")


def run(options: argparse.Namespace) -> None:
    """Run a ready-made query, and show or store its result."""
    rows = QUERIES[options.name](get_or_create_session(), options.data)
    if options.output:
        Table(_resolve_location(options.output)).write(rows, "error")
    else:
        _show_tables({options.name: rows}, options)


def stream(options: argparse.Namespace) -> None:
    """Keep a table current from the transaction CSV files that arrive in a folder."""
    job, layout = STREAMS[options.job]
    writer = job(
        stream_csv(_resolve_location(options.inbox), TRANSACTIONS),
        layout(_resolve_location(options.table)),
        _resolve_location(options.state),
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _resolve_location(uri: str) -> Location:
    return Location(get_or_create_session(), uri)


def _show_tables(tables: Mapping[str, DataFrame], options: argparse.Namespace) -> None:
    for title, rows in tables.items():
        print(title)
        rows.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    showing = argparse.ArgumentParser(add_help=False)
    showing.add_argument(
        "--rows",
        type=int,
        default=25,
        help="most rows to print of each result (default 25)",
    )
    on_lake = argparse.ArgumentParser(add_help=False, parents=[showing])
    on_lake.add_argument("lake", help="root folder of the stored tables")

    def add(
        command: Callable[[argparse.Namespace], None], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__,
            parents=shared,
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command)
        return own

    own = add(refresh, on_lake)
    own.add_argument(
        "delivery", help="folder with transactions*, products*, customers*, stores*"
    )
    layout = own.add_mutually_exclusive_group()
    layout.add_argument(
        "--format", default="parquet", help="table format (default parquet)"
    )
    layout.add_argument(
        "--mergeable",
        action="store_true",
        help="partition the tables so that update works",
    )

    add(update, on_lake).add_argument(
        "updates", help="Parquet table of raw transactions with received_at"
    )
    own = add(edit, on_lake)
    own.add_argument("--products", help="Parquet table of raw products with changed_at")
    own.add_argument(
        "--customers", help="Parquet table of raw customers with changed_at"
    )

    own = add(erase, on_lake)
    own.add_argument(
        "--days",
        type=int,
        default=RETENTION_DAYS,
        help="days of inactivity (default %(default)s)",
    )

    add(check, on_lake)
    add(preview, on_lake)
    add(report, on_lake).add_argument("name", choices=REPORTS)
    add(sql, on_lake).add_argument("statement")
    add(queries)

    own = add(run, showing)
    own.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="a name listed by the queries command",
    )
    own.add_argument(
        "data",
        help="folder of raw Parquet tables; analyses and models also take a lake",
    )
    own.add_argument("--output", help="store the result as a new Parquet table here")

    own = add(stream)
    own.add_argument("job", choices=STREAMS)
    own.add_argument("inbox", help="folder in which the files arrive")
    own.add_argument("table", help="folder of the table to keep")
    own.add_argument(
        "state", help="folder for this job's progress; give the same one to resume"
    )
    own.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes' (default: catch up and stop)",
    )
    return parser
