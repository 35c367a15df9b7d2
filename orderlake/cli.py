"""Run the warehouse jobs from a shell or a scheduler.

The exit status is 1 if a run is blocked by its data tests or fails on faulty data, else 0.
"""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderlake.audits import queries as audit_queries
from orderlake.audits.loads import find_blocking_documents
from orderlake.learning import queries as learning_queries
from orderlake.mining import queries as mining_queries
from orderlake.operators.checks import Check, quality_gate
from orderlake.orders import queries as order_queries
from orderlake.orders.documents import read_collection
from orderlake.orders.staging import SILVER_CHECKS
from orderlake.plans import daily, incremental, load, marts, status_history, transform
from orderlake.plans import queries as job_queries
from orderlake.plans.publish import publish_mart
from orderlake.plans.quarantine import quarantine_invalid_lines
from orderlake.plans.run_log import catch_up
from orderlake.plans.tables import ORDER_ITEMS, RAW_ORDERS, SALES_MART
from orderlake.reports import dashboard
from orderlake.reports import queries as report_queries
from orderlake.session import build_session
from orderlake.sources import exports
from orderlake.sources.database import Database
from orderlake.sources.warehouse import TableSpec, Warehouse
from orderlake.streaming import events, ingest, monitors
from orderlake.streaming import queries as stream_queries

_QUERY_MODULES = (
    job_queries,
    stream_queries,
    order_queries,
    report_queries,
    audit_queries,
    mining_queries,
    learning_queries,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

STREAMS = {
    "bronze": ingest.ingest_available,
    "mart": ingest.keep_mart_current,
    "new-orders": events.announce_new_orders,
    "refunds": events.match_refunds,
    "quality": monitors.monitor_quality,
    "payment-failures": monitors.track_payment_failures,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Carry out one command, print its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    try:
        result = args.command(args)
    except transform.StagingError as error:
        logging.error("%s. The blockers command lists all such documents.", error)
        result = transform.RunReport("failed")
    if isinstance(result, transform.RunReport):
        print(json.dumps(asdict(result)))
        return int(result.outcome != "published")
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    elif result is not None:
        print(result)
    return 0


def _daily(args: Namespace) -> transform.RunReport:
    """Load the order collection, rebuild silver, test it and rebuild the sales mart."""
    warehouse = _warehouse(args)
    source = _read_collection(args)
    return daily.run_daily(
        warehouse, source, args.time, args.incremental, _read_checks(args)
    )


def _load_collection(args: Namespace) -> int:
    """Upsert the typed order collection into bronze."""
    return load.load_collection(_warehouse(args), _read_collection(args), args.time)


def _load_export(args: Namespace) -> int:
    """Upsert a JSON-lines export that holds each document once into bronze."""
    documents = exports.scan_documents(build_session(), args.export)
    return load.load_raw(_warehouse(args), documents, args.time)


def _land(args: Namespace) -> None:
    """Add a JSON-lines export to a landing folder as one load."""
    exports.land_export(build_session(), args.export, args.landing, args.time)


def _screen(args: Namespace) -> str:
    """Split a landing folder into sound and quarantined lines; print where the sound ones are."""
    return quarantine_invalid_lines(_read_landing_lines(args), args.into)


def _load_landing(args: Namespace) -> int:
    """Upsert the new loads of a landing folder into bronze."""
    return load.load_new_exports(_warehouse(args), _read_landing_lines(args))


def _transform(args: Namespace) -> transform.RunReport:
    """Rebuild silver from the stored bronze, test it and rebuild the sales mart."""
    run = incremental.transform_changes if args.incremental else transform.transform
    return run(_warehouse(args), checks=_read_checks(args))


def _test(args: Namespace) -> DataFrame:
    """Report the data tests of the stored silver."""
    return quality_gate(_warehouse(args)[ORDER_ITEMS].read(), _read_checks(args))


def _catch_up(args: Namespace) -> DataFrame:
    """Do the daily job for each load of a landing folder that is not in the run log."""
    return catch_up(_warehouse(args), _read_landing_lines(args), _read_checks(args))


def _blockers(args: Namespace) -> DataFrame:
    """List the bronze documents that make staging or a data test fail."""
    return find_blocking_documents(_warehouse(args)[RAW_ORDERS].read())


def _backfill(args: Namespace) -> None:
    """Rebuild the mart's days from START up to but excluding END."""
    incremental.backfill_mart(
        _warehouse(args), args.start, args.end, _read_aliases(args)
    )


def _gold(args: Namespace) -> None:
    """Rebuild the other gold tables from silver."""
    marts.rebuild_gold(_warehouse(args), args.table or marts.GOLD_TABLES)


def _history(args: Namespace) -> None:
    """Merge the new loads of a landing folder into the history of payment statuses."""
    status_history.update_status_history(_warehouse(args), _read_landing_lines(args))


def _stream(args: Namespace) -> None:
    """Take the files that reached a landing folder since the stream's last start, then stop."""
    options = {"city_aliases": _read_aliases(args)} if args.name == "new-orders" else {}
    lines = exports.stream_lines(build_session(), args.landing)
    STREAMS[args.name](_warehouse(args), lines, **options)


def _publish(args: Namespace) -> None:
    """Replace the copy of the sales mart in a relational database."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    publish_mart(_warehouse(args), Database(build_session(), args.url, properties))


def _dashboard(args: Namespace) -> DataFrame:
    """Compute the headline, weekly and city panels from the stored mart."""
    mart = _warehouse(args)[SALES_MART].read_days(args.start, args.end)
    chosen = dashboard.filter_mart(mart, args.start, args.end, args.city, args.state)
    return dashboard.dashboard_panels(chosen)


def _unused(args: Namespace) -> str:
    """List the data folders and files that a table's last versions do not need."""
    table = _warehouse(args)[TableSpec(args.table, args.layer)]
    return "\n".join(table.unused_folders(args.keep))


def _query(args: Namespace) -> DataFrame:
    """Run a named query on a dataset."""
    return QUERIES[args.name](build_session(), args.dataset)


def _queries(args: Namespace) -> str:
    """List the named queries."""
    return "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}" for name, query in QUERIES.items()
    )


def _warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, args.schema_prefix)


def _read_collection(args: Namespace) -> DataFrame:
    options = dict(option.split("=", 1) for option in args.option)
    return read_collection(build_session(), args.source, args.format, options)


def _read_checks(args: Namespace) -> Sequence[Check]:
    if not args.checks:
        return SILVER_CHECKS
    return [Check(**declared) for declared in json.loads(args.checks.read_text())]


def _read_landing_lines(args: Namespace) -> DataFrame:
    return exports.read_lines(build_session(), args.landing)


def _read_aliases(args: Namespace) -> DataFrame | None:
    return build_session().read.parquet(args.aliases) if args.aliases else None


def _build_parser() -> ArgumentParser:
    def argument(name: str, help_text: str, **options: object) -> ArgumentParser:
        parent = ArgumentParser(add_help=False)
        parent.add_argument(name, help=help_text, **options)
        return parent

    def day(name: str, help_text: str) -> ArgumentParser:
        return argument(name, help_text, type=date.fromisoformat)

    warehouse = [
        argument("--warehouse", "the warehouse's root folder", required=True),
        argument(
            "--schema-prefix",
            "put ahead of the layers' names in the catalog",
            default="",
        ),
    ]
    collection = [
        argument("--source", "the path of the collection, if its format takes one"),
        argument(
            "--format", "a Spark data source (default: parquet)", default="parquet"
        ),
        argument(
            "--option", "NAME=VALUE for the data source", action="append", default=[]
        ),
    ]
    result = [
        argument("--output", "a new folder for the whole result, as Parquet"),
        argument(
            "--rows", "how many rows to print without --output", type=int, default=20
        ),
    ]
    now = datetime.now(UTC).replace(tzinfo=None)
    time = argument(
        "--time",
        "the time of the load (default: now)",
        type=datetime.fromisoformat,
        default=now,
    )
    export = argument("export", "a JSON-lines file, or a folder of them")
    landing = argument("--landing", "the landing folder", required=True)
    aliases = argument("--aliases", "a Parquet table of city spellings: spelling, city")
    changes_only = argument(
        "--incremental", "restate only what changed", action="store_true"
    )
    checks = argument(
        "--checks", "a JSON list of tests: kind, column, values", type=Path
    )

    commands = {
        _daily: [*warehouse, *collection, time, changes_only, checks],
        _load_collection: [*warehouse, *collection, time],
        _load_export: [*warehouse, export, time],
        _land: [export, landing, time],
        _screen: [
            landing,
            argument("--into", "a new folder for the lines", required=True),
        ],
        _load_landing: [*warehouse, landing],
        _transform: [*warehouse, changes_only, checks],
        _test: [*warehouse, checks, *result],
        _catch_up: [*warehouse, landing, checks, *result],
        _blockers: [*warehouse, *result],
        _backfill: [
            *warehouse,
            day("start", "the first day"),
            day("end", "the day after the last"),
            aliases,
        ],
        _gold: [
            *warehouse,
            argument(
                "--table", "default: all", action="append", choices=marts.GOLD_TABLES
            ),
        ],
        _history: [*warehouse, landing],
        _stream: [
            argument("name", "the stream", choices=STREAMS),
            *warehouse,
            landing,
            aliases,
        ],
        _publish: [
            *warehouse,
            argument("--url", "the database's JDBC URL", required=True),
            argument(
                "--properties",
                "a JSON file with user, password and the like",
                type=Path,
            ),
        ],
        _dashboard: [
            *warehouse,
            day("--start", "the first day"),
            day("--end", "the day after the last"),
            argument("--city", "may be repeated", action="append"),
            argument("--state", "may be repeated", action="append"),
            *result,
        ],
        _unused: [
            *warehouse,
            argument("layer", "such as bronze"),
            argument("table", "such as orders"),
            argument("--keep", "how many versions stay readable", type=int, default=7),
        ],
        _query: [
            argument(
                "name", "see the queries command", choices=QUERIES, metavar="name"
            ),
            argument("dataset", "a folder of <table>.parquet"),
            *result,
        ],
        _queries: [],
    }
    parser = ArgumentParser(prog="orderlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in commands.items():
        name, text = command.__name__.strip("_").replace("_", "-"), command.__doc__
        subparser = subparsers.add_parser(
            name, parents=arguments, help=text, description=text
        )
        subparser.set_defaults(command=command)
    return parser
