"""Command-line interface: `python -m vitrine --help`.

Spark settings, such as the master and `spark.checkpoint.dir`, come from spark-submit.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from vitrine.jobs.database import (
    refresh_full_text_database,
    refresh_normalized_database,
    refresh_star_database,
)
from vitrine.jobs.incremental import INCREMENTAL_JOBS
from vitrine.jobs.landing import LandingRule
from vitrine.jobs.lookups import ITEM_HISTORY, answer_at_their_time, answer_requests
from vitrine.jobs.weekly import STAGES, WeeklyRun, load_landed_artifacts
from vitrine.plans.serving import ITEM_DOCUMENTS, ITEMS
from vitrine.queries.registry import discover_queries
from vitrine.session import build_session
from vitrine.sinks.database import Database
from vitrine.sinks.keyed import export_documents
from vitrine.sinks.warehouse import Warehouse
from vitrine.sources.tables import read_table, stream_table
from vitrine.streaming import deliveries, lines

DEFAULT_SHOW_ROWS = 25
# Maps each streaming job to its entry point and source tables.
STREAMS = {
    "lines": (lines.ingest_lines, ["landed_lines"]),
    "latest-records": (deliveries.maintain_latest_records, ["record_deliveries"]),
    "media-files": (deliveries.append_media_files, ["record_deliveries"]),
    "quality": (deliveries.monitor_weekly_quality, ["record_deliveries"]),
    "items": (
        deliveries.apply_puts_and_deletes,
        ["record_deliveries", "delete_requests"],
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("vitrine").setLevel(logging.INFO)
    args.run(args)


def _weekly(args: Namespace) -> None:
    """Land the publisher's files and rebuild all three models, or resume an interrupted run."""
    rule = LandingRule(args.prefix, args.unit_folder)
    weekly_run = WeeklyRun(
        build_session(),
        args.source,
        args.landing,
        args.warehouse,
        rule,
        args.run_id,
        args.strict,
    )
    _show(weekly_run.run_stage(args.stage) if args.stage else weekly_run.run())


def _database(args: Namespace) -> None:
    """Load a model from a landed run into the database at spark.vitrine.jdbc.url."""
    spark = build_session()
    database = Database.from_session(spark)
    warehouse = Warehouse(spark, args.warehouse)
    artifacts = load_landed_artifacts(warehouse, args.run_id)
    if args.model == "normalized":
        row_counts = refresh_normalized_database(
            artifacts, database, warehouse, strict=args.strict
        )
    elif args.model == "star-full-text":
        row_counts = refresh_full_text_database(artifacts, database, warehouse)
    else:
        row_counts = refresh_star_database(artifacts, database)
    for table, count in row_counts.items():
        print(f"{table}: {count} rows")


def _export(args: Namespace) -> None:
    """Export the stored serving items as JSON Lines for a key-value store, and print the folder."""
    warehouse = Warehouse(build_session(), args.warehouse)
    export_documents(warehouse.read(ITEMS), warehouse, ITEM_DOCUMENTS)
    print(*warehouse.folders(ITEM_DOCUMENTS))


def _lookup(args: Namespace) -> None:
    """Resolve lookup requests against the stored serving items and write to lookup_answers."""
    spark = build_session()
    warehouse = Warehouse(spark, args.warehouse)
    requests = read_table(spark, args.data, "lookup_requests")
    lookup_fn = (
        answer_at_their_time if warehouse.exists(ITEM_HISTORY) else answer_requests
    )
    warehouse.replace("lookup_answers", lookup_fn(requests, warehouse))


def _update(args: Namespace) -> None:
    """Apply deliveries or delete requests to stored tables; the first run loads the catalogue."""
    INCREMENTAL_JOBS[args.job].run(
        args.data, Warehouse(build_session(), args.warehouse)
    )


def _stream(args: Namespace) -> None:
    """Run a streaming job that updates warehouse tables as new input arrives."""
    spark = build_session()
    start_query, tables = STREAMS[args.job]
    streams = [stream_table(spark, args.data, table) for table in tables]
    start_query(
        *streams, Warehouse(spark, args.warehouse), args.interval
    ).awaitTermination()


def _sql(args: Namespace) -> None:
    """Run Spark SQL on the warehouse's tables."""
    spark = build_session()
    Warehouse(spark, args.warehouse).create_views()
    _show(spark.sql(args.statement), args.rows)


def _tables(args: Namespace) -> None:
    """List the folders that hold the warehouse's tables, for other tools to read."""
    warehouse = Warehouse(build_session(), args.warehouse)
    for table in warehouse.tables():
        for folder in (
            warehouse.superseded(table) if args.superseded else warehouse.folders(table)
        ):
            print(table, folder, sep="\t")


def _query(args: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    spark = build_session()
    result = discover_queries()[args.name](spark, args.data)
    if args.save_to:
        Warehouse(spark, args.save_to).replace(args.name, result)
    else:
        _show(result, args.rows)


def _queries(_: Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _show(df: DataFrame, rows: int = DEFAULT_SHOW_ROWS) -> None:
    df.show(rows, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "vitrine", description="Turn catalogue records into data models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    shared_options = {
        "--warehouse": {"required": True, "help": "root folder of the stored tables"},
        "--data": {"required": True, "help": "folder of the input tables"},
        "--run-id": {
            "required": True,
            "help": "name of the weekly run, such as its date",
        },
        "--strict": {
            "action": "store_true",
            "help": "fail on bad input instead of quarantining",
        },
        "--rows": {
            "type": int,
            "default": DEFAULT_SHOW_ROWS,
            "help": "number of rows to show",
        },
    }

    def add_command(
        name: str, handler: Callable[[Namespace], None], *options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **shared_options[option])
        return subparser

    weekly = add_command("weekly", _weekly, "--warehouse", "--run-id", "--strict")
    weekly.add_argument(
        "--source", required=True, help="root folder of the publisher's files"
    )
    weekly.add_argument("--prefix", default="", help="start of the keys to consider")
    weekly.add_argument(
        "--unit-folder", required=True, help="folder name of the unit to land"
    )
    weekly.add_argument("--landing", required=True, help="the landing folder")
    weekly.add_argument("--stage", choices=STAGES, help="run only this stage")

    database = add_command("database", _database, "--warehouse", "--run-id", "--strict")
    database.add_argument("model", choices=["normalized", "star", "star-full-text"])

    add_command("export", _export, "--warehouse")
    add_command("lookup", _lookup, "--data", "--warehouse")

    update = add_command("update", _update, "--data", "--warehouse")
    update.add_argument("job", choices=INCREMENTAL_JOBS)

    stream = add_command("stream", _stream, "--data", "--warehouse")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )

    sql = add_command("sql", _sql, "--warehouse", "--rows")
    sql.add_argument("statement")

    tables = add_command("tables", _tables, "--warehouse")
    tables.add_argument(
        "--superseded", action="store_true", help="list those no longer needed"
    )

    query = add_command("query", _query, "--data", "--rows")
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("--save-to", help="warehouse in which to store the whole result")

    add_command("queries", _queries)
    return parser
