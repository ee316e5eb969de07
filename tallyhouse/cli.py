"""Command-line interface with one subcommand per job, for use with cron, ``spark-submit`` or any scheduler.

Each command prints a one-line JSON summary. The exit code is 1 if a key violation blocked a load,
or if a ledger or an export was rejected, so that a scheduler can alert on it.
"""

from __future__ import annotations

import json
import logging
import os
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from tallyhouse.functions.tariff import Tariff
from tallyhouse.plans import (
    adoption,
    compaction,
    corrections,
    detail,
    drift,
    fetch,
    history,
    ingest,
    mart,
    payments,
    refresh,
    restatement,
    retention,
    staging,
)
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.runtime import build_session
from tallyhouse.sources.pages import COLLECTIONS
from tallyhouse.sources.service import Service
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import ledgers, loads, monitors
from tallyhouse.streaming.runner import REFRESH_INTERVAL, StreamJob
from tallyhouse.tables import (
    ADOPTION,
    API_PAGES,
    APPENDED_TABLES,
    DETAIL,
    DETAIL_STATE_TABLES,
    DETAIL_TABLES,
    MART,
    RAW,
    STAGING,
    STAGING_STATE_TABLES,
    STREAM_LAYERS,
)

# Request headers contain API keys, so they are read from an environment variable as a JSON object.
HEADERS_VARIABLE = "TALLYHOUSE_SOURCE_HEADERS"

CommandResult = dict[str, object]
Command = Callable[[Warehouse, Namespace], CommandResult]

STREAMS: dict[str, Callable[[Warehouse, Namespace], StreamJob]] = {
    "refresh": lambda _, args: loads.refresh_stream(_build_ledger_options(args)),
    "staging": lambda house, _: loads.staging_stream(house),
    "facts": lambda *_: loads.fact_stream(),
    "ledger": lambda house, args: ledgers.fact_ledger_stream(
        house, _build_tariff(args)
    ),
    "source-ledger": lambda _, args: ledgers.source_ledger_stream(_build_tariff(args)),
    "health": lambda *_: monitors.health_stream(),
    "lateness": lambda *_: monitors.lateness_stream(),
}
LOADED_TABLES = {table.name: table for table in DETAIL_TABLES}
ARGUMENTS: dict[str, dict] = {
    "url": {"help": "base URL of the paged service"},
    "landed": {"help": "folder of Parquet files that have landed"},
    "tables": {"help": "folder with one <table>.parquet per table"},
    "before": {"type": datetime.fromisoformat, "help": "first order time to keep"},
    "job": {"choices": STREAMS},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "name of a function in tallyhouse.queries",
    },
    "collection": {"help": "name of a collection in the raw layer"},
    "key_field": {"help": "name of the field that identifies a document"},
    "--adopt": {
        "metavar": "FOLDER",
        "help": "start from the tables exported there, if their keys are sound",
    },
    "--collection": {
        "action": "append",
        "choices": COLLECTIONS,
        "help": "stage just this one; may be repeated",
    },
    "--table": {
        "action": "append",
        "choices": LOADED_TABLES,
        "help": "load just this one; may be repeated",
    },
    "--start": {"type": datetime.fromisoformat, "help": "first order time to take"},
    "--end": {"type": datetime.fromisoformat, "help": "last order time to take"},
    "--at": {
        "type": datetime.fromisoformat,
        "help": "the time of the run; by default, now",
    },
    "--minimum": {
        "action": "store_true",
        "help": "guarantee each tier's minimum pay over the period",
    },
    "--hold-back": {
        "action": "store_true",
        "help": "publish the valid ledger rows even if others are not",
    },
    "--incremental": {
        "action": BooleanOptionalAction,
        "default": True,
        "help": "settle only what has changed",
    },
    "--once": {
        "action": "store_true",
        "help": f"work off what has landed, instead of every {REFRESH_INTERVAL}",
    },
    "--keep": {
        "type": int,
        "default": 100,
        "help": "how many versions of each layer must stay readable",
    },
    "--out": {
        "metavar": "FOLDER",
        "help": "write the result to this new folder instead of showing its first rows",
    },
}
LEDGER_FLAGS = ("--minimum", "--hold-back", "--incremental")
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in a new Spark session and return the exit code."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    summary = run(Warehouse(build_session(), args.warehouse), args)
    print(json.dumps(summary, default=str))
    return int(bool(summary.get("blocked") or summary.get("refused")))


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command-line arguments."""
    parser = ArgumentParser(
        prog="tallyhouse",
        description="Load a courier warehouse and settle what is owed.",
    )
    parser.add_argument(
        "--warehouse", metavar="FOLDER", help="where the layers are kept"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)
    if not args.warehouse and args.command != "query":
        parser.error(f"{args.command} needs --warehouse")
    return args


def run(house: Warehouse, args: Namespace) -> CommandResult:
    """Run a parsed command against a warehouse and return its summary."""
    handler, _ = COMMANDS[args.command]
    return handler(house, args)


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, arguments
        return handler

    return register


@_register_command("init", "--adopt")
def _init(house: Warehouse, args: Namespace) -> CommandResult:
    """Create any missing tables, either empty or from an export."""
    summary: CommandResult = {}
    if args.adopt:
        result = adoption.adopt(house, args.adopt)
        violations = result.report.filter("broken_rows > 0").selectExpr(
            "table_name || '.' || column_name", "broken_rows"
        )
        summary = {
            "refused": not result.adopted,
            "broken_rows": dict(violations.collect()),
        }
    if not summary.get("refused"):
        house.create()
    return summary


@_register_command("poll", "url", "--at")
def _poll(house: Warehouse, args: Namespace) -> CommandResult:
    """Fetch the three collections from the source API into the raw layer."""
    service = Service(args.url, json.loads(os.environ.get(HEADERS_VARIABLE, "{}")))
    return {
        "poll_id": fetch.poll_source(
            service, house.open(RAW), house.open(STAGING), args.at or datetime.now()
        )
    }


@_register_command("archive", "landed")
def _archive(house: Warehouse, args: Namespace) -> CommandResult:
    """Append externally fetched pages to the raw layer."""
    history.archive_pages(
        house.spark.read.schema(API_PAGES.schema).parquet(args.landed), house.open(RAW)
    )
    return {}


@_register_command("stage", "--collection")
def _stage(house: Warehouse, args: Namespace) -> CommandResult:
    """Upsert new, complete scans from the raw layer into staging."""
    return _summarize_staging(
        refresh.stage(house, collections=sorted(set(args.collection or COLLECTIONS)))
    )


@_register_command("ingest", "collection", "key_field")
def _ingest(house: Warehouse, args: Namespace) -> CommandResult:
    """Run a full load of any raw collection into its own staging table, keyed by the given field."""
    load = ingest.FullLoad(args.collection, args.key_field)
    changes = ingest.ingest(house.read(API_PAGES), house.open(STAGING), [load])
    return {"table": load.table.name, "upserted": changes[load].count()}


@_register_command("load", "--table")
def _load(house: Warehouse, args: Namespace) -> CommandResult:
    """Load the dimension and fact tables from staging."""
    table_names = args.table or LOADED_TABLES
    return _summarize_load(
        refresh.load(
            house, [table for table in DETAIL_TABLES if table.name in table_names]
        )
    )


@_register_command("settle", *LEDGER_FLAGS)
def _settle(house: Warehouse, args: Namespace) -> CommandResult:
    """Refresh the ledger and publish it if it passes validation."""
    return _summarize_settlement(
        refresh.run_ledger_job(house, _build_ledger_options(args))
    )


@_register_command("refresh", *LEDGER_FLAGS)
def _refresh(house: Warehouse, args: Namespace) -> CommandResult:
    """Run the stage, load and settle steps in order."""
    result = refresh.refresh(house, options=_build_ledger_options(args))
    return (
        _summarize_staging(result.staging)
        | _summarize_load(result.detail)
        | _summarize_settlement(result.ledger)
    )


@_register_command("pay", "--at")
def _pay(house: Warehouse, args: Namespace) -> CommandResult:
    """Record the payments due for settlement periods that have ended."""
    return {
        "payments": payments.run_payments(
            house.open(MART), args.at or datetime.now()
        ).count()
    }


@_register_command("backfill", "--start", "--end")
def _backfill(house: Warehouse, args: Namespace) -> CommandResult:
    """Backfill staging from the raw layer for a range of order times, ignoring the cursor."""
    changes = staging.backfill_deliveries(
        house.read(API_PAGES), house.open(STAGING), args.start, args.end
    )
    return {"upserted": changes.count()}


@_register_command("correct")
def _correct(house: Warehouse, _: Namespace) -> CommandResult:
    """Load rows skipped by the cursors, link unresolved facts and propagate name changes."""
    changes = corrections.apply_detail_corrections(
        house.open(STAGING), house.open(DETAIL)
    )
    return {name: df.count() for name, df in changes.items()}


@_register_command("restate", *LEDGER_FLAGS)
def _restate(house: Warehouse, args: Namespace) -> CommandResult:
    """Merge late source corrections into the stored orders and facts, then refresh the ledger."""
    result = restatement.restate(
        *map(house.open, (STAGING, DETAIL, MART)), _build_ledger_options(args)
    )
    return {
        table.name: df.count() for table, df in result.corrected.items()
    } | _summarize_settlement(result.ledger)


@_register_command("replay-quarantine")
def _replay_quarantine(house: Warehouse, _: Namespace) -> CommandResult:
    """Load quarantined deliveries that the known rewrite rules can repair."""
    return dict(
        drift.replay_quarantine(house.open(STAGING), house.open(DETAIL))
        .groupBy("outcome")
        .count()
        .collect()
    )


@_register_command("trim-staging", "before")
def _trim_staging(house: Warehouse, args: Namespace) -> CommandResult:
    """Move older deliveries that are already loaded and unchanged from staging to an archive table."""
    return {
        "archived": retention.archive_deliveries(
            house.open(STAGING), house.open(DETAIL), args.before
        ).count()
    }


@_register_command("compact")
def _compact(house: Warehouse, _: Namespace) -> CommandResult:
    """Compact the small appends in each table."""
    return {
        table.name: compaction.compact(house.open(table.layer), table)
        for table in APPENDED_TABLES
    }


@_register_command("expired", "--keep")
def _expired(house: Warehouse, args: Namespace) -> CommandResult:
    """List directories that no retained version references. Nothing is deleted."""
    layers = (RAW, STAGING, DETAIL, MART, ADOPTION, *STREAM_LAYERS)
    return {
        "expired": [
            path
            for layer in layers
            for path in house.open(layer).expired_paths(args.keep)
        ]
    }


@_register_command("star")
def _star(house: Warehouse, _: Namespace) -> CommandResult:
    """Publish the facts joined to their dimensions as one denormalized table."""
    mart.export_star(house.open(DETAIL), house.open(MART))
    return {}


@_register_command("stream", "job", "landed", "--once", *LEDGER_FLAGS)
def _stream(house: Warehouse, args: Namespace) -> CommandResult:
    """Run a streaming job on a landing directory."""
    query = STREAMS[args.job](house, args).start(
        house, args.landed, every=None if args.once else REFRESH_INTERVAL
    )
    query.awaitTermination()
    return {}


@_register_command("export", "tables")
def _export(house: Warehouse, args: Namespace) -> CommandResult:
    """Export the raw, staging and detail tables to a new directory."""
    # Open downstream layers first so that no snapshot is ahead of its upstream layer.
    layers = {name: house.open(name) for name in (DETAIL, STAGING, RAW)}
    for table in (API_PAGES, *STAGING_STATE_TABLES, *DETAIL_STATE_TABLES):
        # Revisions are only meaningful in the warehouse that assigned them.
        layers[table.layer].read(table).drop("revision").write.parquet(
            table.path_in(args.tables)
        )
    return {}


@_register_command("query", "query", "tables", "--out")
def _query(house: Warehouse, args: Namespace) -> CommandResult:
    """Run a report, or a dry run of a job, on exported tables."""
    result_df = QUERIES[args.query](house.spark, args.tables)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show()
    return {}


def _build_tariff(args: Namespace) -> Tariff:
    return Tariff(period_minimum=args.minimum)


def _build_ledger_options(args: Namespace) -> mart.LedgerOptions:
    return mart.LedgerOptions(_build_tariff(args), args.hold_back, args.incremental)


def _summarize_staging(result: staging.StagingRun) -> CommandResult:
    return {"deliveries_cursor": result.next_cursor}


def _summarize_load(result: detail.DetailRun) -> CommandResult:
    blocked_tables = [
        table.name for table, load in result.loads.items() if load.blocked
    ]
    return {"cursors": result.next_cursors, "blocked": blocked_tables}


def _summarize_settlement(result: mart.LedgerRefresh) -> CommandResult:
    return {"refresh_no": result.refresh_no, "refused": not result.published}
