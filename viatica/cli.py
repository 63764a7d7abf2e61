"""The command line: one command per phase or change job, and any ready-made query by name."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viatica.catalog import QUERIES
from viatica.changes.late_payments import merge_postings, refresh_gold
from viatica.changes.refresh import merge_feeds
from viatica.changes.revisions import delete_withdrawn, record_revisions, upsert_trips
from viatica.layers.silver import open_silver
from viatica.model import (
    DEFAULT_YEAR,
    ENTITIES,
    PAYMENTS,
    TICKETS,
    TRIPS,
    Entity,
    get_table_by_name,
)
from viatica.plans.analysis import run_analysis, run_sql
from viatica.plans.extraction import add_csv_files, load_archives
from viatica.plans.full_run import run_all_phases
from viatica.plans.gate import run_with_quality_gate
from viatica.plans.repair import apply_repairs, export_rejected
from viatica.plans.setup import create_tables
from viatica.plans.strict import run_strict_load
from viatica.plans.transformation import BreachError, rebuild_silver
from viatica.quality.integrity import IntegrityError
from viatica.session import start_session
from viatica.sources.archives import read_zip_files
from viatica.sources.inputs import (
    ARCHIVES,
    BYTES_PER_BATCH,
    POSTINGS,
    RAW_INPUTS,
    REVISIONS,
    Input,
)
from viatica.sources.warehouse import MissingTableError, Warehouse
from viatica.streaming import ingest, overpayments, totals, trip_state, withdrawals

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]

RECORD_KINDS = {entity.name: entity for entity in ENTITIES}
STREAMS = (
    "archives",
    "payment-totals",
    "daily-tickets",
    "trip-states",
    "overpayments",
    "withdrawals",
)


class _PartlyFailed(Exception):
    """A job has reported a failure among its ``outcomes``."""

    def __init__(self, outcomes: DataFrame) -> None:
        super().__init__("wrong rows have stopped a strict load")
        self.outcomes = outcomes


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        print(
            "\n".join(
                f"{name:34}{function.__doc__}" for name, function in QUERIES.items()
            )
        )
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        _save_or_show(args.command(start_session(), args), args)
    except (MissingTableError, IntegrityError, BreachError, _PartlyFailed) as error:
        if isinstance(error, _PartlyFailed):
            _save_or_show(error.outcomes, args)
        raise SystemExit(f"viatica: {error}") from error


def setup(spark: SparkSession, args: Arguments) -> DataFrame:
    """Create the raw and silver tables, empty, replacing earlier ones."""
    return create_tables(_warehouse(spark, args))


def extract(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the downloaded archives into the raw tables."""
    return load_archives(
        _warehouse(spark, args), _read_archives(spark, args), args.year
    )


def transform(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the silver tables from the raw ones."""
    return rebuild_silver(
        _warehouse(spark, args),
        _get_raw_reader(spark, args.data),
        relink=args.relink,
        strict=args.strict,
    )


def vet_archives(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load each stored archive strictly and on its own, into side tables, to show which ones are faulty."""
    return _raise_on_failure(run_strict_load(_warehouse(spark, args)))


def gate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Transform strictly, and publish gold and the reports only if no row is wrong."""
    return _raise_on_failure(
        run_with_quality_gate(
            _warehouse(spark, args), args.output, _get_raw_reader(spark, args.data)
        )
    )


def analyse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish gold and write the headline reports."""
    return run_analysis(_warehouse(spark, args), args.output)


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run setup, extract, transform and analyse in order."""
    warehouse = _warehouse(spark, args)
    archives = _read_archives(spark, args)
    return run_all_phases(
        warehouse, archives, args.output, args.year, args.run_id, strict=args.strict
    )


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer SQL over the stored tables and the gold view."""
    return run_sql(_warehouse(spark, args), args.text)


def export_refused(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the rows that silver rejected as CSV files, for repair."""
    folder = export_rejected(
        _warehouse(spark, args), RECORD_KINDS[args.kind], args.output
    )
    return spark.sql("SELECT ? AS folder", [folder])


def repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Put the corrected records of an export in the place of their raw rows, and update silver."""
    warehouse = _warehouse(spark, args)
    counts = apply_repairs(warehouse, RECORD_KINDS[args.kind], args.path)
    rebuild_silver(warehouse)
    return counts


def add_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add CSV files in the source format to a raw table."""
    raw = add_csv_files(_warehouse(spark, args), RECORD_KINDS[args.kind], args.path)
    return raw.selectExpr("count(*) AS row_count")


def merge_payments(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge late payments into silver and bring gold up to date."""
    warehouse = _warehouse(spark, args)
    merge_postings(warehouse, POSTINGS.read(spark, args.data))
    return refresh_gold(warehouse)


def apply_revisions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply republished and new trips to silver, and delete withdrawn ones with their children."""
    warehouse = _warehouse(spark, args)
    winners = record_revisions(warehouse, REVISIONS.read(spark, args.data))
    deleted = delete_withdrawn(warehouse, winners)
    upsert_trips(warehouse, winners)
    return deleted


def refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge one batch of revisions and late payments into silver and gold, and write the reports."""
    warehouse = _warehouse(spark, args)
    merge_feeds(
        warehouse,
        REVISIONS.read(spark, args.data),
        POSTINGS.read(spark, args.data),
        _get_raw_reader(spark, args.raw),
    )
    return run_analysis(warehouse, args.output)


def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a stream over the input files that it has not seen yet, and show its table."""
    warehouse = _warehouse(spark, args)
    every = args.every

    def feed(table: Input) -> DataFrame:
        return table.stream(spark, args.data, args.batch_bytes)

    match args.name:
        case "archives":
            running = ingest.start_archive_ingest(
                warehouse, feed(ARCHIVES), args.year, every
            )
            result = ingest.loaded_contents
        case "payment-totals":
            trips = warehouse.read(TRIPS.silver)
            target = get_table_by_name(args.totals_table)
            running = totals.start_payment_totals(
                warehouse, feed(RAW_INPUTS[PAYMENTS]), trips, every, target
            )
            result = partial(totals.payment_totals, target=target)
        case "daily-tickets":
            running = totals.start_daily_tickets(
                warehouse,
                feed(RAW_INPUTS[TICKETS]),
                warehouse.read(TRIPS.silver),
                every,
            )
            result = totals.daily_tickets
        case "trip-states":
            running = trip_state.start_trip_states(warehouse, feed(REVISIONS), every)
            result = trip_state.trip_states
        case "overpayments":
            silver = warehouse.read(TRIPS.silver), warehouse.read(PAYMENTS.silver)
            running = overpayments.start_overpayment_alerts(
                warehouse, feed(POSTINGS), *silver, every
            )
            result = overpayments.current_alerts
        case _:
            feeds = (feed(REVISIONS), feed(POSTINGS))
            typical = POSTINGS.read(spark, args.data)
            running = withdrawals.start_withdrawal_monitor(
                warehouse, *feeds, every=every, typical=typical, lanes=args.lanes
            )
            result = withdrawals.payments_after_withdrawal
    running.awaitTermination()
    return result(warehouse)


def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the small files of a table that feeds or streams have appended to."""
    ordered = {
        table.name: table
        for table in (overpayments.ACCOUNTS, overpayments.TRACKED_POSTINGS)
    }
    table = ordered.get(args.table) or get_table_by_name(args.table)
    return _warehouse(spark, args).compact(table).selectExpr("count(*) AS row_count")


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query on a folder of input tables or on a warehouse."""
    return QUERIES[args.name](spark, args.data)


def _save_or_show(result: DataFrame, args: Arguments) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=120)


def _raise_on_failure(outcomes: DataFrame) -> DataFrame:
    if not outcomes.filter("status = 'failed'").isEmpty():
        raise _PartlyFailed(outcomes)
    return outcomes


def _get_raw_reader(
    spark: SparkSession, folder: str | None
) -> Callable[[Entity], DataFrame] | None:
    return open_silver(spark, folder).raw if folder else None


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.schema)


def _read_archives(spark: SparkSession, args: Arguments) -> DataFrame:
    return (
        read_zip_files(spark, args.zips)
        if args.zips
        else ARCHIVES.read(spark, args.data)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="viatica", description="A Spark warehouse for official travel."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    data = {"metavar": "FOLDER", "help": "folder of input tables"}

    def add(command: Command, *, stored: bool = True) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        if stored:
            sub.add_argument(
                "--warehouse",
                required=True,
                metavar="FOLDER",
                help="where the tables are stored",
            )
            sub.add_argument(
                "--schema",
                default="viatica",
                help="their schema in the catalog (default: %(default)s)",
            )
        sub.add_argument(
            "--rows",
            type=int,
            default=50,
            help="result rows to print (default: %(default)s)",
        )
        sub.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new folder instead",
        )
        return sub

    commands.add_parser(
        "list", help="Print each ready-made query with its purpose."
    ).set_defaults(command=None)
    add(setup)
    add(vet_archives)
    extracting = add(extract)
    transforming = add(transform)
    analysing = add(analyse)
    running = add(run)
    add(compact).add_argument("table", help="the table's name")
    add(sql).add_argument("text", help="a SQL statement")
    merging = add(merge_payments)
    revising = add(apply_revisions)
    streaming = add(stream)
    exporting = add(export_refused)
    adding = add(add_csv)
    querying = add(query, stored=False)
    gating = add(gate)
    repairing = add(repair)
    refreshing = add(refresh)

    for sub in (extracting, running):
        source = sub.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--zips", metavar="PATH", help="a zip file or a folder of them"
        )
        source.add_argument("--data", **data)
    for sub in (extracting, running, streaming):
        sub.add_argument(
            "--year",
            type=int,
            default=DEFAULT_YEAR,
            help="year in the CSV names (default: %(default)s)",
        )
    for sub in (analysing, running, exporting, gating, refreshing):
        sub.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="where the files are written",
        )
    for sub in (exporting, adding, repairing):
        sub.add_argument("kind", choices=RECORD_KINDS)
    for sub in (merging, revising, refreshing, streaming, querying):
        sub.add_argument("--data", required=True, **data)
    for sub, flag in (
        (transforming, "--data"),
        (gating, "--data"),
        (refreshing, "--raw"),
    ):
        sub.add_argument(
            flag,
            metavar="FOLDER",
            help="take the raw tables from here, not from the warehouse",
        )
    for sub in (transforming, running):
        sub.add_argument(
            "--strict",
            action="store_true",
            help="fail at the first table with a wrong row",
        )
    for sub in (adding, repairing):
        sub.add_argument("path", help="a CSV file or a folder of them")

    transforming.add_argument(
        "--relink", action="store_true", help="match trip ids ignoring case and accents"
    )
    running.add_argument(
        "--run-id", help="name of the run; a restart under it skips the finished phases"
    )
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as every '5 minutes'"
    )
    streaming.add_argument(
        "--batch-bytes",
        type=int,
        default=BYTES_PER_BATCH,
        help="most input per micro-batch",
    )
    streaming.add_argument(
        "--lanes",
        type=int,
        help="salts that the busy trips share in the withdrawals stream",
    )
    streaming.add_argument(
        "--totals-table",
        default=totals.LIVE_PAYMENTS_BY_BODY.name,
        help="for payment-totals (default: %(default)s)",
    )
    querying.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    return parser
