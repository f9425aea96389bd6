"""The jobs as commands, for a shell, `spark-submit` or a scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyvigil import rules
from skyvigil.jobs import archive, exports, ingest, lookups, setup, sweeps, zones
from skyvigil.plans.catalog import get_all_queries
from skyvigil.schemas import MESSAGES, ZONE_UPDATES, ZONES, Table
from skyvigil.session import get_session
from skyvigil.sources.report_files import FILE_FORMATS, read_reports
from skyvigil.sources.store import Store
from skyvigil.sources.targets import TARGET_FORMATS, Outputs, Target
from skyvigil.streaming.feed import Feed, wall_clock
from skyvigil.streaming.jobs import start_monitor
from skyvigil.streaming.recovery import recover_late_reports
from skyvigil.streaming.run import Run

Arguments = argparse.Namespace

# How many rows of a result are printed. `--save` writes all of them.
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that `argv` names, in the active session if there is one."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("skyvigil").setLevel(logging.INFO)
    arguments.run(SparkSession.getActiveSession() or get_session(), arguments)


def _bootstrap(spark: SparkSession, args: Arguments) -> None:
    """Create a store from copies of its tables, unless it exists."""
    setup.bootstrap(spark, args.tables, args.store)


def _update_zones(spark: SparkSession, args: Arguments) -> None:
    """Add or replace zones from a Parquet table of updates."""
    updates = _read_table(spark, ZONE_UPDATES, args.updates)
    zones.apply_zone_updates(
        Store(spark, args.store), updates, Target(args.rejects), args.keep_versions
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Apply a folder of reports to the store."""
    job = ingest.IngestJob(Store(spark, args.store), _build_outputs(args))
    (job.catch_up if args.hourly else job.apply)(
        read_reports(spark, args.reports, args.format)
    )


def _cycle(spark: SparkSession, args: Arguments) -> None:
    """Ingest what is new in a folder of reports, and then alert the overdue drones."""
    reports = read_reports(spark, args.reports, args.format)
    ingest.run_cycle(Store(spark, args.store), reports, args.at, _build_outputs(args))


def _sweep(spark: SparkSession, args: Arguments) -> None:
    """Alert overdue drones and mark them missing."""
    store = Store(spark, args.store)
    missing = _build_outputs(args).missing
    if args.mode == "overdue":
        sweeps.sweep_overdue(store, missing, args.at)
    else:
        bounded = (
            sweeps.sweep_once if args.mode == "once" else sweeps.sweep_until_drained
        )
        bounded(store, missing, args.at, args.band, args.cap)


def _tidy(spark: SparkSession, args: Arguments) -> None:
    """Move surplus history to the archive, compact that, and list folders no longer read."""
    store = Store(spark, args.store)
    archive.archive_excess_history(store)
    archive.compact_archive(store)
    print(*store.superseded_folders(), sep="\n")


def _export(spark: SparkSession, args: Arguments) -> None:
    """Turn a log of reports into the three CSV exports."""
    reports = read_reports(spark, args.reports, args.format)
    outputs = Outputs.under(args.outputs, "csv", tuple(args.off))
    exports.export_incursions(
        reports, _read_table(spark, ZONES, args.zones), outputs.incursions
    )
    exports.export_missing(reports, outputs.missing, args.at)
    exports.export_archive(reports, outputs.archive)


def _monitor(spark: SparkSession, args: Arguments) -> None:
    """Run the live monitor on the report files or queue messages that land in a folder."""
    ticks = wall_clock(spark) if args.wall_clock else None
    if args.messages:
        feed = Feed(
            spark.readStream.schema(MESSAGES.ddl).parquet(args.reports), ticks
        ).decoded()
    else:
        feed = Feed(
            read_reports(spark, args.reports, args.format, streaming=True), ticks
        )
    if args.arrival_clock:
        feed = feed.on_arrival_clock()
    start_monitor(
        feed,
        _build_outputs(args),
        Store(spark, args.store),
        Run(args.progress, args.every),
    ).awaitTermination()


def _recover(spark: SparkSession, args: Arguments) -> None:
    """Alert and archive the reports that came too late for the live monitor."""
    print(
        recover_late_reports(Store(spark, args.store), _build_outputs(args)),
        "late reports were new",
    )


def _drone(spark: SparkSession, args: Arguments) -> None:
    """Show one drone's retained positions, newest first."""
    _write_or_show(
        lookups.get_drone(Store(spark, args.store), args.drone_id), args.save
    )


def _status(spark: SparkSession, args: Arguments) -> None:
    """Show the retained positions per minute, and the number of missing drones."""
    for name, rows in lookups.get_status(Store(spark, args.store))._asdict().items():
        _write_or_show(rows, args.save and f"{args.save}/{name}")


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Answer SQL over the store's tables and views."""
    _write_or_show(
        lookups.run_sql(Store(spark, args.store), args.text, args.parameters), args.save
    )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a folder of tables."""
    _write_or_show(get_all_queries()[args.name](spark, args.tables), args.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyvigil", description="Drone fleet monitoring on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Arguments], None], *folders: str
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for folder in folders:
            added.add_argument(folder, help=f"the folder of the {folder}")
        return added

    command(_bootstrap, "tables", "store")
    cycle = command(_cycle, "reports", "store", "outputs")
    command(_tidy, "store")
    export = command(_export, "reports", "zones", "outputs")
    recover = command(_recover, "store", "outputs")
    status = command(_status, "store")

    update = command(_update_zones, "updates", "store", "rejects")
    update.add_argument(
        "--keep-versions", action="store_true", help="keep every version from now on"
    )

    batch = command(_ingest, "reports", "store", "outputs")
    batch.add_argument(
        "--hourly",
        action="store_true",
        help="one batch per hour, skipping rows seen before",
    )

    sweep = command(_sweep, "store", "outputs")
    sweep.add_argument(
        "--mode", choices=["overdue", "once", "drain"], default="overdue"
    )
    sweep.add_argument(
        "--band", type=_seconds, default=rules.SWEEP_BAND, help="of a pass, in seconds"
    )
    sweep.add_argument(
        "--cap", type=int, default=rules.SWEEP_CAP, help="drones per pass and shard"
    )

    live = command(_monitor, "reports", "store", "outputs", "progress")
    live.add_argument(
        "--every",
        type=_seconds,
        help="seconds between micro-batches; else catch up and stop",
    )
    live.add_argument(
        "--messages", action="store_true", help="the files hold queue messages"
    )
    live.add_argument(
        "--arrival-clock", action="store_true", help="time reports by their arrival"
    )
    live.add_argument(
        "--wall-clock",
        action="store_true",
        help="let deadlines pass while no report comes",
    )

    drone = command(_drone, "store")
    drone.add_argument("drone_id", type=int)

    sql = command(_sql, "store")
    sql.add_argument("text")
    sql.add_argument("parameters", nargs="*", help="one value for each ? in the text")

    query = command(_query, "tables")
    query.add_argument(
        "name",
        choices=list(get_all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )

    for reading in (batch, cycle, export, live):
        reading.add_argument(
            "--format", choices=FILE_FORMATS, default="parquet", help="of the reports"
        )
    for timed in (sweep, cycle, export):
        timed.add_argument(
            "--at",
            type=datetime.fromisoformat,
            default=datetime.now(UTC),
            help="else now",
        )
    for sending in (batch, sweep, cycle, live, recover):
        sending.add_argument(
            "--output-format", choices=TARGET_FORMATS, default="parquet"
        )
    for writing in (batch, sweep, cycle, export, live, recover):
        writing.add_argument(
            "--off",
            nargs="+",
            default=[],
            metavar="OUTPUT",
            help="outputs to switch off",
        )
    for asking in (drone, status, sql, query):
        asking.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
    return parser


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_outputs(args: Arguments) -> Outputs:
    return Outputs.under(args.outputs, args.output_format, tuple(args.off))


def _read_table(spark: SparkSession, table: Table, path: str) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(path)


def _write_or_show(rows: DataFrame, folder: str | None) -> None:
    if folder:
        rows.write.parquet(folder)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)
