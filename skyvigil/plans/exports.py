"""Queries that write CSV exports and read them back."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyvigil.jobs import exports
from skyvigil.jobs.ingest import run_cycle
from skyvigil.jobs.setup import attach
from skyvigil.plans.common import FLAT_POSITION, WATCH_END, resolve_work_dir
from skyvigil.schemas import ARCHIVE, EXPORT_LINES, INCURSIONS, MISSING, REPORTS, ZONES
from skyvigil.sources.csv_lines import read_lines
from skyvigil.sources.tables import DataFolder
from skyvigil.sources.targets import Outputs


def export_incursions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export incursion alerts to CSV and return the exported lines."""
    data = DataFolder(spark, data_dir)
    target = _create_csv_outputs(spark, work_dir).incursions
    exports.export_incursions(data.read(REPORTS), data.read(ZONES), target)
    return read_lines(spark, INCURSIONS, target.path)


def export_missing(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    until: datetime = WATCH_END,
) -> DataFrame:
    """Export missing-drone alerts to CSV and return the exported lines."""
    target = _create_csv_outputs(spark, work_dir).missing
    exports.export_missing(DataFolder(spark, data_dir).read(REPORTS), target, until)
    return read_lines(spark, MISSING, target.path)


def export_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export reports older than each drone's latest ten to CSV and return the exported lines."""
    target = _create_csv_outputs(spark, work_dir).archive
    exports.export_archive(DataFolder(spark, data_dir).read(REPORTS), target)
    return read_lines(spark, ARCHIVE, target.path)


def ingest_sweep_export(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = WATCH_END,
) -> DataFrame:
    """Run one ingest and sweep cycle on a store and return the records from its three CSV targets."""
    data = DataFolder(spark, data_dir)
    output_dir = resolve_work_dir(spark, work_dir, "cycle")
    outputs = Outputs.under(output_dir, "csv")
    run_cycle(attach(data, f"{output_dir}/store"), data.read(REPORTS), as_of, outputs)
    tables_by_target = {
        "incursions": INCURSIONS,
        "missing": MISSING,
        "archive": ARCHIVE,
    }
    labelled_dfs = (
        getattr(outputs, name).read(spark, table).withColumn("export_target", lit(name))
        for name, table in tables_by_target.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    ).select("export_target", *FLAT_POSITION, "location_name", "distance_from_metres")


def export_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load previous exports into typed tables and return the valid, deduplicated records."""
    lines_df = DataFolder(spark, data_dir).read(EXPORT_LINES)
    tables = exports.load_exports(
        lines_df, resolve_work_dir(spark, work_dir, "export-load")
    )
    labelled_dfs = (
        df.withColumn("export_target", lit(name)) for name, df in tables.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    ).selectExpr(
        "line_id AS first_line_id",
        "copies",
        "export_target",
        *FLAT_POSITION,
        "location_is_stale",
        "location_name",
        "distance_from_metres",
    )


def _create_csv_outputs(spark: SparkSession, work_dir: str | None) -> Outputs:
    return Outputs.under(resolve_work_dir(spark, work_dir, "export"), "csv")
