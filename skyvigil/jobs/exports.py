"""Jobs that build the three exports from a report log and load exported lines back into tables."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from skyvigil import rules
from skyvigil.operators.geofence import Geofence
from skyvigil.operators.history import get_excess_positions
from skyvigil.operators.reports import get_accepted_positions, get_valid_positions
from skyvigil.operators.silences import detect_silences
from skyvigil.schemas import ARCHIVE, INCURSIONS, MISSING, REJECTED_LINES
from skyvigil.session import run_concurrently
from skyvigil.sources.csv_lines import parse_lines
from skyvigil.sources.scratch import Scratch
from skyvigil.sources.targets import Target

# Schema of each export, keyed by its `export_target` value.
EXPORT_SCHEMAS = {"incursions": INCURSIONS, "missing": MISSING, "archive": ARCHIVE}

# Loaded rows also record the id of their first source line and how many times it was delivered.
LOADED_SCHEMAS = {
    name: table.with_extras(line_id="bigint", copies="bigint")
    for name, table in EXPORT_SCHEMAS.items()
}


def export_incursions(reports: DataFrame, zones: DataFrame, target: Target) -> None:
    """Append one alert for each accepted report and each zone containing it."""
    if target.enabled:
        target.append(
            Geofence(zones).alerts(get_accepted_positions(reports)), INCURSIONS
        )


def export_missing(
    reports: DataFrame,
    target: Target,
    until: datetime,
    timeout: timedelta = rules.SILENCE_TIMEOUT,
) -> None:
    """Append the last known position for each reporting gap before `until`."""
    target.append(
        detect_silences(get_valid_positions(reports), until, timeout), MISSING
    )


def export_archive(
    reports: DataFrame, target: Target, keep: int = rules.RETAINED_REPORTS
) -> None:
    """Append all accepted reports except each drone's latest `keep`."""
    if target.enabled:
        with Scratch(reports.sparkSession) as scratch:
            positions = scratch.table(
                get_accepted_positions(reports).select(*ARCHIVE.columns)
            )
            target.append(get_excess_positions(positions, keep), ARCHIVE)


def load_exports(lines: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Load exported lines into one typed table per export, and return those tables.

    Exports have at-least-once delivery, so identical lines are deduplicated. The tables are written
    to subdirectories of `output_dir`, and invalid lines to its `rejects` subdirectory.
    """
    spark = lines.sparkSession
    deduplicated = lines.groupBy("export_target", "csv_line").agg(
        expr("min(line_id) AS line_id"), expr("count(*) AS copies")
    )
    target_col = col("export_target")
    parsed_dfs = [
        parse_lines(deduplicated.filter(target_col == name), table)
        for name, table in EXPORT_SCHEMAS.items()
    ]
    parsed_dfs.append(
        deduplicated.filter(~target_col.isin(*EXPORT_SCHEMAS)).withColumn(
            "reason", lit("unknown_target")
        )
    )
    targets = {name: Target(f"{output_dir}/{name}") for name in EXPORT_SCHEMAS}
    with Scratch(spark) as scratch:
        parsed = scratch.table(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parsed_dfs)
        )
        valid = parsed.filter("reason IS NULL")
        rejected = parsed.filter("reason IS NOT NULL")
        run_concurrently(
            spark,
            partial(Target(f"{output_dir}/rejects").append, rejected, REJECTED_LINES),
            *(
                partial(
                    targets[name].append,
                    valid.filter(target_col == name),
                    LOADED_SCHEMAS[name],
                )
                for name in EXPORT_SCHEMAS
            ),
        )
    return {
        name: target.read(spark, LOADED_SCHEMAS[name])
        for name, target in targets.items()
    }
