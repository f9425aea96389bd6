"""Jobs that load reports from files and queue messages into tables with the history schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skyvigil.operators.reports import (
    deduplicate_reports,
    get_rejected_reports,
    split_suspect_reports,
    to_positions,
    with_invalid_reason,
)
from skyvigil.schemas import HISTORY, REJECTED_MESSAGES, REJECTED_REPORTS, REPORTS
from skyvigil.session import run_concurrently
from skyvigil.sources.messages import decode_reports
from skyvigil.sources.report_files import read_reports
from skyvigil.sources.scratch import materialize, materialize_compact, scratch_scope
from skyvigil.sources.targets import Target


def load_report_files(
    spark: SparkSession,
    landing_dir: str,
    file_format: str,
    accepted: Target,
    rejects: Target,
) -> None:
    """Load a directory of report files. Corrupt, invalid and duplicate records go to `rejects`."""
    reports = read_reports(spark, landing_dir, file_format)
    with scratch_scope(spark):
        if file_format != "parquet":
            # Materialize once: the reports are read several times, and parsing text is expensive.
            reports = materialize_compact(reports)
        suspect_reports, clean_reports = split_suspect_reports(reports)
        deduplicated = materialize_compact(deduplicate_reports(suspect_reports))
        run_concurrently(
            spark,
            lambda: accepted.append(
                to_positions(clean_reports.unionByName(deduplicated)).select(
                    *HISTORY.columns
                ),
                HISTORY,
            ),
            lambda: rejects.append(
                get_rejected_reports(suspect_reports, deduplicated), REJECTED_REPORTS
            ),
        )


def load_messages(
    messages: DataFrame, accepted: Target, dead_letters: Target
) -> DataFrame:
    """Load reports from queue messages. Invalid messages go to `dead_letters` with their original payload.

    Returns each message's decoded columns and `status`: `accepted`, `duplicate` or `invalid`.
    """
    # Parse payloads once, and retain the raw payload only for dead letters.
    decoded = materialize(
        with_invalid_reason(decode_reports(messages)).withColumn(
            "payload", expr("nvl2(reason, payload, NULL)")
        )
    )
    deduplicated = materialize(deduplicate_reports(decoded.select(*REPORTS.columns)))
    run_concurrently(
        messages.sparkSession,
        lambda: accepted.append(to_positions(deduplicated), HISTORY),
        lambda: dead_letters.append(
            decoded.filter("reason IS NOT NULL"), REJECTED_MESSAGES
        ),
    )
    status_sql = "CASE WHEN reason IS NOT NULL THEN 'invalid' WHEN is_first THEN 'accepted' ELSE 'duplicate' END"
    flagged = decoded.join(
        deduplicated.selectExpr("report_id", "true AS is_first"), "report_id", "left"
    )
    return flagged.selectExpr("message_id", f"{status_sql} AS status", *REPORTS.columns)
