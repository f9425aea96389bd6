"""Batch and streaming reader for report files in Parquet, CSV or JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession

from skyvigil.schemas import REPORTS

# Column holding the raw text of a record that failed to parse. Null for all other records.
CORRUPT_RECORD_COLUMN = "unreadable_record"

_TEXT_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "timeZone": "UTC",
}
_OPTIONS = {
    "parquet": {},
    "csv": {**_TEXT_OPTIONS, "header": "true"},
    "json": _TEXT_OPTIONS,
}
FILE_FORMATS = tuple(_OPTIONS)


def read_reports(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    *,
    streaming: bool = False,
    **options: str,
) -> DataFrame:
    """Read the report files at `path`, adding `CORRUPT_RECORD_COLUMN`.

    A corrupt record never fails the job: its raw text is kept in that column, and report validation
    rejects it. CSV files must have a header and follow the schema's column order. Text timestamps are
    ISO 8601 and default to UTC. `options`, such as `maxFilesPerTrigger`, are passed to the reader.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"unknown report format {file_format!r}; use one of {FILE_FORMATS}"
        )
    reader = spark.readStream if streaming else spark.read
    return (
        reader.format(file_format)
        .schema(REPORTS.with_extras(**{CORRUPT_RECORD_COLUMN: "string"}).ddl)
        .options(**{**_OPTIONS[file_format], **options})
        .load(path)
    )
