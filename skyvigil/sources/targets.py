"""Output targets: append-only folders read by downstream systems."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skyvigil.schemas import Table
from skyvigil.sources import csv_lines, files
from skyvigil.sources.messages import KEYED_MESSAGES, from_messages, to_messages
from skyvigil.sources.scratch import COMPRESSION_OPTIONS
from skyvigil.sources.tables import create_empty_df

TARGET_FORMATS = ("parquet", "csv", "messages")


@dataclass(frozen=True)
class Target:
    """An output folder for one record type. Writes are no-ops unless the target is `enabled`.

    The format is `parquet`, `csv` (see `csv_lines`), or `messages`: Parquet files of keys and
    JSON values, for a folder that emulates or feeds a message queue. CSV consumers expect a
    fixed schema, so CSV output omits a table's extra columns.
    """

    path: str
    format: str = "parquet"
    enabled: bool = True

    def __post_init__(self) -> None:
        if self.format not in TARGET_FORMATS:
            raise ValueError(
                f"unknown target format {self.format!r}; use one of {TARGET_FORMATS}"
            )

    def append(self, df: DataFrame, table: Table) -> None:
        """Append `df` to the target using the schema of `table`."""
        if self.enabled:
            encoded_df, file_format, options = self._encode(df, table)
            encoded_df.write.mode("append").format(file_format).options(**options).save(
                self.path
            )

    def stream_writer(self, df: DataFrame, table: Table) -> DataStreamWriter:
        """Return a streaming writer that appends each row of `df` exactly once."""
        encoded_df, file_format, options = self._encode(df, table)
        writer = encoded_df.writeStream.format(file_format if self.enabled else "noop")
        return writer.options(path=self.path, **options)

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read all rows in the target using the schema of `table`."""
        if not files.exists(spark, self.path):
            return create_empty_df(spark, table)
        if self.format == "csv":
            df = csv_lines.read_rows(spark, table.without_extras(), self.path)
            return df.unionByName(
                create_empty_df(spark, table), allowMissingColumns=True
            )
        reader = spark.read.option("recursiveFileLookup", True)
        if self.format == "messages":
            messages_df = reader.schema(KEYED_MESSAGES.ddl).parquet(self.path)
            return from_messages(messages_df, table).select(*table.columns)
        return reader.schema(table.ddl).parquet(self.path)

    def _encode(
        self, df: DataFrame, table: Table
    ) -> tuple[DataFrame, str, dict[str, str]]:
        if self.format == "csv":
            return (
                csv_lines.to_fields(df, table.without_extras()),
                "csv",
                csv_lines.WRITE_OPTIONS,
            )
        if self.format == "messages":
            return to_messages(df, table), "parquet", {}
        # Keep `report_id` for lineage; an extra column does not break Parquet readers.
        output_table = (
            table.with_extras(report_id="bigint")
            if "report_id" in df.columns
            else table
        )
        return df.select(*output_table.columns), "parquet", COMPRESSION_OPTIONS


@dataclass(frozen=True)
class Outputs:
    """The monitoring jobs' targets for alerts, archived positions and rejected records."""

    incursions: Target
    missing: Target
    archive: Target
    rejects: Target

    @classmethod
    def under(
        cls, base_path: str, format: str = "parquet", off: tuple[str, ...] = ()
    ) -> "Outputs":
        """Configure one subfolder of `base_path` per output, disabling the outputs named in `off`."""
        formats = {
            "incursions": format,
            "missing": format,
            "archive": format,
            "rejects": "parquet",
        }
        if unknown := set(off) - set(formats):
            raise ValueError(
                f"unknown outputs {sorted(unknown)}; there are {list(formats)}"
            )
        return cls(
            *(
                Target(f"{base_path}/{name}", fmt, name not in off)
                for name, fmt in formats.items()
            )
        )
