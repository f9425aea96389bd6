"""Intermediate tables materialized to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros, unix_micros

from skyvigil.sources import files

# IDs, timestamps and coordinates have high cardinality, so dictionary encoding costs time and saves no space.
_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

# Parquet options for tables with one row per report. The compact options delta-encode integers and are
# for files that only Spark reads.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
COMPACT_WRITE_OPTIONS = {
    **_WRITE_OPTIONS,
    **COMPRESSION_OPTIONS,
    "parquet.writer.version": "v2",
}

Options = Mapping[str, str] | None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyvigil-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty, uniquely named directory under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark).rstrip('/')}/skyvigil-{purpose}-{uuid4().hex}"
    files.make_folder(spark, path)
    return path


class Scratch:
    """A temporary directory for intermediate tables.

    It is deleted when its `with` block exits, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = create_scratch_folder(spark, "scratch")
        self._system, self._location = files.resolve_hadoop_path(spark, self.path)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def table(
        self, df: DataFrame, options: Options = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Eagerly write `df` to Parquet and return a DataFrame that reads it back."""
        path = f"{self.path}/{uuid4().hex}"
        df.write.options(**{**_WRITE_OPTIONS, **(options or {})}).partitionBy(
            *partition_by
        ).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


_current_scratch: ContextVar[Scratch | None] = ContextVar("scratch", default=None)


class Scope:
    """Handle yielded by `scratch_scope` for materializing tables that outlive the block."""

    def __init__(self, outer: Scratch | None):
        self._outer = outer

    def keep(
        self, df: DataFrame, options: Options = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize `df` in the outer scope, so it remains available after the block exits."""
        return (self._outer or Scratch(df.sparkSession)).table(
            df, options, partition_by
        )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Scope]:
    """Open a scope whose materialized tables are deleted on exit."""
    scope = Scope(_current_scratch.get())
    with Scratch(spark) as scratch:
        token = _current_scratch.set(scratch)
        try:
            yield scope
        finally:
            _current_scratch.reset(token)


def materialize(
    df: DataFrame, options: Options = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute `df` once for reuse and truncate its lineage. `options` are passed to the Parquet writer.

    The table lives until the enclosing `scratch_scope` exits, or otherwise until the application ends.
    This is preferred to a checkpoint because downstream steps benefit from column pruning, and Spark
    has size statistics for join planning.
    """
    return Scope(_current_scratch.get()).keep(df, options, partition_by)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count, which comes from the Parquet footers."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.count()


def materialize_compact(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a large table of IDs, timestamps and labels compactly. Timestamps are stored as epoch microseconds."""
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": "true"
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    materialized_df = materialize(
        df.withColumns({name: unix_micros(name) for name in timestamp_columns}),
        COMPACT_WRITE_OPTIONS | dictionary_options,
        partition_by,
    )
    return materialized_df.withColumns(
        {name: timestamp_micros(name) for name in timestamp_columns}
    )
