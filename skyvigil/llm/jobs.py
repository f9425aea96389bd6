"""Spark helpers shared by the operators: input preparation, scratch tables and per-worker objects."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    xxhash64,
)

from skyvigil.operators.joins import estimated_bytes
from skyvigil.sources.scratch import Scope, scratch_scope

# Parquet options for rows of about a megabyte. Small row groups limit a reader's memory use.
WIDE_ROW_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select the `doc_id` and sanitized `text` of each document."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def row_key() -> Column:
    """Return a non-null row key built from `doc_id` and a hash of the sanitized text."""
    return concat_ws(
        ":", col("doc_id").cast("bigint"), F.hex(xxhash64(sanitize_text()))
    )


def estimate_task_count(table: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count for a materialized table, with the shuffle partition count as a minimum."""
    shuffle_partitions = int(
        table.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, estimated_bytes(table) // bytes_per_task)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scope]:
    """Open a `scratch_scope` in which each step's shuffle files are cleaned up once its table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark) as scope:
            yield scope
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter for use in tasks that calls `factory(*args)` once per Python worker and caches the result.

    The arguments are broadcast, so they must be plain values of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
