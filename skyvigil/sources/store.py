"""The monitoring store: Parquet tables with atomic multi-table commits.

A job must not alert on a drone without marking it missing, or trim the history without archiving.
Spark has no multi-table transactions, so a job writes its changes to new directories, then commits
a small versioned manifest that lists the directories of every table. Readers use the latest
manifest, so they never see partial writes from a failed job::

    _versions/000000000007.json
    drones/part=000000000007-5f0c2a9e/
    old_drone_locations/part=000000000007-5f0c2a9e/event_date=2024-05-17/

Nothing is overwritten or deleted. Writers use optimistic concurrency: the second to commit must retry.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection
from contextlib import suppress
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, unix_date

from skyvigil.functions.times import utc_date
from skyvigil.schemas import Table
from skyvigil.sources import files
from skyvigil.sources.scratch import COMPRESSION_OPTIONS
from skyvigil.sources.tables import create_empty_df
from skyvigil.sources.targets import Target

# Tiered compaction threshold: this many upsert parts at one level are merged into one, to keep reads cheap.
MAX_UPSERTS = 8

# Small Parquet pages let a lookup of a few drones skip nearly all of a file.
_ROWS_PER_PAGE = 256

_ATTEMPTS = 10


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. None of this transaction's changes took effect."""


def retry_on_conflict[T](job: Callable[[], T]) -> T:
    """Run a job that commits one transaction, retrying on write conflicts."""
    for _ in range(_ATTEMPTS - 1):
        with suppress(ConcurrentWriteError):
            return job()
    return job()


@dataclass
class _Manifest:
    """The contents of a version file. The first three fields are keyed by table name."""

    attached: dict[str, str] = field(default_factory=dict)
    parts: dict[str, list[str]] = field(default_factory=dict)
    upserts: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)
    # Maps the staging path of each of this version's outputs to its published path.
    deliveries: dict[str, str] = field(default_factory=dict)


class Snapshot:
    """One version of the store, isolated from later changes."""

    def __init__(self, store: "Store", version: int, manifest: _Manifest):
        self.store = store
        self.spark = store.spark
        self.version = version
        self._manifest = manifest

    @property
    def progress(self) -> dict[str, Any]:
        """Progress recorded by each job, keyed by job name."""
        return self._manifest.progress

    def has(self, table: Table) -> bool:
        """Return whether `table` exists in this version, even if it is empty."""
        return (
            table.name in self._manifest.attached or table.name in self._manifest.parts
        )

    def read(
        self,
        table: Table,
        days: Collection[int] | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read `table`, optionally pruning a date-partitioned table to `days` (days since the Unix epoch).

        `only` filters to a subset of drones. It is applied before the upserts are merged in, so
        reading a few drones does not shuffle the whole table.
        """
        df = only(self._below_upserts(table, days))
        if upserts := self._manifest.upserts.get(table.name):
            upserts_df = only(self._read_parts(table, upserts))
            df = df.join(upserts_df, "drone_id", "left_anti").unionByName(
                _get_latest_upserts(upserts_df, table)
            )
        return df

    def read_where(
        self, table: Table, condition: str, build_filter: Callable
    ) -> DataFrame:
        """Read the rows matching a SQL `condition`. Intended for predicates that let scans skip most files.

        `build_filter` takes all matching rows, including superseded ones, and returns the `only` filter
        that restricts `read` to their drones.
        """
        candidates_df = self._below_upserts(table).filter(condition)
        if upserts := self._manifest.upserts.get(table.name):
            candidates_df = candidates_df.unionByName(
                self._read_parts(table, upserts).drop("part").filter(condition)
            )
            return self.read(table, only=build_filter(candidates_df)).filter(condition)
        return candidates_df

    def folders(self) -> set[str]:
        """Return the directories inside the store that this version references."""
        table_parts = [*self._manifest.parts.items(), *self._manifest.upserts.items()]
        return {
            self._folder(name, part) for name, parts in table_parts for part in parts
        }

    def _folder(self, table_name: str, part: str) -> str:
        return f"{self.store.path}/{table_name}/part={part}"

    def _below_upserts(
        self, table: Table, days: Collection[int] | None = None
    ) -> DataFrame:
        base_dfs = []
        if location := self._manifest.attached.get(table.name):
            attached_df = self.spark.read.schema(table.ddl).parquet(location)
            base_dfs.append(
                _with_event_date(attached_df) if table.by_day else attached_df
            )
        if parts := self._manifest.parts.get(table.name):
            base_dfs.append(self._read_parts(table, parts).drop("part"))
        if not base_dfs:
            return create_empty_df(self.spark, table)
        df = reduce(DataFrame.unionByName, base_dfs)
        if days is not None:
            df = df.filter(unix_date("event_date").isin(list(days)))
        return df.select(*table.columns)

    def _read_parts(self, table: Table, parts: list[str]) -> DataFrame:
        partition_schema = (
            "part string, event_date date" if table.by_day else "part string"
        )
        return (
            self.spark.read.schema(f"{table.ddl}, {partition_schema}")
            .option("basePath", f"{self.store.path}/{table.name}")
            .parquet(*(self._folder(table.name, part) for part in parts))
        )

    def _deliver(self) -> None:
        """Move this version's staged outputs to their published paths. Idempotent."""
        for staging_path, published_path in self._manifest.deliveries.items():
            if files.exists(self.spark, staging_path):
                files.rename(self.spark, staging_path, published_path)


class Transaction(Snapshot):
    """The next, uncommitted version of the store.

    Changes are written eagerly and are visible to `read`, but not to other readers until `commit`.
    As a context manager it commits unless the block raises. A table can be appended to or replaced
    once, and then upserted once. Different tables can be modified from different threads.
    """

    def __init__(self, base: Snapshot):
        manifest = replace(deepcopy(base._manifest), deliveries={})
        super().__init__(base.store, base.version + 1, manifest)
        self.base = base
        self._part = f"{self.version:012d}-{uuid4().hex[:8]}"

    def __enter__(self) -> "Transaction":
        return self

    def __exit__(self, exc_type, *_) -> None:
        if exc_type is None:
            self.commit()

    def attach(self, table: Table, location: str) -> None:
        """Register external Parquet files as the contents of `table`, without copying them."""
        self._forget(table)
        self._manifest.attached[table.name] = files.qualify_path(self.spark, location)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the contents of `table` with `df` and return the written rows."""
        self._forget(table)
        return self.append(table, df)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to `table` and return the written rows."""
        if table.name in self._manifest.upserts:
            raise ValueError(
                f"cannot append to {table.name}: its upserts could hide the new rows"
            )
        self._manifest.parts.setdefault(table.name, []).append(self._part)
        return self._write(table, df)

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert `df` by `drone_id`, replacing all stored rows for those drones, and return the written rows.

        Only `df` is written (merge-on-read), so a small change to a large fleet stays a small write.
        """
        if not self.has(table):
            return self.append(table, df)
        upserts = self._manifest.upserts.setdefault(table.name, [])
        # Compaction never rewrites the base data. Compacted parts are named so that parts still sort by age.
        suffix, level = "upsert", 0
        while (
            len(parts_to_compact := [part for part in upserts if part.endswith(suffix)])
            >= MAX_UPSERTS
        ):
            suffix, level = f"fold{level}", level + 1
            self._write(
                table,
                _get_latest_upserts(self._read_parts(table, parts_to_compact), table),
                f"{self._part}-{suffix}",
            )
            upserts[-len(parts_to_compact) :] = [f"{self._part}-{suffix}"]
        upserts.append(f"{self._part}-upsert")
        return self._write(table, df, upserts[-1])

    def publish(self, target: Target, df: DataFrame, table: Table) -> Target:
        """Stage `df` for an external target. It is published if and only if this version commits.

        Returns a target for the subdirectory that will hold the published rows.
        """
        output_dir = files.qualify_path(self.spark, target.path)
        # Spark's readers skip directories whose name begins with an underscore.
        staging_path = f"{output_dir}/_staged-{self._part}"
        published_path = f"{output_dir}/batch={self._part}"
        if target.enabled:
            replace(target, path=staging_path).append(df, table)
            self._manifest.deliveries[staging_path] = published_path
        return replace(target, path=published_path)

    def commit(self) -> None:
        """Commit all changes atomically, then publish the staged outputs."""
        content = json.dumps(asdict(self._manifest), indent=1)
        try:
            files.create_text_file(
                self.spark, self.store._version_file(self.version), content
            )
        except FileExistsError as error:
            message = f"version {self.version} of {self.store.path} was written by another job"
            raise ConcurrentWriteError(message) from error
        self._deliver()

    def _forget(self, table: Table) -> None:
        for entries in (
            self._manifest.attached,
            self._manifest.parts,
            self._manifest.upserts,
        ):
            entries.pop(table.name, None)

    def _write(self, table: Table, df: DataFrame, part: str | None = None) -> DataFrame:
        part = part or self._part
        df = df.select(*table.columns)
        partition_columns = ["event_date"] if table.by_day else []
        if partition_columns:
            df = _with_event_date(df)
        if table.key:
            # Sorted files compress better, and a lookup by key skips most of their pages.
            df = df.sortWithinPartitions(*partition_columns, *table.key)
        writer = df.write.partitionBy(*partition_columns)
        if table.key and not partition_columns:
            writer = writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        else:
            writer = writer.options(**COMPRESSION_OPTIONS)
        writer.parquet(self._folder(table.name, part))
        return self._read_parts(table, [part]).select(*table.columns)


class Store:
    """A versioned store rooted at `path`. A store with no commits is empty, at version 0."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, or the latest by default."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, _Manifest())
        content = json.loads(files.read_text(self.spark, self._version_file(version)))
        return Snapshot(self, version, _Manifest(**content))

    def begin(self) -> Transaction:
        """Begin a transaction, first publishing any outputs left staged by a job that stopped after committing."""
        latest_snapshot = self.snapshot()
        latest_snapshot._deliver()
        return Transaction(latest_snapshot)

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """List directories not referenced by the last `keep_versions` versions, including aborted writes."""
        latest_version = self._latest_version()
        referenced_dirs = set().union(
            *(
                self.snapshot(n).folders()
                for n in range(latest_version + 1)[-keep_versions:]
            )
        )
        written_dirs = {
            f"{self.path}/{table}/{part}"
            for table in files.list_folder(self.spark, self.path)
            if not table.startswith("_")
            for part in files.list_folder(self.spark, f"{self.path}/{table}")
            # A transaction for the next version may still be running.
            if part.startswith("part=") and part < f"part={latest_version + 1:012d}"
        }
        return sorted(written_dirs - referenced_dirs)

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", utc_date("event_timestamp"))


def _get_latest_upserts(upserts_df: DataFrame, table: Table) -> DataFrame:
    """Return each drone's rows from the latest upsert part that contains that drone."""
    recency_rank = expr("rank() OVER (PARTITION BY drone_id ORDER BY part DESC)")
    return (
        upserts_df.withColumn("_age", recency_rank)
        .filter("_age = 1")
        .select(*table.columns)
    )
