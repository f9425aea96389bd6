"""Initialize a store from exported copies of its tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from skyvigil import rules
from skyvigil.schemas import ARCHIVE, STORE_TABLES, Table
from skyvigil.session import run_concurrently
from skyvigil.sources.store import Store, Transaction
from skyvigil.sources.tables import DataFolder


class ConstraintError(ValueError):
    """Raised when a table violates a unique key, not-null or length constraint."""


def bootstrap(spark: SparkSession, input_folder: str, store_folder: str) -> Store:
    """Load the four tables into a new store. An existing store is left unchanged.

    If any table violates a constraint, `ConstraintError` is raised and no store is created.
    Summary views are not loaded: `lookups.get_tables_and_views` derives them from any version.
    """
    store = Store(spark, store_folder)
    copies = DataFolder(spark, input_folder)
    transaction = store.begin()
    if transaction.base.version == 0:
        run_concurrently(
            spark,
            *(
                partial(_load_table, transaction, copies, table)
                for table in STORE_TABLES
            ),
        )
        transaction.commit()
    return store


def attach(
    copies: DataFolder, store_folder: str, tables: Sequence[Table] = STORE_TABLES
) -> Store:
    """Create a store like `bootstrap`, but reference the source files in place without validating them.

    The cost is independent of data size. Changes are written to the store, never to the source files.
    """
    store = Store(copies.spark, store_folder)
    transaction = store.begin()
    if transaction.base.version == 0:
        for table in tables:
            transaction.attach(table, copies.location(table))
        transaction.commit()
    return store


def check_constraints(df: DataFrame, table: Table) -> None:
    """Validate `df` against `table`, raising `ConstraintError` with a count per violation type on failure."""
    violation_conditions = {"rows with a null": table.lacks_value}
    if "location_name" in table.types:
        violation_conditions["overlong names"] = (
            f"length(location_name) > {rules.MAX_ZONE_NAME_LENGTH}"
        )
    counts_by_key = df.groupBy(*table.key).agg(
        *(
            expr(f"count_if({condition})").alias(name)
            for name, condition in violation_conditions.items()
        ),
        expr("count(*) - 1").alias("repeated keys"),
    )
    check_names = [*violation_conditions, "repeated keys"]
    counts = counts_by_key.agg(*map(F.sum, check_names)).first()
    if violations := [
        f"{count} {name}" for name, count in zip(check_names, counts) if count
    ]:
        raise ConstraintError(f"{table.name} has {' and '.join(violations)}")


def _load_table(transaction: Transaction, copies: DataFolder, table: Table) -> None:
    df = copies.read(table)
    # The archive has at-least-once write semantics, so exact duplicates are expected.
    check_constraints(
        transaction.replace(table, df.distinct() if table is ARCHIVE else df), table
    )
