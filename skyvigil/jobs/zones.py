"""Apply zone updates to the store, optionally keeping full version history (SCD Type 2)."""

from pyspark.sql import DataFrame

from skyvigil.operators.joins import skew_join
from skyvigil.operators.zones import (
    build_change_log,
    get_rejected_updates,
    upsert_zones,
    zone_versions,
)
from skyvigil.schemas import REJECTED_UPDATES, ZONES, Table
from skyvigil.session import run_concurrently
from skyvigil.sources.scratch import materialize_with_count, scratch_scope
from skyvigil.sources.store import Store, Transaction, retry_on_conflict
from skyvigil.sources.targets import Target

# Change log of the initial zones and all later updates, built by `operators.zones.build_change_log`.
ZONE_LOG = Table(
    "zone_log", {**ZONES.types, "updated_at": "timestamp", "update_id": "bigint"}
)

ZONE_VERSIONS = Table(
    "zone_versions",
    {
        **ZONES.types,
        "version_no": "bigint",
        "update_id": "bigint",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    },
    key=("location_name", "version_no"),
)


def apply_zone_updates(
    store: Store, updates: DataFrame, rejects: Target, keep_versions: bool = False
) -> None:
    """Upsert zones by name, and publish invalid updates to `rejects` with the rejection reason.

    Once `keep_versions` is set, this and all later calls also maintain `ZONE_VERSIONS`, and the result is
    independent of update order and batching. Safe to run concurrently with a live monitor on the same store.
    """

    def commit_updates() -> None:
        with scratch_scope(store.spark), store.begin() as transaction:
            if keep_versions or transaction.has(ZONE_LOG):
                new_updates = stage_zone_updates(transaction, updates)
                transaction.publish(
                    rejects, get_rejected_updates(new_updates), REJECTED_UPDATES
                )
            else:
                run_concurrently(
                    store.spark,
                    lambda: transaction.replace(
                        ZONES, upsert_zones(transaction.base.read(ZONES), updates)
                    ),
                    lambda: transaction.publish(
                        rejects, get_rejected_updates(updates), REJECTED_UPDATES
                    ),
                )

    retry_on_conflict(commit_updates)


def stage_zone_updates(transaction: Transaction, updates: DataFrame) -> DataFrame:
    """Merge updates into the version history and current zones, and return the previously unseen updates.

    Only new updates are parsed, and versions are recomputed only for the affected zones.
    """
    snapshot = transaction.base
    unseen_updates = updates.join(
        snapshot.read(ZONE_LOG), "update_id", "left_anti"
    ).dropDuplicates(["update_id"])
    new_updates, update_count = materialize_with_count(unseen_updates)
    if update_count or not snapshot.has(ZONE_LOG):
        initial_zones = snapshot.read(ZONES).filter(str(not snapshot.has(ZONE_LOG)))
        changes = transaction.append(
            ZONE_LOG, build_change_log(initial_zones, new_updates)
        )
        affected_zones, affected_count = materialize_with_count(
            changes.select("location_name").distinct()
        )

        def join_affected_zones(df: DataFrame, how: str) -> DataFrame:
            return skew_join(
                df, affected_zones, ["location_name"], how, right_rows=affected_count
            )

        recomputed = zone_versions(
            join_affected_zones(transaction.read(ZONE_LOG), "left_semi")
        )
        unchanged = join_affected_zones(snapshot.read(ZONE_VERSIONS), "left_anti")
        versions = transaction.replace(ZONE_VERSIONS, unchanged.unionByName(recomputed))
        transaction.replace(ZONES, versions.filter("valid_to IS NULL"))
    return new_updates
