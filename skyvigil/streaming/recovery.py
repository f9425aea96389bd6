"""Reprocess reports that reached the streaming monitor behind its watermark."""

from functools import partial

from skyvigil.jobs.archive import read_pruned_positions
from skyvigil.operators.geofence import Geofence
from skyvigil.operators.history import exclude_positions
from skyvigil.operators.reports import get_accepted_positions
from skyvigil.schemas import ARCHIVE, HISTORY, INCURSIONS, ZONES
from skyvigil.session import run_concurrently
from skyvigil.sources.scratch import materialize_with_count, scratch_scope
from skyvigil.sources.store import Store, retry_on_conflict
from skyvigil.sources.tables import create_empty_df
from skyvigil.sources.targets import Outputs
from skyvigil.streaming.batches import LATE_REPORTS
from skyvigil.streaming.jobs import MONITOR


def recover_late_reports(store: Store, outputs: Outputs) -> int:
    """Emit zone alerts for a monitor's `late_reports`, archive them, and return how many were new.

    The monitor evicts old reports from its state, so late reports are deduplicated against the store
    instead. Each new one is checked against the current zones exactly once. The registry and the
    recent history are not modified, so this can run concurrently with the monitor. As a result, a
    silence alert that a late report would have prevented is not retracted.
    """
    with scratch_scope(store.spark):
        return retry_on_conflict(partial(_recover_late_reports, store, outputs))


def _recover_late_reports(store: Store, outputs: Outputs) -> int:
    transaction = store.begin()
    snapshot = transaction.base
    late_df = snapshot.read(LATE_REPORTS)
    if late_df.isEmpty():
        return 0
    if MONITOR not in snapshot.progress:
        raise ValueError(
            f"{store.path} is not a monitor's store, so it cannot tell which reports were alerted"
        )
    new_df, count = materialize_with_count(
        exclude_positions(
            get_accepted_positions(late_df),
            read_pruned_positions(snapshot, late_df, [HISTORY, ARCHIVE]),
        )
    )
    with transaction:
        run_concurrently(
            store.spark,
            lambda: transaction.publish(
                outputs.incursions,
                Geofence(snapshot.read(ZONES)).alerts(new_df),
                INCURSIONS,
            ),
            lambda: transaction.publish(outputs.archive, new_df, ARCHIVE),
            lambda: transaction.append(ARCHIVE, new_df),
            lambda: transaction.replace(
                LATE_REPORTS, create_empty_df(store.spark, LATE_REPORTS)
            ),
        )
    return count
