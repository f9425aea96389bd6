"""Select the drones in a stored registry that should be declared missing.

`overdue` returns every drone past its deadline and suits most use cases. The bounded sweep
limits the work per pass instead. It splits the registry into shards and sweeps a shard only
once its *latest* deadline has passed, so one active drone blocks its whole shard. It then selects
the lowest ids among the drones in a narrow time range (the band) ending at that deadline.

An alert consists of the drone's last position, so a drone without history is never alerted.
"""

import sys
from bisect import bisect_right
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import partial
from itertools import groupby
from operator import itemgetter, neg

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, expr, lit, unix_micros

from skyvigil import rules
from skyvigil.functions.times import (
    timestamp_literal,
    to_micros,
    period_start,
    shift_timestamp,
)
from skyvigil.operators.history import get_latest_positions, picker
from skyvigil.operators.joins import skew_join
from skyvigil.operators.sequences import top_per_key
from skyvigil.sources.scratch import materialize, materialize_with_count

# Sentinel `shard` value for the registry-wide total row of `compute_shard_status`.
ALL_SHARDS = -1

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def join_last_position(selected: DataFrame, history: DataFrame) -> DataFrame:
    """Join the selected registry rows to their last position, dropping drones without history.

    Only the selected drones' history is aggregated. If the selection is empty, no history is read.
    """
    selected = materialize(selected)
    return selected.join(get_latest_positions(picker(selected)(history)), "drone_id")


def overdue(drones: DataFrame, history: DataFrame, as_of: datetime) -> DataFrame:
    """Return every drone whose deadline is before `as_of`, with its last position."""
    return join_last_position(
        drones.where(col("declare_missing_date") < timestamp_literal(as_of)), history
    )


def compute_shard_status(
    drones: DataFrame, as_of: datetime, shards: int = rules.SWEEP_SHARDS
) -> DataFrame:
    """Return the latest deadline, whether it has passed, and the overdue count per shard and for `ALL_SHARDS`."""
    per_shard = (
        _with_shard(drones, shards)
        .groupBy("shard")
        .agg(
            F.max("declare_missing_date").alias("max_deadline"),
            count_if(col("declare_missing_date") < timestamp_literal(as_of)).alias(
                "overdue"
            ),
        )
    )
    overall = per_shard.selectExpr(
        str(ALL_SHARDS), "max(max_deadline)", "ifnull(sum(overdue), 0)"
    )
    is_open = coalesce(col("max_deadline") < timestamp_literal(as_of), lit(False))
    return per_shard.union(overall).select(
        "shard", "max_deadline", is_open.alias("gate_open"), "overdue"
    )


def select_deadline_band(
    drones: DataFrame,
    as_of: datetime,
    band: timedelta = rules.SWEEP_BAND,
    shards: int = rules.SWEEP_SHARDS,
) -> DataFrame:
    """Return drones in open shards whose deadline is within `band` of their shard's latest deadline."""
    eligible = _filter_open_shards(drones, as_of, shards)
    return eligible.where(
        col("declare_missing_date") >= shift_timestamp("max_deadline", -band)
    )


def bounded_pass(
    drones: DataFrame,
    history: DataFrame,
    as_of: datetime,
    band: timedelta = rules.SWEEP_BAND,
    cap: int = rules.SWEEP_CAP,
    shards: int = rules.SWEEP_SHARDS,
) -> DataFrame:
    """Return the drones alerted by one pass of the bounded sweep, with `shard` and last position."""
    candidates = join_last_position(
        select_deadline_band(drones, as_of, band, shards), history
    )
    return top_per_key(candidates, ["shard"], ["drone_id"], cap, rank="place")


def drain(
    drones: DataFrame,
    history: DataFrame,
    as_of: datetime,
    band: timedelta = rules.SWEEP_BAND,
    cap: int = rules.SWEEP_CAP,
    shards: int = rules.SWEEP_SHARDS,
) -> DataFrame:
    """Simulate bounded passes until one is empty, returning each alerted drone with its `pass_no`.

    Drones without history are excluded up front, since one could block its shard indefinitely.

    A backlog needs thousands of passes, too many to run as separate Spark jobs. A pass never spans
    a deadline gap wider than the band, so the segments between such gaps (`stretch`) are processed
    in parallel, and their pass numbers are then offset by the passes of preceding segments. Within
    a segment each pass depends on the previous one, so its ids and deadlines stream through a single
    task, which buffers one band at a time and assigns as many passes at once as possible.
    Selecting the drones and looking up their positions does not depend on this ordering.
    """
    if cap < 1 or band < timedelta(0):
        raise ValueError(
            "a backlog drains only with a positive cap and a band of zero or more"
        )
    armed = join_last_position(
        drones.where("declare_missing_date IS NOT NULL"), history
    )
    deadline_bucket = period_start(
        "declare_missing_date", max(band, timedelta(microseconds=1))
    )
    backlog = _filter_open_shards(materialize(armed), as_of, shards).withColumns(
        {"deadline": unix_micros("declare_missing_date"), "slot": deadline_bucket}
    )
    passes, drone_count = materialize_with_count(
        skew_join(backlog, _assign_segments(backlog, band), ["shard", "slot"])
        .select("shard", "stretch", "drone_id", "deadline")
        .repartition("shard", "stretch")
        .sortWithinPartitions("shard", "stretch", desc("deadline"))
        .mapInPandas(
            partial(_drain_segments, band=to_micros(band), cap=cap),
            "shard int, stretch bigint, drone_id bigint, pass_no bigint",
        )
    )
    pass_offsets = (
        passes.groupBy("shard", "stretch")
        .agg(F.max("pass_no").alias("passes"))
        .selectExpr(
            "shard",
            "stretch",
            "sum(passes) OVER (PARTITION BY shard ORDER BY stretch) - passes AS earlier_passes",
        )
    )
    with_offsets = skew_join(
        passes, pass_offsets, ["shard", "stretch"], right_rows=drone_count
    )
    return backlog.drop("deadline", "slot").join(
        with_offsets.selectExpr("drone_id", "earlier_passes + pass_no AS pass_no"),
        "drone_id",
    )


def _with_shard(drones: DataFrame, shards: int) -> DataFrame:
    return drones.withColumn("shard", expr(f"int(pmod(drone_id, {shards}))"))


def _filter_open_shards(drones: DataFrame, as_of: datetime, shards: int) -> DataFrame:
    """Return drones in shards whose `max_deadline` is before `as_of`."""
    sharded = _with_shard(drones, shards)
    max_deadlines = sharded.groupBy("shard").agg(
        F.max("declare_missing_date").alias("max_deadline")
    )
    open_shards = max_deadlines.where(col("max_deadline") < timestamp_literal(as_of))
    return skew_join(sharded, open_shards, ["shard"], right_rows=shards)


def _assign_segments(backlog: DataFrame, band: timedelta) -> DataFrame:
    """Assign a segment id (`stretch`) to each `shard` and `slot`, in descending deadline order."""
    shard_window = "OVER (PARTITION BY shard ORDER BY slot DESC)"
    return (
        backlog.groupBy("shard", "slot")
        .agg(expr("min(deadline) AS earliest"), expr("max(deadline) AS latest"))
        .withColumn(
            "after_gap",
            expr(f"lag(earliest) {shard_window} - latest > {to_micros(band)}"),
        )
        .selectExpr("shard", "slot", f"count_if(after_gap) {shard_window} AS stretch")
    )


def _drain_segments(
    batches: Iterator[pd.DataFrame], band: int, cap: int
) -> Iterator[pd.DataFrame]:
    chunks = (
        chunk
        for batch in batches
        for chunk in batch.groupby(["shard", "stretch"], sort=False)
    )
    for (shard, segment), segment_chunks in groupby(chunks, itemgetter(0)):
        drones = (
            rows[["drone_id", "deadline"]].to_numpy() for _, rows in segment_chunks
        )
        for assignments in _assign_pass_numbers(drones, band, cap):
            yield assignments.assign(shard=shard, stretch=segment)


def _assign_pass_numbers(
    drones: Iterator[np.ndarray], band: int, cap: int
) -> Iterator[pd.DataFrame]:
    """Yield each `drone_id` with its `pass_no`, given (id, deadline) rows sorted by descending deadline.

    The band does not move until every drone with the latest deadline has been selected. All passes up
    to that point simply consume the band's ids in ascending order.
    """
    buffer, completed_passes = next(drones), 0
    while len(buffer):
        next_chunk = next(drones, None)
        ids = [buffer[:0, 0]]
        pass_numbers = [buffer[:0, 0]]
        start = 0
        while start < len(buffer):
            end = bisect_right(buffer[:, 1], band - buffer[start, 1], start, key=neg)
            if end == len(buffer) and next_chunk is not None:
                break
            band_ids, deadlines = buffer[start:end].T
            sorted_ids = np.sort(band_ids)
            num_passes = (
                np.searchsorted(sorted_ids, band_ids[deadlines == deadlines[0]].max())
                // cap
                + 1
            )
            ids.append(selected_ids := sorted_ids[: num_passes * cap])
            pass_numbers.append(
                completed_passes + 1 + np.arange(len(selected_ids)) // cap
            )
            buffer[start + len(selected_ids) : end] = buffer[start:end][
                band_ids > selected_ids[-1]
            ]
            start = start + len(selected_ids)
            completed_passes = completed_passes + num_passes
        yield pd.DataFrame(
            {"drone_id": np.concatenate(ids), "pass_no": np.concatenate(pass_numbers)}
        )
        buffer = (
            buffer[start:]
            if next_chunk is None
            else np.concatenate((buffer[start:], next_chunk))
        )
