"""Detect drones that are near each other at about the same time.

Time is bucketed into slots. Each drone is represented by its latest position in every slot where it
reports, and only positions in the same slot are compared. These operators take valid positions,
including duplicates, and deduplicate them by keeping the first arrival.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from skyvigil.functions import cubes
from skyvigil.functions.geo import distance_m
from skyvigil.functions.times import period_start
from skyvigil.operators.components import connected_components
from skyvigil.operators.joins import skew_join
from skyvigil.operators.sequences import first_per_key, top_per_key
from skyvigil.operators.spatial import (
    DENSITY_THRESHOLD,
    with_enclosing_cubes,
    with_touched_cubes,
)
from skyvigil.schemas import ARRIVAL_ORDER
from skyvigil.sources.scratch import materialize, materialize_with_count

SLOT = timedelta(seconds=10)
CLOSE_M = 50

# Two drones that are close in at least this many slots belong to the same swarm.
SWARM_SLOTS = 6

_JOIN_KEYS = ["_cube", "slot"]

# Join cost is quadratic in the number of positions per cube, so keep salt buckets small.
_POSITIONS_PER_BUCKET = 2_000

# A drone in dense cells is first compared with this many of its most frequent cell leaders.
_MAX_LEADER_CANDIDATES = 3


def find_close_approaches(
    positions: DataFrame, close_m: float = CLOSE_M, slot: timedelta = SLOT
) -> DataFrame:
    """Return each drone pair that was ever close, with its slot count, first slot and minimum distance."""
    slot_positions = _get_slot_positions(positions, slot)
    return (
        _join_nearby_positions(
            slot_positions, slot_positions, close_m, "drone_a < drone_b"
        )
        .groupBy("drone_a", "drone_b")
        .agg(
            expr("count(*) AS slots"),
            expr("min(slot) AS first_slot"),
            expr("floor(min(distance_m)) AS closest_metres"),
        )
    )


def detect_swarms(
    positions: DataFrame,
    close_m: float = CLOSE_M,
    slot: timedelta = SLOT,
    min_slots: int = SWARM_SLOTS,
    crowd: int = DENSITY_THRESHOLD,
) -> DataFrame:
    """Group drones into swarms: connected components of pairs that are close in at least `min_slots` slots.

    Drones in the same cell (`spot`), a cube half as wide as `close_m`, are all close to each other.
    A cell with more than `crowd` drones is dense. A position has a bounded number of neighbours in
    sparse cells, so those pairs are enumerated. `_DenseCells` handles pairs with both in dense cells.
    """
    slot_positions = _get_slot_positions(positions, slot)
    with_cell = slot_positions.withColumn(
        "spot", cubes.spot("position", f"{close_m / 2}D")
    )
    dense_cells, dense_count = materialize_with_count(
        with_cell.groupBy("slot", "spot")
        .agg(expr("count(*) AS size"), expr("min(drone) AS leader"))
        .filter(f"size > {crowd}")
    )
    if dense_count:
        joined = skew_join(
            with_cell, dense_cells, ["slot", "spot"], "left", right_rows=dense_count
        ).drop("spot")
        sparse_positions = joined.filter("size IS NULL").select(*slot_positions.columns)
        sparse_pair_counts = _count_slots_per_pair(
            _join_nearby_positions(
                joined,
                sparse_positions,
                close_m,
                "size IS NOT NULL OR drone_a < drone_b",
            )
        )
        dense_positions = materialize(joined.filter("size IS NOT NULL"))
        pair_counts = _DenseCells(dense_positions, close_m, min_slots).complete(
            materialize(sparse_pair_counts)
        )
    else:
        pair_counts = _count_slots_per_pair(
            _join_nearby_positions(
                slot_positions, slot_positions, close_m, "drone_a < drone_b"
            )
        )
    return _find_swarm_components(pair_counts, min_slots).selectExpr(
        "node AS drone_id", "component AS swarm_id", "total_weight AS swarm_size"
    )


@dataclass(frozen=True)
class _DenseCells:
    """Counts close pairs among dense-cell positions (`stands`), each with its cell's `size` and `leader`.

    A dense cell may be a real swarm. Its drones are first compared with cell leaders to build initial
    connected components, and drones in the same component need no further comparison.

    It may also hold unrelated drones, such as those whose receivers briefly report (0, 0). A pair must
    be close in `min_slots` slots, so candidate generation can safely skip each drone's `min_slots - 1`
    densest positions. Candidate pairs are then counted across all slots.
    """

    stands: DataFrame
    close_m: float
    min_slots: int

    def complete(self, sparse_pair_counts: DataFrame) -> DataFrame:
        """Add dense-cell slot counts to `sparse_pair_counts` for every pair that can affect a swarm."""
        leader_pairs = materialize(self._around_leaders())
        components = _find_swarm_components(self._count(leader_pairs), self.min_slots)
        pairs = leader_pairs.union(self._across_teams(components)).union(
            sparse_pair_counts.select("drone_a", "drone_b")
        )
        all_counts = sparse_pair_counts.union(self._count(pairs))
        return all_counts.groupBy("drone_a", "drone_b").agg(
            F.sum("slots").alias("slots")
        )

    def _around_leaders(self) -> DataFrame:
        """Pair each drone with its most frequent cell leaders, and each leader with nearby leaders."""
        leader_counts = (
            self.stands.filter("drone != leader")
            .groupBy("drone", "leader")
            .agg(count("*").alias("n"))
        )
        top_leaders = top_per_key(
            leader_counts,
            ["drone"],
            ["n DESC", "leader"],
            _MAX_LEADER_CANDIDATES,
            rank="place",
        )
        leaders = self.stands.filter("drone = leader").drop("size", "leader")
        nearby_leaders = _join_nearby_positions(
            leaders, leaders, self.close_m, "drone_a < drone_b"
        )
        return nearby_leaders.select("drone_a", "drone_b").union(
            top_leaders.select("drone", "leader")
        )

    def _across_teams(self, components: DataFrame) -> DataFrame:
        """Find close pairs across components, prefiltering on each component's bounding box per cube and slot."""
        with_component = materialize(
            self.stands.join(
                components.withColumnRenamed("node", "drone"), "drone", "left"
            ).selectExpr(
                "slot", "drone", "position", "ifnull(component, drone) AS team"
            )
        )
        index_side = _prepare_index_side(
            with_component, self.close_m
        ).withColumnRenamed("team", "team_b")
        bounding_boxes = (
            index_side.withColumns(cubes.to_cartesian("position_b"))
            .groupBy(*_JOIN_KEYS, "team_b")
            .agg(*cubes.bounding_box())
        )
        skipped = top_per_key(
            self.stands, ["drone"], ["size DESC", "slot"], self.min_slots - 1, rank="n"
        )
        probe_side = _prepare_probe_side(
            with_component.join(skipped, ["drone", "slot"], "left_anti"), self.close_m
        )
        candidates = (
            skew_join(
                probe_side,
                bounding_boxes,
                _JOIN_KEYS,
                rows_per_share=_POSITIONS_PER_BUCKET,
            )
            .withColumns(cubes.to_cartesian("position_a"))
            .filter(f"team < team_b AND {cubes.CHORD_TO_BOX_SQL} < {self.close_m + 1}")
            .select(*_JOIN_KEYS, "team_b", "drone_a", "position_a")
        )
        pairs = skew_join(
            candidates,
            index_side,
            [*_JOIN_KEYS, "team_b"],
            rows_per_share=_POSITIONS_PER_BUCKET,
        )
        return _filter_by_distance(pairs, self.close_m).select("drone_a", "drone_b")

    def _count(self, pairs: DataFrame) -> DataFrame:
        """Count the slots in which each pair is close. Duplicate and reversed pairs are deduplicated."""
        positions = self.stands.drop("size", "leader")
        with_position_a = skew_join(
            materialize(_count_slots_per_pair(pairs).drop("slots")),
            _add_side_suffix(positions, "a"),
            ["drone_a"],
        )
        return _count_slots_per_pair(
            _filter_by_distance(
                skew_join(
                    with_position_a,
                    _add_side_suffix(positions, "b"),
                    ["drone_b", "slot"],
                ),
                self.close_m,
            )
        )


def _get_slot_positions(positions: DataFrame, slot: timedelta) -> DataFrame:
    """Return the latest `position` for each `drone` and `slot`."""
    with_slot = positions.withColumn("slot", period_start("event_timestamp", slot))
    order_by = [
        "event_timestamp DESC",
        *(name for name in ARRIVAL_ORDER if name in positions.columns),
    ]
    latest = first_per_key(with_slot, ["drone_id", "slot"], order_by)
    return materialize(
        latest.selectExpr("slot", "drone_id AS drone", "drone_location AS position")
    )


def _join_nearby_positions(
    left: DataFrame, right: DataFrame, close_m: float, condition: str
) -> DataFrame:
    """Join positions that share a slot, are less than `close_m` apart and satisfy the SQL `condition`."""
    # Spark's size estimate ignores that each position is replicated to up to eight cubes.
    join_options = {
        "right_rows": 8 * right.count(),
        "rows_per_share": _POSITIONS_PER_BUCKET,
    }
    pairs = skew_join(
        _prepare_probe_side(left, close_m),
        _prepare_index_side(right, close_m),
        _JOIN_KEYS,
        **join_options,
    )
    return _filter_by_distance(pairs.filter(condition), close_m)


def _prepare_probe_side(positions: DataFrame, close_m: float) -> DataFrame:
    return with_enclosing_cubes(
        _add_side_suffix(positions, "a"),
        "position_a",
        [cubes.level_for_distance(2 * close_m)],
    )


def _prepare_index_side(positions: DataFrame, close_m: float) -> DataFrame:
    level = cubes.level_for_distance(2 * close_m)
    return with_touched_cubes(
        _add_side_suffix(positions, "b"), "position_b", f"{close_m}D", level
    )


def _add_side_suffix(positions: DataFrame, side: str) -> DataFrame:
    return positions.withColumnsRenamed(
        {"drone": f"drone_{side}", "position": f"position_{side}"}
    )


def _filter_by_distance(pairs: DataFrame, close_m: float) -> DataFrame:
    with_distance = pairs.withColumn(
        "distance_m", distance_m("position_a", "position_b")
    )
    return with_distance.filter(f"distance_m < {close_m}D")


def _count_slots_per_pair(pairs: DataFrame) -> DataFrame:
    """Count the `slots` per unordered drone pair, with the lower ID as `drone_a`."""
    ordered_pairs = pairs.selectExpr(
        "least(drone_a, drone_b) AS drone_a", "greatest(drone_a, drone_b) AS drone_b"
    )
    return ordered_pairs.groupBy("drone_a", "drone_b").agg(expr("count(*) AS slots"))


def _find_swarm_components(pair_counts: DataFrame, min_slots: int) -> DataFrame:
    edges = materialize(pair_counts.filter(f"slots >= {min_slots}").drop("slots"))
    nodes = edges.selectExpr(
        "explode(array(drone_a, drone_b)) AS node", "1 AS weight"
    ).distinct()
    return connected_components(nodes, edges)
