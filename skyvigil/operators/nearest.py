"""Nearest-zone search by boundary distance, with no distance limit and no cross join.

Zones are aggregated per cube at every grid level, and all drones traverse the levels top-down
together. At each level, a drone prunes the cubes that cannot contain a zone nearer than its best so
far (branch and bound). Exact distances are computed only for zones in the remaining leaf cubes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from skyvigil.functions import cubes
from skyvigil.functions.geo import EARTH_RADIUS_M, distance_m
from skyvigil.operators.joins import broadcast_row_limit, skew_join
from skyvigil.operators.sequences import first_per_key
from skyvigil.operators.zones import CENTRE, RADIUS
from skyvigil.schemas import POSITION_KEY
from skyvigil.sources.scratch import materialize, materialize_with_count

# The search starts at the finest level with at most this many cubes, and ends at the coarsest level
# with at most this many zones per cube.
FAN_OUT = 32

# Covers the difference between the chord-based bounds and the final haversine distances.
_TOLERANCE_M = 1


def find_nearest_zones(
    positions: DataFrame, zones: DataFrame, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return the nearest zone's name and floored `clearance_metres`, given one position per drone.

    Clearance is the distance to the centre minus the radius, so it is negative inside a zone. Ties go
    to the lowest name. Both columns are null if no zone has a positive radius.
    """
    # Deduplicate by centre: among concentric zones, only the largest can be the nearest.
    largest_zones = first_per_key(
        zones.filter(f"{RADIUS} > 0"), [CENTRE], [f"{RADIUS} DESC", "location_name"]
    )
    circles, circle_count = materialize_with_count(
        largest_zones.withColumns(cubes.to_cartesian(CENTRE))
    )
    if circle_count == 0:
        null_cols = [
            "string(NULL) AS location_name",
            "bigint(NULL) AS clearance_metres",
        ]
        return positions.selectExpr(*POSITION_KEY, *null_cols)

    summaries = materialize(_summarize_cubes(circles))
    level_stats = summaries.groupBy("level").agg(F.count("*"), F.max("zones")).collect()
    cube_counts = {level: count for level, count, _ in level_stats}
    leaf_level = max(
        (level for level, _, max_zones in level_stats if max_zones <= fan_out),
        default=0,
    )
    start_level = min(
        (level for level, count, _ in level_stats if count <= fan_out),
        default=cubes.TOP_LEVEL,
    )
    start_level = max(start_level, leaf_level)
    start_cubes = [
        row.cube
        for row in summaries.filter(f"level = {start_level}").select("cube").collect()
    ]

    # Each drone's rows fan out from here, so the partition count must not be based on the input size.
    num_partitions = int(
        positions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    candidates = (
        positions.select(*POSITION_KEY, "drone_location")
        .repartition(num_partitions, *POSITION_KEY)
        .withColumns(cubes.to_cartesian("drone_location"))
        .withColumn("cube", explode(lit(start_cubes).cast("array<bigint>")))
    )
    for level in range(start_level - 1, leaf_level - 1, -1):
        candidates = _descend(
            candidates, summaries.filter(f"level = {level}"), cube_counts[level]
        )

    leaves = circles.withColumn("cube", cubes.enclosing_cube_key(leaf_level)).drop(
        *cubes.AXES
    )
    with_clearance = _join_lookup(candidates, leaves, "cube", circle_count).withColumn(
        "clearance", distance_m("drone_location", CENTRE) - col(RADIUS)
    )
    nearest = first_per_key(
        with_clearance, POSITION_KEY, ["clearance", "location_name"]
    )
    return nearest.selectExpr(
        *POSITION_KEY, "location_name", "floor(clearance) AS clearance_metres"
    )


def _summarize_cubes(circles: DataFrame) -> DataFrame:
    """Compute the zone count, largest zone and bounding box of zone centres per cube at every level."""
    return (
        circles.withColumn("level", expr(f"explode(sequence(0, {cubes.TOP_LEVEL}))"))
        .groupBy(
            "level",
            cubes.enclosing_cube_key("level").alias("cube"),
            cubes.enclosing_cube_key("(level + 1)").alias("parent"),
        )
        .agg(
            expr("count(*) AS zones"),
            expr(f"max(struct({RADIUS} AS radius, {', '.join(cubes.AXES)})) AS widest"),
            *cubes.bounding_box(),
        )
    )


def _descend(
    candidates: DataFrame, summaries: DataFrame, summary_count: int
) -> DataFrame:
    """Expand each drone's cubes to their children, pruning those that cannot contain its nearest zone."""
    distance_to_box = _chord_to_arc_sql(cubes.CHORD_TO_BOX_SQL)
    squared_diffs = (f"pow(widest.{axis} - {axis}, 2)" for axis in cubes.AXES)
    distance_to_largest = _chord_to_arc_sql(f"sqrt({' + '.join(squared_diffs)})")
    parents = candidates.withColumnRenamed("cube", "parent")
    return (
        _join_lookup(parents, summaries, "parent", summary_count)
        .selectExpr(
            *candidates.columns,
            f"{distance_to_box} - widest.radius AS at_least",
            f"{distance_to_largest} - widest.radius AS at_most",
        )
        .withColumn(
            "best", expr(f"min(at_most) OVER (PARTITION BY {', '.join(POSITION_KEY)})")
        )
        .filter(f"at_least <= best + {_TOLERANCE_M}")
        .select(*candidates.columns)
    )


def _join_lookup(
    candidates: DataFrame, lookup: DataFrame, key: str, lookup_count: int
) -> DataFrame:
    """Join a lookup table to `candidates`, materializing them if a salted join would read them three times."""
    if lookup_count > broadcast_row_limit(lookup):
        candidates = materialize(candidates)
    return skew_join(candidates, lookup, [key], right_rows=lookup_count)


def _chord_to_arc_sql(chord: str) -> str:
    """Return a SQL expression that converts a chord length to a great-circle distance."""
    return f"{2 * EARTH_RADIUS_M}D * asin(least({chord} / {2 * EARTH_RADIUS_M}D, 1))"
