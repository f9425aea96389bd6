"""Distance joins implemented as equi-joins on the cube grid.

Each circle is indexed under every cube it intersects, at the grid level that matches its size. Each
point probes one cube per level, so a candidate pair appears at most once before the exact distance
filter. There are no false negatives because a chord is never longer than its arc.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, expr, xxhash64

from skyvigil.functions import cubes
from skyvigil.functions.geo import distance_m, latitude_distance_m
from skyvigil.operators.joins import broadcast_row_limit, salted_join
from skyvigil.operators.sieve import BloomFilter

# Circles of up to a kilometre share a level, since each level in use adds one lookup per point.
_LOWEST_INDEX_LEVEL = 2

# A location with more zones or drones than this is too dense to enumerate all pairs.
DENSITY_THRESHOLD = 32


class CircleIndex:
    """Spatial index for point-in-circle joins, reusable across batches.

    Construction counts the entries per level. The smallest levels are broadcast, up to a total of
    `broadcast_rows` entries (the session's limit by default), which avoids shuffling the points. The
    other levels use a shuffle join that salts skewed cubes. For batch input, a `BloomFilter` drops
    non-matching lookups before that shuffle.
    """

    def __init__(
        self,
        circles: DataFrame,
        centre: str,
        radius: str,
        broadcast_rows: int | None = None,
    ):
        self._centre, self._radius = centre, radius
        level = cubes.level_for_distance_column(radius, lowest=_LOWEST_INDEX_LEVEL)
        circles_with_level = circles.filter(f"{radius} > 0").withColumn("_level", level)
        self._entries = with_touched_cubes(circles_with_level, centre, radius, "_level")
        if broadcast_rows is None:
            broadcast_rows = broadcast_row_limit(self._entries)
        self.broadcast_levels: list[int] = []
        self.shuffled_levels: list[int] = []
        entry_counts = dict(self._entries.groupBy("_level").count().collect()) or {
            _LOWEST_INDEX_LEVEL: 0
        }
        for level in sorted(entry_counts, key=entry_counts.get):
            broadcast_rows -= entry_counts[level]
            (
                self.broadcast_levels if broadcast_rows >= 0 else self.shuffled_levels
            ).append(level)
        self._shuffled_entries = sum(
            entry_counts[level] for level in self.shuffled_levels
        )

    def match(
        self, points: DataFrame, position: str, on: Sequence[str] = ()
    ) -> DataFrame:
        """Join each point to the circles containing it, returning both sides' columns and `distance_m`.

        `on` lists additional equi-join keys. `points` may be a streaming DataFrame.
        """
        join_keys = ["_cube", *on]
        candidates = []
        if levels := self.broadcast_levels:
            entries = broadcast(self._entries_of(levels))
            candidates.append(
                with_enclosing_cubes(points, position, levels).join(entries, join_keys)
            )
        if levels := self.shuffled_levels:
            lookups = with_enclosing_cubes(points, position, levels)
            entries = self._entries_of(levels)
            # The Bloom filter needs matching key types: equal values of different types hash differently.
            if (
                not points.isStreaming
                and lookups.select(*join_keys).dtypes
                == entries.select(*join_keys).dtypes
            ):
                key_hash = xxhash64(*join_keys)
                lookups, _ = BloomFilter(
                    entries, key_hash, self._shuffled_entries
                ).split(lookups, key_hash)
            # Force a sort-merge join. Spark's size estimate ignores the explode, so it might broadcast the entries.
            candidates.append(salted_join(lookups, entries.hint("merge"), join_keys))
        return (
            reduce(DataFrame.unionByName, candidates)
            .drop("_cube")
            .filter(
                latitude_distance_m(position, self._centre) - 1 < expr(self._radius)
            )
            .withColumn("distance_m", distance_m(position, self._centre))
            .filter(f"distance_m < {self._radius}")
        )

    def _entries_of(self, levels: list[int]) -> DataFrame:
        return self._entries.filter(col("_level").isin(levels)).drop("_level")


def with_enclosing_cubes(
    points: DataFrame, position: str, levels: Sequence[int]
) -> DataFrame:
    """Explode each point into one row per level, with the `_cube` that contains it."""
    cube_keys = array(*(cubes.enclosing_cube_key(level) for level in levels))
    cartesian_points = points.withColumns(cubes.to_cartesian(position))
    return cartesian_points.select(*points.columns, explode(cube_keys).alias("_cube"))


def with_touched_cubes(
    circles: DataFrame, centre: str, radius: str, level: int | str
) -> DataFrame:
    """Explode each circle into one row per `_cube` in its bounding box: at most 27 if a cube spans the radius."""
    entries = circles.withColumns(cubes.to_cartesian(centre))
    for axis in cubes.AXES:
        entries = entries.withColumn(
            axis, explode(cubes.cube_indices_near(axis, radius, level))
        )
    return entries.withColumn("_cube", cubes.cube_key(level, *cubes.AXES)).drop(
        *cubes.AXES
    )
