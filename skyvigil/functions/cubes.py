"""A 3D grid index that turns proximity searches into equi-joins on a cube key.

The grid uses Earth-centred coordinates, so it has no discontinuity at the antimeridian and its
cells don't shrink towards the poles. It is hierarchical: each cube contains 4 x 4 x 4 cubes
of the level below.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from skyvigil.functions.geo import EARTH_RADIUS_M

# Level 0 cubes have 64 m edges. At the top level, each octant of the Earth fits in one cube.
FINEST_EDGE_M = 64
TOP_LEVEL = 9

# Column names for a point's Earth-centred coordinates, in metres.
AXES = ("_x", "_y", "_z")

# Euclidean distance from the point in the `AXES` columns to a `bounding_box`.
CHORD_TO_BOX_SQL = "sqrt({})".format(
    " + ".join(
        f"pow(greatest(min{axis} - {axis}, {axis} - max{axis}, 0), 2)" for axis in AXES
    )
)

# A key packs the level and three signed cube indices, each with magnitude below half this radix.
_RADIX = 2**19


def to_cartesian(position: str) -> dict[str, Column]:
    """Convert a point to Earth-centred Cartesian columns, keyed by `AXES`."""
    return {
        axis: expr(coordinate)
        for axis, coordinate in zip(AXES, _cartesian_sql(position))
    }


def bounding_box() -> list[Column]:
    """Return min and max aggregate expressions for each of the `AXES`."""
    return [
        expr(f"{agg}({axis}) AS {agg}{axis}") for axis in AXES for agg in ("min", "max")
    ]


def spot(position: str, edge_m: str) -> Column:
    """Return the key of the cube containing a point, in a grid with an arbitrarily fine `edge_m`."""
    indices = ", ".join(
        f"floor({coordinate} / {edge_m})" for coordinate in _cartesian_sql(position)
    )
    return expr(f"struct(bigint({edge_m}), {indices})")


def level_for_distance(metres: float) -> int:
    """Return the finest level whose cubes are at least `metres` wide, capped at `TOP_LEVEL`."""
    return next(
        (level for level in range(TOP_LEVEL) if FINEST_EDGE_M * 4**level >= metres),
        TOP_LEVEL,
    )


def level_for_distance_column(metres: str, lowest: int = 0) -> Column:
    """Compute `level_for_distance` for a column of distances, with `lowest` as the minimum level."""
    unclamped_level = f"ceil(log(4, {metres} / {FINEST_EDGE_M}))"
    return expr(f"int(least(greatest({unclamped_level}, {lowest}), {TOP_LEVEL}))")


def cube_indices_near(axis: str, metres: str, level: int | str) -> Column:
    """Return the indices, along one axis, of the cubes within `metres` of a point."""
    # No chord is longer than the diameter. The extra millimetre allows for floating-point error.
    search_radius = f"(least({metres}, {2 * EARTH_RADIUS_M}D) + 1e-3)"
    first, last = (
        _cube_index_sql(f"({axis} {sign} {search_radius})", level) for sign in "-+"
    )
    return expr(f"sequence({first}, {last})")


def cube_key(level: int | str, x: int | str, y: int | str, z: int | str) -> Column:
    """Pack a level and cube indices into a key that is unique across all levels."""
    return expr(f"(({level} * {_RADIX}L + {x}) * {_RADIX}L + {y}) * {_RADIX}L + {z}")


def enclosing_cube_key(level: int | str) -> Column:
    """Return the key of the cube containing the point in the `AXES` columns."""
    return cube_key(level, *(_cube_index_sql(axis, level) for axis in AXES))


def _cube_index_sql(coordinate: str, level: int | str) -> str:
    return f"floor({coordinate} / shiftleft({FINEST_EDGE_M}L, 2 * {level}))"


def _cartesian_sql(position: str) -> list[str]:
    lon = f"radians({position}.lon)"
    lat = f"radians({position}.lat)"
    unit_vector = (
        f"cos({lat}) * cos({lon})",
        f"cos({lat}) * sin({lon})",
        f"sin({lat})",
    )
    return [f"{EARTH_RADIUS_M}D * {component}" for component in unit_vector]
