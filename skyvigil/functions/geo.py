"""Points, distances and bearings on a spherical Earth. A point is `struct<lon, lat>`."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# The Earth's mean radius.
EARTH_RADIUS_M = 6_371_008.8

# Maps aggregate counts into 1/512-degree cells, about 220 m wide at the equator.
MAP_CELLS_PER_DEGREE = 512


def point(*, lon: str, lat: str) -> Column:
    """Build a point struct. The coordinates are keyword-only because they are easy to swap."""
    return expr(f"named_struct('lon', double({lon}), 'lat', double({lat}))")


def is_valid_coordinate(*, lon: str, lat: str) -> Column:
    """Check that the coordinates are in range. Bounds are inclusive, and NaN is invalid."""
    return expr(f"{lon} >= -180 AND {lon} <= 180 AND {lat} >= -90 AND {lat} <= 90")


def distance_m(a: str, b: str) -> Column:
    """Return the haversine distance between two points in metres, or null if either is null."""
    haversine = (
        f"pow(sin(radians({b}.lat - {a}.lat) / 2), 2) + cos(radians({a}.lat))"
        f" * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)"
    )
    return expr(
        f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL"
        f" THEN {2 * EARTH_RADIUS_M}D * asin(sqrt(least({haversine}, 1D))) END"
    )


def latitude_distance_m(a: str, b: str) -> Column:
    """Return the north-south distance between two points, a cheap lower bound on `distance_m`."""
    return expr(f"abs(radians({b}.lat - {a}.lat)) * {EARTH_RADIUS_M}D")


def is_within_radius(position: str, centre: str, radius: str) -> Column:
    """Check whether `position` is inside a circle. The boundary is excluded, so radius 0 never matches."""
    return distance_m(position, centre) < col(radius)


def bearing(a: str, b: str) -> Column:
    """Return the initial great-circle bearing from `a` to `b`, in radians clockwise from north."""
    lat_a = f"radians({a}.lat)"
    lat_b = f"radians({b}.lat)"
    delta_lon = f"radians({b}.lon - {a}.lon)"
    return expr(
        f"atan2(cos({lat_b}) * sin({delta_lon}),"
        f" sin({lat_b} - {lat_a}) + 2 * sin({lat_a}) * cos({lat_b}) * pow(sin({delta_lon} / 2), 2))"
    )


def destination(origin: str, heading: str, metres: str) -> Column:
    """Return the point `metres` away from `origin` along the initial bearing `heading`."""
    lat = f"radians({origin}.lat)"
    arc = f"({metres} / {EARTH_RADIUS_M}D)"
    # The destination's unit vector, in a frame whose x-axis is aligned with the origin's meridian.
    x = f"(cos({lat}) * cos({arc}) - sin({lat}) * sin({arc}) * cos({heading}))"
    y = f"(sin({arc}) * sin({heading}))"
    z = f"(sin({lat}) * cos({arc}) + cos({lat}) * sin({arc}) * cos({heading}))"
    return point(
        lon=f"pmod({origin}.lon + degrees(atan2({y}, {x})) + 180, 360) - 180",
        lat=f"degrees(atan2({z}, hypot({x}, {y})))",
    )


def cross_track_distance_m(length_m: str, from_start_m: str, from_end_m: str) -> Column:
    """Return a point's cross-track distance to an arc, given the arc length and both endpoint distances.

    This is the height of their spherical triangle. It is null if the angle at either endpoint is not
    acute, since the closest approach is then at that endpoint rather than within the arc.
    """
    base, a, b = (
        f"({metres} / {EARTH_RADIUS_M}D)"
        for metres in (length_m, from_start_m, from_end_m)
    )
    hav_base, hav_a, hav_b = (f"pow(sin({side} / 2), 2)" for side in (base, a, b))
    semiperimeter = f"({base} + {a} + {b}) / 2"
    sine_product = " * ".join(
        f"sin({semiperimeter} - {side})" for side in (0, base, a, b)
    )
    return expr(
        f"""CASE WHEN {hav_b} < {hav_base} + {hav_a} * cos({base})
                  AND {hav_a} < {hav_base} + {hav_b} * cos({base})
            THEN {EARTH_RADIUS_M}D * asin(least(2 * sqrt(greatest({sine_product}, 0)) / sin({base}), 1)) END"""
    )


def map_cell(
    position: str, cells_per_degree: int = MAP_CELLS_PER_DEGREE
) -> list[Column]:
    """Return the `cell_x` and `cell_y` columns of the map cell containing `position`."""
    return [
        expr(f"int(floor({position}.lon * {cells_per_degree})) AS cell_x"),
        expr(f"int(floor({position}.lat * {cells_per_degree})) AS cell_y"),
    ]
