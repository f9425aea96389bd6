"""Find overlapping zones and group them into connected no-fly areas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr

from skyvigil.functions import cubes
from skyvigil.functions.geo import distance_m
from skyvigil.operators.components import connected_components
from skyvigil.operators.joins import skew_join
from skyvigil.operators.spatial import DENSITY_THRESHOLD, CircleIndex
from skyvigil.operators.zones import CENTRE, RADIUS
from skyvigil.sources.scratch import materialize, materialize_with_count


def find_overlaps(zones: DataFrame) -> DataFrame:
    """Return each pair of overlapping zones, with their centre distance and whether one is `nested`."""
    circles = _to_circles(zones)
    return _join_overlapping_circles(circles, circles).selectExpr(
        "least(small.name, large.name) AS name_a",
        "greatest(small.name, large.name) AS name_b",
        "floor(distance_m) AS distance_metres",
        "distance_m + small.radius <= large.radius AS nested",
    )


def groups(zones: DataFrame, density_threshold: int = DENSITY_THRESHOLD) -> DataFrame:
    """Return each zone with the name and size of its connected component in the overlap graph.

    Similarly sized zones centred in the same cell (`spot`), a cube no wider than their radius, all
    overlap. More than `density_threshold` of them form a cluster, whose pairs are never enumerated.
    """
    cell_size = "pow(2, floor(log2(circle.radius)))"
    circles = _to_circles(zones).withColumn(
        "spot", cubes.spot("circle.centre", cell_size)
    )
    clusters, cluster_count = materialize_with_count(
        circles.groupBy("spot")
        .agg(expr("count(*) AS size"), expr("max(circle) AS widest"))
        .filter(f"size > {density_threshold}")
    )
    edges = (
        _build_cluster_edges(circles, clusters)
        if cluster_count
        else _build_overlap_edges(circles)
    )
    return _find_components(circles, edges).selectExpr(
        "node AS location_name", "component AS group_name", "total_weight AS group_size"
    )


def _build_cluster_edges(circles: DataFrame, clusters: DataFrame) -> DataFrame:
    """Build a reduced edge list with the same connected components as the full overlap graph.

    The first pass represents each cluster by its largest zone. The other members are compared only
    with zones that overlap the cluster's bounding circle and are not yet in its component.
    """
    clustered = materialize(
        skew_join(circles, clusters, ["spot"], "left").select("circle", "widest")
    )
    members = clustered.filter("widest IS NOT NULL").selectExpr(
        "circle AS member", "widest"
    )
    initial_edges = materialize(
        _build_overlap_edges(
            clustered.filter("widest IS NULL OR widest = circle")
        ).union(members.select("member.name", "widest.name"))
    )
    components = materialize(_find_components(clustered, initial_edges))

    enclosing_radius = distance_m("circle.centre", "widest.centre") + col(
        "circle.radius"
    )
    bounding_circles = materialize(
        components.filter("widest IS NOT NULL")
        .groupBy("widest", "component")
        .agg((ceil(F.max(enclosing_radius)) + 1).alias("radius"))
        .selectExpr("struct(radius, widest.name, widest.centre, component) AS circle")
    )
    labelled_circles = components.selectExpr("struct(circle.*, component) AS circle")
    candidates = (
        _join_overlapping_circles(labelled_circles, bounding_circles)
        .selectExpr("small AS other", "large AS outline")
        .union(
            _join_overlapping_circles(bounding_circles, labelled_circles).select(
                "large", "small"
            )
        )
        .filter("other.component != outline.component")
        .selectExpr("other", "outline.name")
    )
    pairs = skew_join(
        candidates,
        members.selectExpr("member", "widest.name"),
        ["name"],
        both_skewed=True,
    )
    is_overlapping = distance_m("other.centre", "member.centre") < expr(
        "other.radius + member.radius"
    )
    return initial_edges.union(
        pairs.filter(is_overlapping).select("other.name", "name").distinct()
    )


def _to_circles(zones: DataFrame) -> DataFrame:
    """Convert zones with a positive radius to `circle` structs, which sort by radius and then name."""
    circle = (
        f"struct(bigint({RADIUS}) AS radius, location_name AS name, {CENTRE} AS centre)"
    )
    return zones.filter(f"{RADIUS} > 0").selectExpr(f"{circle} AS circle")


def _join_overlapping_circles(smaller: DataFrame, larger: DataFrame) -> DataFrame:
    """Join each `small` circle in `smaller` to every `large` circle in `larger` that it overlaps.

    The small centre must lie within twice the large radius, so this is a point-in-circle lookup.
    """
    index = CircleIndex(
        larger.selectExpr("circle AS large"), "large.centre", "large.radius * 2"
    )
    candidates = index.match(smaller.selectExpr("circle AS small"), "small.centre")
    is_ordered = "(small.radius, small.name) < (large.radius, large.name)"
    return candidates.filter(
        f"{is_ordered} AND distance_m < small.radius + large.radius"
    )


def _build_overlap_edges(circles: DataFrame) -> DataFrame:
    return _join_overlapping_circles(circles, circles).selectExpr(
        "small.name AS a", "large.name AS b"
    )


def _find_components(circles: DataFrame, edges: DataFrame) -> DataFrame:
    return connected_components(
        circles.selectExpr("*", "circle.name AS node", "1 AS weight"), edges
    )
