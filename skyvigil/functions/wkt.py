"""Convert points to and from well-known text (WKT), `POINT (lon lat)`, for zone updates and CSV exports."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Possessive quantifiers make long malformed input fail without backtracking.
_DECIMAL_PATTERN = r"(-?[0-9]++(?:\.[0-9]++)?)"
_POINT_PATTERN = (
    rf"(?i)\A *+POINT *+\( *+{_DECIMAL_PATTERN} ++{_DECIMAL_PATTERN} *+\) *+\z"
)

# One to twelve decimal places. Avoids the scientific notation a plain cast produces near longitude 0.
_COORDINATE_FORMAT = "0.0###########"


def point_from_wkt(wkt: str) -> Column:
    """Parse a WKT point, returning null if it is malformed or out of range.

    Parsing is case-insensitive and ignores extra spaces. Coordinates must be plain decimals.
    """
    lon, lat = (
        f"try_cast(regexp_extract({wkt}, r'{_POINT_PATTERN}', {group}) AS double)"
        for group in (1, 2)
    )
    return expr(
        f"CASE WHEN abs({lon}) <= 180 AND abs({lat}) <= 90"
        f" THEN named_struct('lon', {lon}, 'lat', {lat}) END"
    )


def point_to_wkt(position: str) -> Column:
    """Format `position` as WKT with up to twelve decimal places."""
    lon, lat = (
        f"format_number({position}.{field}, '{_COORDINATE_FORMAT}')"
        for field in ("lon", "lat")
    )
    return expr(f"concat('POINT (', {lon}, ' ', {lat}, ')')")
