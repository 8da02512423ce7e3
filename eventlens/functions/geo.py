"""Geospatial expressions for coordinates in degrees: validation, grid indexing and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Grid squares per degree: a cell is about 900 m high, an area about 3.5 km.
CELLS_PER_DEGREE = 128
AREAS_PER_DEGREE = 32

KM_PER_DEGREE = 111.2

# Exceeds the number of cells from pole to pole, so cell ids are unique.
_ID_STRIDE = 2 * 91 * CELLS_PER_DEGREE


def is_valid_position(lon: str, lat: str) -> Column:
    """Check that both coordinates are in range and nonzero. Meters report 0 when they have no GPS fix."""
    return expr(
        f"{lon} != 0 AND {lon} >= -180 AND {lon} <= 180"
        f" AND {lat} != 0 AND {lat} >= -90 AND {lat} <= 90"
    )


def cell_index(degrees: str) -> Column:
    """Return a coordinate's row or column index in the fine grid."""
    return expr(f"floor({degrees} * {CELLS_PER_DEGREE})")


def cell_id(x: str, y: str) -> Column:
    """Encode a grid cell as a single integer that sorts by ``x``, then ``y``."""
    return expr(f"{x} * {_ID_STRIDE} + {y} + {_ID_STRIDE // 2}")


def decode_cell_id(encoded_id: str) -> tuple[Column, Column]:
    """Decode a :func:`cell_id` into ``x`` and ``y`` columns."""
    row = f"pmod({encoded_id}, {_ID_STRIDE})"
    return (
        expr(f"({encoded_id} - {row}) div {_ID_STRIDE} AS x"),
        expr(f"{row} - {_ID_STRIDE // 2} AS y"),
    )


def area_index(degrees: str) -> Column:
    """Return a coordinate's row or column index in the coarse grid."""
    return expr(f"floor({degrees} * {AREAS_PER_DEGREE})")


def east_west_km(from_lon: str, to_lon: str, at_lat: str) -> Column:
    """Return the distance in kilometres between two longitudes at a given latitude."""
    return expr(
        f"abs({to_lon} - {from_lon}) * cos(radians({at_lat})) * {KM_PER_DEGREE}"
    )


def north_south_km(from_lat: str, to_lat: str) -> Column:
    """Return the distance in kilometres between two latitudes."""
    return expr(f"abs({to_lat} - {from_lat}) * {KM_PER_DEGREE}")
