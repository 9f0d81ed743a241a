"""Geometry of posts: exact points, place rings and the region rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlytics.config import Region

POINT_IN = "point_in"
POINT_OUT = "point_out"
PLACE_OVERLAP = "place_overlap"
PLACE_OUTSIDE = "place_outside"
NO_LOCATION = "no_location"


def point_lon(point: Column) -> Column:
    """Longitude of a ``[lon, lat]`` point."""
    return F.get(point, 0)


def point_lat(point: Column) -> Column:
    """Latitude of a ``[lon, lat]`` point."""
    return F.get(point, 1)


def point_in_region(point: Column, region: Region) -> Column:
    lon, lat = point_lon(point), point_lat(point)
    return lon.between(region.west, region.east) & lat.between(region.south, region.north)


def _axis(ring: Column, i: int) -> Column:
    return F.transform(ring, lambda v: F.get(v, i))


def ring_overlaps_region(ring: Column, region: Region) -> Column:
    """Whether the extent of all the ring's vertices overlaps the region,
    edges included."""
    lons, lats = _axis(ring, 0), _axis(ring, 1)
    return ((F.array_min(lons) <= region.east) & (F.array_max(lons) >= region.west)
            & (F.array_min(lats) <= region.north) & (F.array_max(lats) >= region.south))


def in_region(point: Column, ring: Column, region: Region) -> Column:
    """The region rule: the exact point decides when present; otherwise the
    place's extent must overlap; posts with neither are out. Never null."""
    return (F.when(point.isNotNull(), point_in_region(point, region))
            .when(ring.isNotNull(), ring_overlaps_region(ring, region))
            .otherwise(F.lit(False))) == F.lit(True)


def region_decision(point: Column, ring: Column, region: Region) -> Column:
    """Which branch of the region rule decides a post, and how."""
    return (F.when(point.isNotNull(),
                   F.when(point_in_region(point, region), POINT_IN).otherwise(POINT_OUT))
            .when(ring.isNotNull(),
                  F.when(ring_overlaps_region(ring, region) == F.lit(True), PLACE_OVERLAP)
                  .otherwise(PLACE_OUTSIDE))
            .otherwise(NO_LOCATION))


def _first_four_mean(ring: Column, i: int) -> Column:
    first = F.slice(ring, 1, 4)
    total = F.aggregate(first, F.lit(0.0), lambda acc, v: acc + F.get(v, i))
    return F.when(F.size(ring) >= 4, total / 4.0)


def place_centre_lat(ring: Column) -> Column:
    """Mean latitude of the first four vertices; null with fewer than four."""
    return _first_four_mean(ring, 1)


def place_centre_lon(ring: Column) -> Column:
    """Mean longitude of the first four vertices; null with fewer than four."""
    return _first_four_mean(ring, 0)


def grid_cell(coord: Column, cell: str) -> Column:
    """``floor(coord / cell)`` in decimal arithmetic on the value as given,
    so a point on a cell edge belongs to the cell east or north of it."""
    exact = coord.cast("decimal(20,10)")
    return F.floor(exact / F.lit(cell).cast("decimal(20,10)")).cast("int")
