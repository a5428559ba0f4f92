"""Attaching tract boundaries, building the map layer, and nearest tracts.

Joins carry geometry as opaque well-known-binary bytes; only `box_centre` decodes
it. The join is an equi-join on the padded tract code. The boundary side is
never forced into a broadcast, because polygons can be large; adaptive
execution may still pick one when the runtime size is small.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlab import presets
from tractlab.functions.columns import pad_code
from tractlab.operators.knn import nearest_row

EARTH_RADIUS_KM = 6371.0088


def attach_boundaries(
    tracts: DataFrame,
    boundaries: DataFrame,
    key: str = presets.KEY,
    geoid: str = "GEOID",
    width: int | None = presets.GEOID_WIDTH,
) -> DataFrame:
    """Left join of tracts to boundaries on the zero-padded code.

    Tracts without a boundary keep NULL boundary columns; boundaries without
    a tract are left out.
    """
    left = tracts.withColumn("_geoid", pad_code(key, width))
    joined = left.join(boundaries, left["_geoid"] == boundaries[geoid], "left")
    return joined.drop("_geoid")


def key_matches(
    tracts: DataFrame,
    boundaries: DataFrame,
    key: str = presets.KEY,
    geoid: str = "GEOID",
    width: int | None = presets.GEOID_WIDTH,
) -> DataFrame:
    """(key, GEOID, matched): the padded code and whether a boundary has it."""
    codes = tracts.select(key).withColumn("GEOID", pad_code(key, width))
    known = boundaries.select(F.col(geoid).alias("_g")).distinct()
    return (codes.join(known, codes["GEOID"] == known["_g"], "left")
            .select(key, "GEOID", F.col("_g").isNotNull().alias("matched")))


def map_layer(
    labelled: DataFrame,
    boundaries: DataFrame,
    key: str = presets.KEY,
    label: str = presets.LABEL,
) -> DataFrame:
    """(GEOID, desert, geometry, crs): one row per tract, class as Yes/No."""
    joined = attach_boundaries(labelled.select(key, label),
                               boundaries.select("GEOID", "geometry", "crs"), key)
    return joined.select(
        pad_code(key, presets.GEOID_WIDTH).alias("GEOID"),
        F.when(F.col(label) == 1, "Yes").otherwise("No").alias("desert"),
        "geometry", "crs")


def _rings(wkb: bytes) -> list[np.ndarray]:
    """The coordinate rows of every ring in a well-known-binary polygon or multipolygon."""
    rings, at, left = [], 0, 1
    while left:
        order = "<" if wkb[at] else ">"
        kind, parts = struct.unpack_from(order + "II", wkb, at + 1)
        at, left = at + 9, left - 1
        if kind % 1000 == 6:
            left += parts
            continue
        if kind % 1000 != 3:
            raise ValueError(f"geometry of type {kind} is no polygon")
        width = (2, 3, 3, 4)[kind // 1000]
        for _ in range(parts):
            (points,) = struct.unpack_from(order + "I", wkb, at)
            ring = np.frombuffer(wkb, order + "f8", points * width, at + 4)
            rings.append(ring.reshape(points, width)[:, :2])
            at += 4 + ring.nbytes
    return rings


def _centres(geometry: pd.Series) -> pd.DataFrame:
    centres = []
    for wkb in geometry:
        points = np.concatenate([np.empty((0, 2)), *(_rings(wkb) if wkb else ())])
        centres.append((points.min(axis=0) + points.max(axis=0)) / 2 if len(points) else (None, None))
    return pd.DataFrame(centres, columns=["lon", "lat"], dtype=float)


def box_centre(geometry: str) -> Column:
    """``(lon, lat)``, the middle of a polygon's bounding box; NULL for a missing or empty polygon."""
    return F.pandas_udf(_centres, "lon double, lat double")(geometry)


def great_circle_km(lon: Column, lat: Column, lon_b: Column, lat_b: Column) -> Column:
    """Distance of two points in degrees on a sphere (haversine formula)."""
    half_lat, half_lon = F.radians(lat_b - lat) / 2, F.radians(lon_b - lon) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lon), 2)
    # Rounding can lift points at opposite ends just above 1.
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(h > 1, 1.0).otherwise(F.sqrt(h)))


def nearest_other_class(
    labelled: DataFrame,
    boundaries: DataFrame,
    key: str = presets.KEY,
    label: str = presets.LABEL,
) -> DataFrame:
    """(key, nearest, km): for each row of class 1 the closest row of class 0.

    Distances are those between the centres of the boundaries' bounding boxes.
    Rows without a boundary take no part. The search runs on the unit sphere in
    three dimensions, where straight and great-circle distances rank alike.
    """
    shapes = boundaries.select("GEOID", "geometry").where("geometry is not null")
    placed = attach_boundaries(labelled.select(key, label), shapes, key).where("GEOID is not null")
    centres = placed.select(key, label, box_centre("geometry").alias("c")).select(key, label, "c.*")
    lon, lat = F.radians("lon"), F.radians("lat")
    centres = centres.where("lon is not null").withColumn("point", F.array(
        F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))).checkpoint(eager=True)
    others = centres.where(F.col(label) == 0)
    found = nearest_row(centres.where(F.col(label) == 1), others, key, "point", 3)
    ends = others.select(F.col(key).alias("nearest"), F.col("lon").alias("lon_b"), F.col("lat").alias("lat_b"))
    return found.join(ends, "nearest", "left").select(
        key, "nearest", great_circle_km(*map(F.col, ("lon", "lat", "lon_b", "lat_b"))).alias("km"))
