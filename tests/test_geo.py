"""Nearest tracts of the other class against a comparison of all pairs."""

import struct

import numpy as np
import pytest

from tractlab.operators.geo import nearest_other_class


def polygon(points, order="<"):
    head = struct.pack(order + "BIII", order == "<", 3, 1, len(points))
    return head + np.asarray(points, order + "f8").tobytes()


def square(lon, lat, order="<"):
    corners = [(lon - 1, lat - 1), (lon + 1, lat - 1), (lon + 1, lat + 1), (lon - 1, lat - 1)]
    return polygon(corners, order)


def km(a, b):
    (lon, lat), (lon_b, lat_b) = np.radians(a), np.radians(b)
    h = np.sin((lat_b - lat) / 2) ** 2 + np.cos(lat) * np.cos(lat_b) * np.sin((lon_b - lon) / 2) ** 2
    return 2 * 6371.0088 * np.arcsin(np.sqrt(h))


def tables(spark, rows):
    labels = spark.createDataFrame([(k, label) for k, label, _ in rows], "CensusTract long, is_desert int")
    shapes = [(f"{k:011d}", square(*at, "<" if k % 2 else ">")) for k, _, at in rows if at]
    return labels, spark.createDataFrame(shapes, "GEOID string, geometry binary")


def test_nearest_row_equals_all_pairs(spark):
    rng = np.random.default_rng(2)
    places = [(float(rng.uniform(-179, 179)), float(rng.uniform(-80, 80))) for _ in range(150)]
    places += [(179.9, 10.0), (-179.9, 10.5), (20.0, 20.0), (20.0, 20.0), (20.0, 20.0), None]
    rows = [(k, int(k % 3 == 0), at) for k, at in enumerate(places)]
    rows.append((900, 1, None))
    got = {r[0]: (r[1], r[2]) for r in nearest_other_class(*tables(spark, rows)).collect()}
    assert set(got) == {k for k, label, at in rows if label and at}
    for k, (nearest, distance) in got.items():
        want, other = min((km(places[k], at), j) for j, label, at in rows if at and not label)
        assert (nearest, distance) == (other, pytest.approx(want, abs=1e-6))


def test_without_the_other_class_nothing_is_nearest(spark):
    rows = [(1, 1, (0.0, 0.0)), (2, 1, (5.0, 5.0))]
    got = nearest_other_class(*tables(spark, rows)).collect()
    assert sorted(map(tuple, got)) == [(1, None, None), (2, None, None)]
