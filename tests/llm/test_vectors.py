"""Vector codes and clusters against plain computations over all entries and centroids."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import centroids, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, row string, v string, cluster string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Coarse values with many equal distances, repeated vectors and a repeated row, and vectors that cannot be used."""
    rng = np.random.default_rng(7)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 8) / 256], i % 3 or None, "r", "v", "c") for i in range(300)]
    rows += [(1000 + i, rows[5][1], 9, "r", "v", "c") for i in range(200)]
    odd = [None, [], [0.1] * 7, [0.1] * 7 + [None], [math.nan] * 8, [math.inf] * 8, [0.1] * 9]
    rows += [(2000 + i, v, 1, "r", "v", "c") for i, v in enumerate(odd)] + [rows[9], (None, rows[3][1], 1, "r", "v", "c")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def usable(vectors):
    rows = [r for r in vectors.collect() if r.embedding and len(r.embedding) == 8
            and all(x is not None and math.isfinite(x) for x in r.embedding)]
    return rows, np.array([[math.floor(256 * x) for x in r.embedding] for r in rows])


def lloyd(values: np.ndarray, start: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers, distances and final places, every value compared with every place."""
    places = start.copy()
    for turn in range(rounds + 1):
        gaps = ((values[:, None] - places) ** 2).sum(axis=2)
        number = gaps.argmin(axis=1)
        if turn < rounds:
            for k in set(number.tolist()):
                places[k] = values[number == k].sum(axis=0) // (number == k).sum()
    return number, gaps.min(axis=1), places


def test_codes_equal_a_scan_of_all_entries(vectors):
    coded, books = vector_codes.encode(vectors, dimension=8, parts=4, entries=20, rounds=4)
    rows, values = usable(vectors)
    start = np.array([values[[r.vec_id for r in rows].index(i)] for i in range(20)])
    want = [lloyd(values[:, p:p + 2], start[:, p:p + 2], 4) for p in range(0, 8, 2)]
    assert (books == np.stack([places for *_, places in want])).all()
    entries, far = (np.stack([w[k] for w in want], axis=1).tolist() for k in (0, 1))
    found = coded.collect()
    assert {r.row.row for r in found} == {"r"} and len(found) == len(rows)
    key = lambda x: (str(x[0]), *x[1:])
    assert sorted(((r.row.vec_id, r.entry, r.distance) for r in found), key=key) == sorted(
        zip([r.vec_id for r in rows], entries, far), key=key)


def test_parts_whose_entry_stayed_keep_the_lower_number_on_ties():
    parts, entries = np.array([[0], [0], [4]]), np.array([[2], [-2], [5], [3]])
    entry, distance = vector_codes.reassign(parts, entries, np.array([False, True, False, True]),
                                            np.array([0, 1, 2]), np.array([4, 0, 1]))
    assert entry.tolist() == [0, 0, 2] and distance.tolist() == [4, 4, 1]


def test_clusters_equal_a_scan_of_all_centroids(vectors):
    found, places = centroids.cluster(vectors, F.sha2(F.col("id").cast("string"), 256), dimension=8, clusters=15)
    rows, values = usable(vectors)
    ids = [r.vec_id for r in rows]
    order = sorted({i for i in ids if i is not None}, key=lambda i: hashlib.sha256(str(i).encode()).hexdigest())
    number, far, want = lloyd(values, values[[ids.index(i) for i in order[:15]]], 5)
    assert (places == want).all()
    key = lambda x: (str(x[0]), *x[1:])
    assert sorted(((r.row.vec_id, r.cluster, r.distance) for r in found.collect()), key=key) == sorted(
        zip(ids, number.tolist(), far.tolist()), key=key)


@pytest.mark.parametrize("spread", [2, 300, 1 << 21])
def test_bounds_never_hide_the_nearest_centroid(spread):
    rng = np.random.default_rng(spread)
    values, places = rng.integers(-spread, spread + 1, (3000, 64)), rng.integers(-spread, spread + 1, (37, 64))
    values[:50] = places[0]
    places[20:23] = places[4]
    gaps = ((values[:, None] - places) ** 2).sum(axis=2)
    number, far = centroids.nearest(values, places)
    assert (number == gaps.argmin(axis=1)).all() and (far == gaps.min(axis=1)).all()


def test_no_vectors_give_no_rows(spark):
    none = spark.createDataFrame([(1, None, 1, "", "", "")], SCHEMA)
    assert vector_codes.encode(none)[0].isEmpty() and vector_codes.encode(none.limit(0))[0].isEmpty()
    assert centroids.cluster(none, F.col("id"))[0].isEmpty()


def test_huge_components_count_as_the_largest_exact_ones(spark):
    rows = [(i, [x] * 64) for i, x in enumerate([1e30, -1e30, 0.0, 1.0])]
    found, _ = centroids.cluster(spark.createDataFrame(rows, "vec_id int, embedding array<double>"), F.col("id"), clusters=2)
    values = np.array([[x] * 64 for x in (1 << 24, -(1 << 24), 0, 256)])
    number, far, _ = lloyd(values, values[:2], 5)
    assert sorted((r.row.vec_id, r.cluster, r.distance) for r in found.collect()) == [
        (i, *x) for i, x in enumerate(zip(number.tolist(), far.tolist()))]
