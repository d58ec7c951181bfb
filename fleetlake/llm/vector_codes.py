"""Compression of vectors to short codes: one codebook entry for each part of a vector.

Codebooks are trained by Lloyd's rounds over all vectors: every part goes to its
nearest entry, then every entry moves to the mean of its parts. All arithmetic is
on integers, so results are exact and do not depend on how rows are spread.

Rounds after the first do only the work that a moved entry can cause. Each part
keeps its entry and the exact distance to it. If that entry stayed where it was, no
other entry that stayed can be nearer, so the part is compared with the moved
entries alone. If it moved, the part looks at all entries again. Equal distances go
to the entry with the lower number in either case.

Tasks send one sum per codebook entry, whatever the number of vectors.

Defined results for odd input: vectors that are null, empty or hold null or
non-finite components are dropped, as are those whose length differs from
``dimension``; repeated rows are coded alike; with fewer vectors than entries the
codebook is as short as the vectors are few; an empty table gives an empty result;
further columns are carried in ``row``, so their names cannot clash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.llm.vectors import group_sums, lists, matrix, seeds, usable, whole
from fleetlake.session import materialize

PARTS = 16
ENTRIES = 64
ROUNDS = 2


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every part to every entry."""
    return (parts * parts).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries * entries).sum(axis=1)


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, entry: np.ndarray,
             distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its distance, given those from before some entries moved."""
    entry, distance = entry.copy(), distance.copy()
    anew = moved[entry]
    if anew.any():
        found = distances(parts[anew], entries)
        entry[anew] = found.argmin(axis=1)
        distance[anew] = found.min(axis=1)
    active, rest = np.flatnonzero(moved), np.flatnonzero(~anew)
    if len(active) and len(rest):
        found = distances(parts[rest], entries[active])
        near, number = found.min(axis=1), active[found.argmin(axis=1)]
        better = (near < distance[rest]) | ((near == distance[rest]) & (number < entry[rest]))
        entry[rest[better]], distance[rest[better]] = number[better], near[better]
    return entry, distance


def _assigned(coded: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The coded vectors after entries moved, written to the shared folder."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, v, entry, distance in (batch.columns for batch in batches if batch.num_rows):
            parts = matrix(v).reshape(len(v), len(books), -1)
            found = [reassign(parts[:, p], books[p], moved[p], old, far)
                     for p, (old, far) in enumerate(zip(matrix(entry).T, matrix(distance).T))]
            entries, far = (np.stack(x, axis=1) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([row, v, lists(entries, pa.int32()), lists(far, pa.int64())],
                                             ["row", "v", "entry", "distance"])

    schema = T.StructType([coded.schema["row"], *(T.StructField(name, T.ArrayType(kind)) for name, kind in (
        ("v", T.IntegerType()), ("entry", T.IntegerType()), ("distance", T.LongType())))])
    return materialize(coded.mapInArrow(run, schema), "vector-codes")


def _means(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry's new place: the mean of its parts, rounded down; entries without parts stay."""
    count, width = books.shape[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(books), count, width + 1), dtype=np.int64)
        for v, entry in (batch.columns for batch in batches if batch.num_rows):
            parts, numbers = matrix(v).reshape(len(v), len(books), -1), matrix(entry)
            for p in range(len(books)):
                sums[p] += group_sums(numbers[:, p], parts[:, p], count)
        used = np.argwhere(sums[:, :, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used[:, 0], pa.int32()), pa.array(used[:, 1], pa.int32()),
             lists(sums[used[:, 0], used[:, 1]], pa.int64())], ["part", "number", "sums"])

    totals = coded.select("v", "entry").mapInArrow(run, "part int, number int, sums array<long>").groupBy(
        "part", "number").agg(*[F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(width + 1)])
    found = books.copy()
    for part, number, n, *sums in totals.collect():
        found[part, number] = [int(x) // int(n) for x in sums]
    return found


def encode(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dimension: int | None = None,
           parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(row, v, entry, distance) per vector, and the codebooks by part, entry and component.

    ``row`` holds the other columns, ``v`` the vector in whole numbers, ``entry`` the
    number of each part's codebook entry and ``distance`` its squared distance from it.
    Codebooks start as the vectors with the smallest identifiers. ``dimension`` is the
    length of the vectors to code; by default that of the first one that ``parts`` divides.
    """
    others = F.struct(*[vectors[f"`{c}`"].alias(c) for c in vectors.columns if c != vector_col])
    rows = vectors.where(usable(vectors[f"`{vector_col}`"])).select(
        others.alias("row"), vectors[f"`{id_col}`"].alias("id"), whole(vectors[f"`{vector_col}`"]).alias("v"))
    if dimension is None:
        fit = rows.where(F.size("v") % parts == 0)
        dimension = fit.agg(F.min_by(F.size("v"), F.struct(F.col("id").isNull(), "id", F.size("v")))).first()[0] or parts
    rows = rows.where(F.size("v") == dimension)
    first = seeds(rows, F.col("id"), entries)
    books = first.reshape(len(first), parts, -1).transpose(1, 0, 2) if len(first) else np.zeros(
        (parts, 1, dimension // parts), dtype=np.int64)
    none = F.array_repeat(F.lit(0), parts)
    coded = rows.select("row", "v", none.alias("entry"), none.cast("array<long>").alias("distance"))
    moved = np.ones(books.shape[:2], dtype=bool)
    for _ in range(rounds):
        coded = _assigned(coded, books, moved)
        before, books = books, _means(coded, books)
        moved = (books != before).any(axis=2)
    return _assigned(coded, books, moved), books


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's code and error, the error of its label, and a digest of the codebooks."""
    coded, books = encode(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    errors = coded.select("row.vec_id", "row.label", F.array_join(F.transform(
        "entry", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "").alias("code"),
        F.aggregate("distance", F.lit(0).cast("long"), lambda a, x: a + x).alias("error"))
    labels = errors.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return errors.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
