"""Embedding vectors as exact integers, and the vectors that seed a codebook."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector.cast("array<double>"), finite), F.lit(False))


def whole(vector: Column) -> Column:
    """Each component x as the integer floor(256 * x).

    Components so large that squared distances could pass 64 bits (beyond 65,536
    for 64 components) count as the nearest value that cannot.
    """
    limit = F.floor(F.lit(float(1 << 30)) / F.size(vector))
    return F.transform(vector.cast("array<double>"), lambda x: F.greatest(
        -limit, F.least(limit, F.floor(F.greatest(F.lit(-1e15), F.least(F.lit(1e15), x * SCALE))))).cast("int"))


def seeds(rows: DataFrame, order: Column, count: int) -> np.ndarray:
    """The vectors (column ``v``) of the first ``count`` identifiers (column ``id``) in the given order.

    Null identifiers seed nothing. One that is repeated seeds once, with the
    smallest of its vectors.
    """
    first = rows.where("id is not null").select("id").distinct().orderBy(order, "id").limit(count)
    chosen = rows.join(F.broadcast(first), "id").groupBy("id").agg(F.min("v").alias("v"))
    return np.array([r.v for r in chosen.orderBy(order, "id").collect()], dtype=np.int64)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix of 64-bit integers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), kind))


def group_sums(groups: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Per group 0 to count - 1: its number of rows, then its sum of each column of ``values``."""
    columns = [np.bincount(groups, minlength=count), *(np.bincount(groups, column, count) for column in values.T)]
    return np.stack(columns, axis=1).astype(np.int64)
