"""Ordered per-key computations that stay balanced when one key is hot.

A window partitioned by vehicle alone puts every row of that vehicle in one
task. These helpers split each key into buckets that follow the sort order
(for example the event hour): the row-level window runs per (key, bucket),
and only one row per bucket crosses bucket edges through a second, much
smaller window per key. The result equals a single per-key window.

Each helper reads its input twice (rows and per-bucket edges); callers pass
inputs that are cheap to read again, cutting lineage with
:func:`fleetlake.session.materialize` after expensive steps such as
decoding.

The ``bucket`` expression must never decrease along ``order``. Neither it nor a
key may be null, so that the join of edges keeps the window's partitioning.
``order`` is a list of column names sorted ascending
with nulls first; put a helper column ahead of a name to sort its nulls last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_seq_bucket"
_POS = "_seq_pos"
_N = "_seq_n"


def _order(order: Sequence[str], reverse: bool) -> list[Column]:
    if reverse:
        return [F.col(c).desc_nulls_last() for c in order]
    return [F.col(c).asc_nulls_first() for c in order]


def _bucket_order(reverse: bool) -> Column:
    return F.col(_B).desc_nulls_last() if reverse else F.col(_B).asc_nulls_first()


def _renamed_keys(keys: list[str]) -> list[Column]:
    return [F.col(k).alias(f"_seq_k_{k}") for k in keys] + [F.col(_B).alias("_seq_k_bucket")]


def _key_match(keys: list[str]) -> Column:
    cond = F.col(_B) == F.col("_seq_k_bucket")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_seq_k_{k}"))
    return cond


def with_neighbor(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str], bucket: Column, prefix: str = "prev_",
                  reverse: bool = False) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the value of the row just
    before (or after, when ``reverse``) within the same key, null for the first.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    w_in = Window.partitionBy(*keys, _B).orderBy(*_order(order, reverse))
    w_all = Window.partitionBy(*keys, _B)
    b = df.withColumn(_B, bucket)
    b = b.select("*", F.row_number().over(w_in).alias(_POS), F.count(F.lit(1)).over(w_all).alias(_N),
                 *[F.lag(c).over(w_in).alias(f"_seq_in_{c}") for c in carry])
    # The last row of each bucket, handed to the first row of the next bucket.
    w_bucket = Window.partitionBy(*keys).orderBy(_bucket_order(reverse))
    edges = (b.where(F.col(_POS) == F.col(_N))
             .select(*_renamed_keys(keys), *[F.lag(c).over(w_bucket).alias(f"_seq_edge_{c}") for c in carry]))
    joined = b.join(edges, on=_key_match(keys), how="left")
    return joined.select(
        *df.columns,
        *[F.when(F.col(_POS) == 1, F.col(f"_seq_edge_{c}")).otherwise(F.col(f"_seq_in_{c}")).alias(prefix + c)
          for c in carry])


def with_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     values: dict[str, Column], bucket: Column) -> DataFrame:
    """Add inclusive running sums: ``name`` = sum of ``expr`` over the key's rows
    up to and including this one. Sum ``F.lit(1)`` to number the rows."""
    keys, order = list(keys), list(order)
    w_in = (Window.partitionBy(*keys, _B).orderBy(*_order(order, False))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    b = df.withColumn(_B, bucket)
    for name, expr in values.items():
        b = b.withColumn(f"_seq_v_{name}", expr)
    b = b.select("*", *[F.sum(f"_seq_v_{n}").over(w_in).alias(f"_seq_in_{n}") for n in values])
    totals = b.groupBy(*keys, _B).agg(*[F.sum(f"_seq_v_{n}").alias(f"_seq_t_{n}") for n in values])
    w_before = (Window.partitionBy(*keys).orderBy(_bucket_order(False))
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*_renamed_keys(keys),
                            *[F.sum(f"_seq_t_{n}").over(w_before).alias(f"_seq_o_{n}") for n in values])
    joined = b.join(offsets, on=_key_match(keys), how="left")
    return joined.select(
        *df.columns,
        *[(F.coalesce(F.col(f"_seq_o_{n}"), F.lit(0)) + F.col(f"_seq_in_{n}")).alias(n) for n in values])


def with_carried(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 carry: Sequence[str], present: Column, bucket: Column,
                 prefix: str = "last_") -> DataFrame:
    """As-of lookup: for each row, the ``carry`` values of the latest row at or
    before it (in ``order``) where ``present`` is true, within the same key."""
    keys, order, carry = list(keys), list(order), list(carry)
    w_in = (Window.partitionBy(*keys, _B).orderBy(*_order(order, False))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    b = df.withColumn(_B, bucket).withColumn("_seq_present", present)
    marker = F.when(F.col("_seq_present"), F.struct(*[F.col(c).alias(c) for c in carry]))
    b = b.withColumn("_seq_mark", marker)
    b = b.withColumn("_seq_in", F.last("_seq_mark", ignorenulls=True).over(w_in))
    # Latest marker of each bucket, then carried across buckets of the key.
    lasts = b.groupBy(*keys, _B).agg(
        F.max_by("_seq_mark", F.when(F.col("_seq_present"), F.struct(*order))).alias("_seq_last"))
    w_before = (Window.partitionBy(*keys).orderBy(_bucket_order(False))
                .rowsBetween(Window.unboundedPreceding, -1))
    lasts = lasts.select(*_renamed_keys(keys),
                         F.last("_seq_last", ignorenulls=True).over(w_before).alias("_seq_prev"))
    joined = b.join(lasts, on=_key_match(keys), how="left")
    found = F.coalesce(F.col("_seq_in"), F.col("_seq_prev"))
    return joined.select(*df.columns, *[found[c].alias(prefix + c) for c in carry])
