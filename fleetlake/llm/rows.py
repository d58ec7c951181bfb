"""Keys that tie results back to the rows of a table of documents.

A row is known by its identifier and a hash of its text. Rows that repeat both
are one document for every operator and get equal results; columns beyond those
named are carried along inside a struct, so their names cannot clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    return F.struct(docs[f"`{id_col}`"].alias("id"), F.xxhash64(docs[f"`{text_col}`"].cast("string")).alias("text"))


def bodies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, body): the key of each row and its text as UTF-8 bytes, empty for null."""
    return docs.select(key(docs, id_col, text_col).alias("doc"),
                       F.coalesce(docs[f"`{text_col}`"].cast("string"), F.lit("")).cast("binary").alias("body"))


def attach(docs: DataFrame, id_col: str, text_col: str, results: DataFrame, how: str = "inner") -> DataFrame:
    """(row, results.*): every row as a struct beside the result that ``results`` holds for its key ``doc``."""
    rows = docs.select(F.struct(*[docs[f"`{c}`"].alias(c) for c in docs.columns]).alias("row"),
                       key(docs, id_col, text_col).alias("row_key"))
    return rows.join(results, F.col("row_key.id").eqNullSafe(F.col("doc.id"))
                     & (F.col("row_key.text") == F.col("doc.text")), how).drop("row_key", "doc")


def bounded_sample(rows: DataFrame, by: Column, size: int) -> DataFrame:
    """At most ``size`` rows, the same ones each time, chosen by a hash of ``by`` from all over the table.

    A share of twice the size is picked out first, so what the tasks send for the
    final choice does not grow with their number.
    """
    share, parts = min(1.0, 2 * size / max(rows.count(), 1)), 1 << 30
    draw = F.pmod(F.xxhash64(by), F.lit(parts))
    return rows.where(draw < share * parts).orderBy(draw).limit(size)
