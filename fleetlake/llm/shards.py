"""Shuffled training shards by a two-pass external shuffle.

The first pass scatters the rows uniformly into buckets that fit in memory, by a
seeded hash of identifier and text. The second puts the rows of each bucket into
random order by a Fisher-Yates shuffle and writes them. The buckets one after the
other are the shuffled table; shards are equal cuts of it, so the numbers of rows in
any two differ by one at most.

Rows move between machines once, and no task holds more than one bucket. The order
depends on the rows, the seed and the number of buckets, not on how the input is
split into files or which machines are lost on the way.

Defined results for odd input: null and empty texts are rows like any other; an
identifier and text that repeat very often are spread over all buckets as well; with
fewer rows than shards some shards are empty; an empty table gives an empty result;
all columns are carried in ``row``, so their names cannot clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.rows import key
from fleetlake.session import materialize

SHARDS = 16
SEED = 12
BUCKET_BYTES = 64 << 20
MANY_COPIES = 1000


def text_bytes(text: Column) -> Column:
    """Size of a text in UTF-8, with the line end that parts it from the next."""
    return F.coalesce(F.octet_length(text.cast("string")), F.lit(0)).cast("long") + 1


def _salted(rows: DataFrame) -> DataFrame:
    """Rows with a ``salt`` that tells copies apart where one row is repeated very often, else 0."""
    often = materialize(rows.groupBy("doc").count().where(F.col("count") >= MANY_COPIES).select("doc"), "often")
    plain = rows.withColumn("salt", F.lit(0).cast("long"))
    if often.isEmpty():
        return plain
    # Written once, so that a repeated task finds the same salts.
    copies = materialize(rows.join(often, "doc").withColumn("salt", F.monotonically_increasing_id()), "often")
    return plain.join(often, "doc", "left_anti").unionByName(copies)


def shuffled(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS, seed: int = SEED,
             bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(row, shard, slot) for every row, slots counting from 0 in each shard's random order.

    ``bucket_bytes`` is the text that one task shuffles in memory.
    """
    size = docs.agg(F.sum(text_bytes(docs[f"`{text_col}`"]))).first()[0] or 0
    buckets = 1 + size // bucket_bytes
    rows = docs.select(key(docs, id_col, text_col).alias("doc"),
                       F.struct(*[docs[f"`{c}`"].alias(c) for c in docs.columns]).alias("row"))
    drawn = _salted(rows).select("row", F.xxhash64("doc", "salt", F.lit(seed)).alias("draw"))
    scattered = drawn.withColumn("bucket", F.pmod("draw", F.lit(buckets)).cast("int")).repartitionById(
        buckets, "bucket").sortWithinPartitions("bucket", "draw")
    mixed = materialize(scattered.groupBy("bucket").agg(F.shuffle(F.collect_list("row"), seed).alias("rows")).select(
        "bucket", F.posexplode("rows").alias("at", "row")), "shuffled")
    return _cut(mixed, shards)


def _cut(mixed: DataFrame, shards: int) -> DataFrame:
    """Number the rows of all buckets in one sequence and cut it into equal shards."""
    counts = mixed.groupBy("bucket").agg(F.count("*").alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    total = mixed.count()
    # One row for each bucket's worth of text, so a broadcast spares the texts a second shuffle.
    numbered = mixed.join(F.broadcast(starts), "bucket").select("row", (F.col("start") + F.col("at")).alias("place"))
    return numbered.select("row", "place", F.expr(f"place * {shards} div {max(total, 1)}").cast("int").alias("shard")).select(
        "row", "shard", (F.col("place") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")).alias("slot"))


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS,
                 seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write the documents, each with its ``slot``, as one folder of parquet files per shard."""
    shuffled(docs, id_col, text_col, shards, seed, bucket_bytes).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document, with size and checksum of its text."""
    text = F.col("row.text")
    return shuffled(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "row.doc_id", text_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
