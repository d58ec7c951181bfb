"""Idempotent micro-batch sinks.

``foreachBatch`` may run a micro-batch again after a failure. Each batch is
therefore written to its own folder in overwrite mode: a retry replaces what an
interrupted attempt left, and the offsets in the checkpoint decide which batches
exist. Append tables name the folder by stream and batch, as several streams, or
one that starts over with a new checkpoint, may fill one table and each counts
its batches from zero. Reads drop those columns.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from concurrent.futures import Future

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

TABLE_VERSIONS = 4


def _batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch={batch_id}"


def append_once(rows: DataFrame, table: str, load: str, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> None:
    """Append a batch load to ``table``, beside what streams and other loads
    wrote. A load that runs again under the same name replaces its own rows."""
    (rows.write.format(fmt).options(**(options or {})).mode("overwrite")
     .save(_batch_path(f"{table.rstrip('/')}/stream={load}", 0)))


def start_appending(stream: DataFrame, table: str, checkpoint: str, schema: StructType | str,
                    write: Callable[[DataFrame, int, str], None], available_now: bool = False,
                    query_name: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Call ``write(batch, batch_id, folder)`` for every micro-batch, with the
    batch's own folder of the append table ``table``.

    The table exists from the start with ``schema``, so that it can be read
    before the first row.
    """
    (stream.sparkSession.createDataFrame([], schema).write.format(fmt).mode("ignore")
     .save(_batch_path(f"{table.rstrip('/')}/stream=none", 0)))
    started: Future[StreamingQuery] = Future()

    def write_to_folder(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id, _batch_path(f"{table.rstrip('/')}/stream={started.result().id}", batch_id))

    writer = stream.writeStream.foreachBatch(write_to_folder).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    started.set_result(query)
    return query


def append_each_batch(stream: DataFrame, table: str, checkpoint: str,
                      report: Callable[[int, int], None] | None = None,
                      available_now: bool = False, query_name: str | None = None, fmt: str = "parquet",
                      options: dict[str, str] | None = None) -> StreamingQuery:
    """Append every non-empty micro-batch of ``stream`` to ``table``.

    ``report(batch_id, rows)`` is called with the rows written per batch.
    ``fmt`` names a file format that keeps column types (parquet, ORC, Avro) and
    ``options`` its write options.
    """
    def write(batch: DataFrame, batch_id: int, folder: str) -> None:
        batch = batch.persist()
        try:
            rows = batch.count()
            if rows:
                batch.write.format(fmt).options(**(options or {})).mode("overwrite").save(folder)
            if report is not None:
                report(batch_id, rows)
        finally:
            batch.unpersist()

    return start_appending(stream, table, checkpoint, stream.schema, write, available_now, query_name, fmt)


def read_appended(spark: SparkSession, table: str, columns: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Rows of an append table (every batch folder), without the batch column."""
    return spark.read.format(fmt).load(table).select(*columns)


def start_writing(stream: DataFrame, checkpoint: str, output_mode: str, available_now: bool,
                  write: Callable[[DataFrame, int, str], None]) -> StreamingQuery:
    """Call ``write(batch, batch_id, stream_id)`` for every micro-batch."""
    started: Future[StreamingQuery] = Future()
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write(batch, batch_id, started.result().id)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    started.set_result(query)
    return query


def upsert_each_batch(stream: DataFrame, table: str, checkpoint: str, output_mode: str = "update",
                      available_now: bool = False, keys: Sequence[str] = (), news: str | None = None) -> StreamingQuery:
    """Log the changed rows of each micro-batch; readers keep the newest
    version of each key (see :func:`read_upserted`). Writes touch only the
    rows that changed, never the whole table.

    Folders are named by stream and batch, so a stream that starts over with a new
    checkpoint adds newer versions beside the old ones.

    The append table ``news``, if given, gets each of the ``keys`` once: the row
    with which it first came into the table. The last of ``keys`` is a time; files
    that hold only earlier ones are skipped when looking for known keys.
    """
    def write(batch: DataFrame, batch_id: int, stream_id: str) -> None:
        folder = _batch_path(f"{table.rstrip('/')}/stream={stream_id}", batch_id)
        batch.withColumn("written_at", F.lit(time.time_ns())).write.mode("overwrite").parquet(folder)
        if news:
            spark = batch.sparkSession
            fresh = spark.read.parquet(folder).drop("written_at")
            since = fresh.agg(F.min(keys[-1])).first()[0]
            others = (F.col("stream") != stream_id) | (F.col("batch") < batch_id)
            known = spark.read.parquet(table).where(others & (F.col(keys[-1]) >= F.lit(since))).select(*keys)
            (fresh.join(known, list(keys), "left_anti").write.mode("overwrite")
             .parquet(_batch_path(f"{news.rstrip('/')}/stream={stream_id}", batch_id)))

    return start_writing(stream, checkpoint, output_mode, available_now, write)


def read_upserted(spark: SparkSession, table: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The current table: per key, the row written last."""
    log = spark.read.parquet(table)
    rest = [c for c in columns if c not in keys]
    latest = F.max_by(F.struct(*rest), F.col("written_at"))
    return (log.groupBy(*keys).agg(latest.alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*columns))


def _newest_version(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """Number and folder of the newest version that was written to its end."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/version=*/_SUCCESS")
    found = hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(hadoop)
    ended = [(f.getModificationTime(), f.getPath().getParent()) for f in found or []]
    if not ended:
        return None
    folder = max(ended, key=lambda x: x[0])[1]
    return int(folder.getName().split("=")[1]), folder.toString()


def merge_each_batch(stream: DataFrame, table: str, checkpoint: str, keys: Sequence[str], order: Column,
                     available_now: bool = False) -> StreamingQuery:
    """Keep one row per key in ``table``: that with the greatest ``order``.

    Each micro-batch merges its rows with the newest version of the table into the
    next one. Versions take turns in a few folders, so the stored size follows the
    keys, not the messages, and readers see a whole version (:func:`read_merged`).
    As the greatest row wins, batches may run again, arrive in any order or come
    from a stream that starts over with a new checkpoint. One stream writes a table.
    """
    def write(batch: DataFrame, batch_id: int, stream_id: str) -> None:
        newest = _newest_version(batch.sparkSession, table)
        number, rows = 0, batch
        if newest:
            number, rows = (newest[0] + 1) % TABLE_VERSIONS, batch.unionByName(
                batch.sparkSession.read.schema(batch.schema).parquet(newest[1]))
        merged = rows.groupBy(*keys).agg(F.max_by(F.struct(*batch.columns), order).alias("r")).select("r.*")
        merged.write.mode("overwrite").parquet(f"{table.rstrip('/')}/version={number}")

    return start_writing(stream, checkpoint, "append", available_now, write)


def read_merged(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """The newest whole version of a merged table; empty before the first one.

    A version stays in place while the next ``TABLE_VERSIONS - 1`` batches are written;
    a reader that takes longer copies it first.
    """
    newest = _newest_version(spark, table)
    return spark.read.schema(schema).parquet(newest[1]) if newest else spark.createDataFrame([], schema)
