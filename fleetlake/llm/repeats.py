"""Removal of long passages that occur more than once, exact to the byte.

Every 400-byte string that also starts anywhere else in the corpus is removed.
Finding them is suffix sorting cut down to what equality of 400 bytes needs:

1. Sample. A difference cover is a set of positions such that any two equal
   strings hold a sampled position at the same offset. The cover used here is
   drawn from the text itself: of the 100-byte strings inside each window the
   one with the smallest hash is sampled, so equal windows sample alike.
   About one suffix in 150 is left to handle.
2. Name. Sampled strings get names (hashes) and are brought together by them.
   One that occurs once settles all windows that share it: they are unique.
3. Name again, longer. The stretch of text covered by the windows of a sample
   gets a name too. Where all stretches of a sample agree, all are repeated.
4. Merge the rest. Only where a repeat begins or ends do stretches disagree. Each
   distinct one is taken apart into groups of neighbouring windows, which are
   settled in the same way: by what the windows of a group have in common and by
   all that they cover. The windows of the few groups left are named one by one,
   and equal names are equal windows.

Steps 1 to 3 move a few bytes per kilobyte of text, and thousands of copies of a
passage are compared once. Matches never cross documents.

Defined results for odd input: null counts as empty; texts under 400 bytes lose
nothing; rows with the same identifier are one document each if their texts
differ, and copies of each other if not; an empty table gives an empty result;
further columns are untouched whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.rows import bodies, key
from fleetlake.session import materialize

WINDOW = 400
GRAM = 100
GROUPS = 10
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = 22


def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    size = _BLOCK + WINDOW * 4
    powers = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        powers.append(np.multiply.accumulate(steps))
    return powers[0], powers[1]


def _samples(data: np.ndarray, window: int, gram: int, powers: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each window start, the sampled position and hash bits of its smallest gram (the leftmost if tied)."""
    up, down = powers
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    keys = (sums[gram:] - sums[:-gram]) * down[:len(data) - gram + 1]
    keys ^= keys >> np.uint64(31)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(29)
    keys &= np.uint64((1 << 64) - (1 << _POSITION_BITS))
    keys |= np.arange(len(keys), dtype=np.uint64)
    width = window - gram + 1
    padded = np.full(-(-len(keys) // width) * width, np.uint64(2**64 - 1))
    padded[:len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(keys) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _name(text: bytes, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text, seed) - (1 << 63)


def stretches(text: bytes, window: int, gram: int,
              powers: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[int, int, int, int, int]]:
    """(first, last, at, sample, name): runs of window starts that share a sample.

    ``at`` is the position sampled, ``sample`` its name, and ``name`` that of all
    the text which the windows of the run cover.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    for start in range(0, len(text) - window + 1, _BLOCK):
        samples = _samples(data[start:start + _BLOCK + window - 1], window, gram, powers)
        cuts = np.flatnonzero(samples[1:] != samples[:-1]) + 1
        firsts = np.concatenate(([0], cuts))
        lasts = np.concatenate((cuts, [len(samples)])) - 1
        found = samples[firsts]
        at = (found & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64) + start
        names = (found >> np.uint64(_POSITION_BITS)).astype(np.int64)
        for first, last, *sample in zip((firsts + start).tolist(), (lasts + start).tolist(), at.tolist(), names.tolist()):
            yield first, last, *sample, _name(text[first:last + window])


def groups(first: int, last: int, at: int, window: int, gram: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(number, begin, end, low, high): windows low to high have bytes begin to end in common.

    Windows of a stretch are grouped by how far before the sample they start, so
    equal windows of two stretches fall into groups of the same number.
    """
    step = -(-(window - gram + 1) // GROUPS)
    for number in range((at - last) // step, (at - first) // step + 1):
        yield (number, at - number * step, at - (number + 1) * step + 1 + window,
               max(first, at - (number + 1) * step + 1), min(last, at - number * step))


def _settled(rows: DataFrame, common: str, whole: str, one: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose windows are all repeated, and what must be looked at more closely.

    Rows that share ``common`` may hold equal windows; rows that share ``whole`` as
    well do so throughout. Of those that share only the first, the second result
    has one for each distinct ``whole``: its columns ``one`` and whether it is alone.
    """
    shared = materialize(rows.groupBy(common).agg(F.count("*").alias("n"), (F.min(whole) != F.max(whole)).alias("mixed"))
                         .where("n > 1").drop("n"), "repeats")
    tied = materialize(rows.join(shared, common), "repeats")
    distinct = materialize(tied.where("mixed").groupBy(common, whole).agg(
        F.count("*").alias("n"), F.min(F.struct(*one)).alias("one")), "repeats")
    settled = tied.where("not mixed").drop("mixed").unionByName(tied.where("mixed").drop("mixed").join(
        distinct.where("n > 1").select(common, whole), [common, whole]))
    return settled, distinct.select("one.*", (F.col("n") == 1).alias("alone"))


def _tag(*columns: Column | str) -> Column:
    """A 128-bit hash: among any number of documents no two get the same one."""
    return F.concat(*[F.unhex(F.lpad(F.hex(F.xxhash64(F.lit(seed), *columns)), 16, "0")) for seed in (1, 2)])


def _rows(values: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*values) if values else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def repeated_starts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """(text_key, spans): per document the ranges [first, last] of starts of repeated windows."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _powers()
        for batch in batches:
            yield _rows([(doc, *stretch) for doc, body in zip(batch.column(0).to_pylist(), batch.column(1))
                         for stretch in stretches(body.as_py(), window, gram, powers)],
                        ["text_key", "first", "last", "at", "sample", "name"],
                        [pa.binary(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()])

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rows([(doc, part["first"], part["last"], part["at"], part["alone"],
                          body[part["first"]:part["last"] + window])
                         for doc, text, parts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2))
                         for body in [text.as_py()] for part in parts.as_py()],
                        ["text_key", "first", "last", "at", "alone", "body"],
                        [pa.binary(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()])

    def name_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rows([(part, number, low, high, _name(body[begin - first:end - first], number),
                          _name(body[low - first:high - first + window], number))
                         for part, first, last, at, body in zip(*(column.to_pylist() for column in batch.columns))
                         for number, begin, end, low, high in groups(first, last, at, window, gram)],
                        ["part", "number", "low", "high", "common", "whole"],
                        [pa.binary(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()])

    def name_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rows([(part, run["alone"], start, xxhash.xxh3_128_digest(body[start - first:start - first + window]))
                         for part, first, body, runs in zip(*(column.to_pylist() for column in batch.columns))
                         for run in runs for start in range(run["low"], run["high"] + 1)],
                        ["part", "alone", "start", "name"], [pa.binary(), pa.bool_(), pa.int32(), pa.binary()])

    texts = bodies(docs, id_col, text_col).where(F.length("body") >= window).select(
        _tag("doc").alias("text_key"), "body")
    found = materialize(texts.mapInArrow(
        sample, "text_key binary, first int, last int, at int, sample long, name long"), "repeats")
    repeated, rest = _settled(found, "sample", "name", ["text_key", "first", "last", "at"])
    wanted = rest.groupBy("text_key").agg(F.collect_list(F.struct("first", "last", "at", "alone")).alias("parts"))
    parts = materialize(texts.join(wanted, "text_key").select("text_key", "body", "parts").mapInArrow(
        cut_out, "text_key binary, first int, last int, at int, alone boolean, body binary")
        .withColumn("part", _tag("text_key", "first")), "repeats")
    grouped = parts.select("part", "first", "last", "at", "body").mapInArrow(
        name_groups, "part binary, number int, low int, high int, common long, whole long")
    tied, open_groups = _settled(materialize(grouped, "repeats"), "common", "whole", ["part", "low", "high"])
    named = materialize(parts.select("part", "first", "body").join(open_groups.groupBy("part").agg(
        F.collect_list(F.struct("low", "high", "alone")).alias("runs")), "part").select(
        "part", "first", "body", "runs").mapInArrow(
        name_windows, "part binary, alone boolean, start int, name binary"), "repeats")
    equal = named.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    single = named.where("alone").join(equal, "name").select("part", F.col("start").alias("first"),
                                                             F.col("start").alias("last"))
    partly = tied.select("part", F.col("low").alias("first"), F.col("high").alias("last")).union(single).join(
        parts.where("alone").select("part", "text_key"), "part")
    return repeated.select("text_key", "first", "last").union(partly.select("text_key", "first", "last")).groupBy(
        "text_key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def covered(spans: list[dict] | None, window: int) -> list[tuple[int, int]]:
    """Byte ranges [begin, end) covered by windows that start in the spans, merged and in order."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in spans or ()):
        if merged and first <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], last + window)
        else:
            merged.append((first, last + window))
    return merged


def _cut(docs: DataFrame, id_col: str, text_col: str, window: int, gram: int, schema: str,
         describe: Callable[[bytes, list[tuple[int, int]], bytes], tuple]) -> DataFrame:
    """One row per document: its identifier and what ``describe`` says of (text, removed ranges, what is left)."""
    spans = repeated_starts(docs, id_col, text_col, window, gram)
    joined = bodies(docs, id_col, text_col).withColumn("text_key", _tag("doc")).join(spans, "text_key", "left")
    out = f"doc {joined.schema['doc'].dataType.simpleString()}, {schema}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body, found in zip(batch.column(1), batch.column(2)):
                text, gone = body.as_py(), covered(found.as_py(), window)
                edges = [0, *(x for span in gone for x in span), len(text)]
                rows.append(describe(text, gone, b"".join(
                    text[a:b] for a, b in zip(edges[::2], edges[1::2])) if gone else text))
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc", *names])

    names = [part.split()[0] for part in schema.split(", ")]
    return joined.select("doc", "body", "spans").mapInArrow(run, out)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """All documents and columns, repeated passages cut from the text.

    A character of which only some bytes are removed goes as a whole. ``gram`` is the
    length of the strings that are sampled, about a quarter of ``window``.
    """
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept = []
        for body, found in zip(texts, spans):
            text, gone = body.as_py(), covered(found.as_py(), window)
            edges = [0, *(x for span in gone for x in span), len(text or b"")]
            kept.append(text and b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])).decode("utf-8", "ignore"))
        return pa.array(kept, pa.string())

    rows = docs.select(F.struct(*[docs[f"`{c}`"].alias(c) for c in docs.columns]).alias("row"),
                       _tag(key(docs, id_col, text_col)).alias("text_key"))
    found = rows.join(repeated_starts(docs, id_col, text_col, window, gram), "text_key", "left")
    repeated, text = F.col("spans").isNotNull(), F.col("row")[text_col].cast("string")
    # Only texts with something to cut are sent to Python.
    left = F.when(repeated, cut(F.when(repeated, text.cast("binary")), "spans")).otherwise(text)
    return found.select(*[(left if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated passages takes from every document, with a digest of the bytes left."""
    return _cut(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text", WINDOW, GRAM,
                "n_bytes long, n_removed long, n_spans long, kept_sha256 string",
                lambda text, gone, kept: (len(text), len(text) - len(kept), len(gone),
                                          hashlib.sha256(kept).hexdigest())).select("doc.id", "*").drop(
        "doc").withColumnRenamed("id", "doc_id")
