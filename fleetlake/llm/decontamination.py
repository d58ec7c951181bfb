"""Benchmark decontamination through a positional inverted index of the corpus.

An item of a benchmark is leaked where ten of its consecutive words occur in a
document. The index stores each document as the numbers of its words at their
positions. From it come postings of the rarest words of each window, as counted over
the whole corpus. Shifted by the word's offset in the window, they are intersected
with the rest of the window. A posting is made only where a second rare word of the
same window lies within reach, so frequent words never need a list of their own.

Windows that match word by word are exact matches. Where most words of a window
lie around one of its rarest words in another order, with gaps or with some words
replaced, that is a proximity match; those are reported but do not count as
contamination. They are looked up by as many words as it takes to meet two that
were not replaced.

The benchmark is taken in blocks of bounded size, each against all documents, so
what is sent to the executors stays small whatever its size.

Defined results for odd input: null texts have no words; items without words
match nothing; items that repeat an identifier are one item; rows that repeat a
document get equal results; empty tables give empty or clean results; further
columns are untouched whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.rows import attach, bodies
from fleetlake.llm.vectors import lists
from fleetlake.session import materialize

WINDOW_WORDS = 10
NEAR_SHARE = 0.8
BLOCK_CHARS = 1 << 22
# Letters in lower case, digits and bytes beyond ASCII stay; all else parts words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_PAIR_BITS = 22
_BATCH_POSTINGS = 1 << 14
# What an index holds for words of no item, and what fills the places beyond the ends of a text.
OTHER = -1


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a text in lower case: digits, letters a to z and anything beyond ASCII."""
    return (text or b"").translate(_WORD_BYTES).split()


def _windows(items: list[tuple[object, bytes]], size: int) -> tuple[dict[bytes, int], dict[tuple[int, ...], set]]:
    """A number for each word of the items, and their distinct windows, each with the items that hold it."""
    numbers: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set] = {}
    for item_id, text in items:
        words = [numbers.setdefault(word, len(numbers)) for word in tokens(text)]
        for start in range(max(1, len(words) - size + 1) if words else 0):
            found.setdefault(tuple(words[start:start + size]), set()).add(item_id)
    return numbers, found


def positional_index(texts: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc, words): the number of the word at each position of each document, ``OTHER`` for words without one."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, found = [0], []
            for body in batch.column(1):
                words = tokens(body.as_py())
                found.append(np.fromiter(map(numbers.get, words, repeat(OTHER)), np.int32, len(words)))
                ends.append(ends[-1] + len(words))
            words = pa.array(np.concatenate(found) if found else [], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words)], ["doc", "words"])

    doc = texts.schema["doc"].dataType.simpleString()
    return texts.select("doc", "body").mapInArrow(index, f"doc {doc}, words array<int>")


def word_counts(index: DataFrame, size: int) -> np.ndarray:
    """How often each of the ``size`` numbered words occurs in the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            seen += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False) + 1, minlength=size + 1)
        used = np.flatnonzero(seen[1:])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(seen[1:][used])], ["word", "n"])

    counts = np.zeros(size, dtype=np.int64)
    for word, n in index.select("words").mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    return counts


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A slot for two words in either order; other pairs may share it."""
    low, high = np.minimum(a, b).astype(np.uint64), np.maximum(a, b).astype(np.uint64)
    return ((low * np.uint64(0x9E3779B97F4A7C15) + high) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - _PAIR_BITS)


def with_partner(words: np.ndarray, rare: np.ndarray, alone: np.ndarray, pairs: np.ndarray, reach: int) -> np.ndarray:
    """Positions of rare words that have another rare word of the same window within reach, or need none.

    ``rare`` and ``alone`` say so for each word number, ``pairs`` for the slot of each pair.
    """
    places = np.flatnonzero(rare[words])
    found = words[places]
    wanted = alone[found]
    for ahead in range(1, min(reach, len(places) - 1) + 1):
        near = np.flatnonzero(places[ahead:] - places[:-ahead] <= reach)
        if not len(near):
            break
        near = near[pairs[_pair(found[near], found[near + ahead])]]
        wanted[near] = wanted[near + ahead] = True
    return places[wanted]


def postings(index: DataFrame, words: int, rarest: list[list[int]], reach: int) -> DataFrame:
    """(doc, word, at, around) where the rarest words of a window meet; ``around`` has the words in reach.

    Only bounded tables are sent to the tasks: one flag per word and one per slot of a pair.
    """
    rare, alone = np.zeros(words + 1, dtype=bool), np.zeros(words + 1, dtype=bool)
    rare[[w for group in rarest for w in group]] = True
    alone[[group[0] for group in rarest if len(group) == 1]] = True
    both = np.array([pair for group in rarest for pair in combinations(group, 2)], dtype=np.int64).reshape(-1, 2)
    slots = np.unique(_pair(both[:, 0], both[:, 1]))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(1 << _PAIR_BITS, dtype=bool)
        pairs[slots] = True
        for batch in batches:
            ends = batch.column(1).offsets.to_numpy()
            flat, ends = batch.column(1).flatten().to_numpy(zero_copy_only=False), ends - ends[0]
            found = with_partner(flat, rare, alone, pairs, reach)
            for first in range(0, len(found), _BATCH_POSTINGS):
                at = found[first:first + _BATCH_POSTINGS]
                row = np.searchsorted(ends, at, side="right") - 1
                places = at[:, None] + np.arange(-reach, reach + 1)
                inside = (places >= ends[row][:, None]) & (places < ends[row + 1][:, None])
                around = np.where(inside, flat[np.clip(places, 0, len(flat) - 1)], OTHER).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(flat[at]), pa.array(at - ends[row], pa.int32()),
                     lists(around, pa.int32())], ["doc", "word", "at", "around"])

    doc = index.schema["doc"].dataType.simpleString()
    return index.mapInArrow(post, f"doc {doc}, word int, at int, around array<int>")


def _rarest(window: tuple[int, ...], counts: np.ndarray, near: bool) -> list[int]:
    """The rarest words of a window, two of which every match of it has; none if it can have no match.

    A proximity match may lack some words of the window. Words that no text holds are
    lacking anyway.
    """
    words = set(window)
    known = sorted((word for word in words if counts[word]), key=lambda word: (counts[word], word))
    may_lack = (int(len(words) - NEAR_SHARE * len(words)) if near else 0) - (len(words) - len(known))
    return known[:may_lack + 2] if may_lack >= 0 else []


def _block_matches(spark: SparkSession, texts: DataFrame, items: list[tuple[object, bytes]], item_type: str,
                   size: int, near: bool) -> tuple[DataFrame, DataFrame]:
    """The words per document, and the matches of one block of items (doc, start, length, item_ids, exact, near)."""
    numbers, windows = _windows(items, size)
    index = materialize(positional_index(texts, numbers), "word-index")
    counts = word_counts(index, len(numbers)) if windows else np.zeros(0)
    rows, rarest = [], []
    for window, ids in windows.items():
        if words := _rarest(window, counts, near):
            rarest.append(words)
            # Of two words that a match has, one is not the last of these.
            rows += [(word, window.index(word), list(window), list(ids)) for word in words[:-1] or words]
    queries = spark.createDataFrame(rows, f"word int, offset int, words array<int>, item_ids array<{item_type}>")
    found = materialize(postings(index, len(numbers), rarest, size - 1), "postings")
    joined = found.join(queries, "word").select(
        "doc", (F.col("at") - F.col("offset")).alias("start"), F.size("words").alias("length"), "item_ids",
        (F.slice("around", size - F.col("offset"), F.size("words")) == F.col("words")).alias("exact"),
        (F.size(F.array_intersect("around", "words")) >= NEAR_SHARE * F.size(F.array_distinct("words"))).alias("near"))
    return index.select("doc", F.size("words").cast("long").alias("n_words")), joined.where("exact or near")


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text", size: int = WINDOW_WORDS,
          near: bool = True) -> DataFrame:
    """(doc, n_words, n_hit, item_ids, near_ids) for every document.

    ``n_hit`` counts the words inside exact matches, ``item_ids`` lists the items
    matched exactly and ``near_ids`` those matched by proximity only. Without
    ``near`` the search is cheaper and ``near_ids`` is incomplete.
    """
    spark, texts = docs.sparkSession, bodies(docs, id_col, text_col)
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").cast("binary").alias("t"))
    item_type = items.schema["item"].dataType.simpleString()
    blocks = 1 + (items.agg(F.sum(F.length("t"))).first()[0] or 0) // BLOCK_CHARS
    sizes, matches = None, None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("t"), F.lit(blocks)) == block).where("t is not null")
        rows = [(row.item, bytes(row.t)) for row in part.toLocalIterator()]
        index, found = _block_matches(spark, texts, rows, item_type, size, near)
        sizes, matches = sizes or index, found if matches is None else matches.union(found)
    per_doc = matches.groupBy("doc").agg(
        F.collect_set(F.when(F.col("exact"), F.struct("start", "length"))).alias("hits"),
        F.array_distinct(F.flatten(F.collect_set(F.when(F.col("exact"), F.col("item_ids"))))).alias("item_ids"),
        F.array_distinct(F.flatten(F.collect_set(F.when(F.col("near"), F.col("item_ids"))))).alias("near_ids"))
    positions = F.array_distinct(F.flatten(F.transform(
        "hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))))
    none = F.array().cast(f"array<{item_type}>")
    hits = per_doc.select("doc", F.size(positions).cast("long").alias("n_hit"), "item_ids",
                          F.array_except("near_ids", "item_ids").alias("near_ids"))
    return sizes.join(hits, "doc", "left").select(
        "doc", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"),
        F.coalesce("near_ids", none).alias("near_ids"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  size: int = WINDOW_WORDS) -> DataFrame:
    """The documents, with all their columns, that hold no window of a benchmark item."""
    clean = leaks(docs, benchmark, id_col, text_col, size=size, near=False).where(
        "n_hit = 0").select("doc").dropDuplicates(["doc"])
    return attach(docs, id_col, text_col, clean).select("row.*")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its words inside benchmark passages and a digest of the items leaked."""
    found = leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    names = F.array_join(F.sort_array(F.transform("item_ids", lambda x: x.cast("string"))), ",")
    return found.select(F.col("doc.id").alias("doc_id"), "n_words", "n_hit", F.size("item_ids").cast("long")
                        .alias("n_items"), F.sha2(names.cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_ids").cast("long").alias("n_near"))
