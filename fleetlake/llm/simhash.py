"""Near duplicates by SimHash: fingerprints that differ in few bits are linked.

Pairs are found through anchor points. A fingerprint is seen as two halves; if
two fingerprints differ in at most d bits, one pair of halves differs in at most
d // 2. The words of a Hamming code over 31 bits are the anchors of a half: each
half lies within one bit of exactly one of them (the covering radius). A
fingerprint that is copied to every anchor within covering radius plus d // 2
meets, at the other's own anchor, every fingerprint it can be linked to.

Work follows distinct fingerprints, so thousands of copies cost as much as one,
and links within a group are walked, never listed as all its pairs.

Defined results for odd input: a text without words has fingerprint zero and is
linked like any other; null counts as empty; rows that repeat a document get its
result; an empty table gives an empty result; further columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.rows import attach, key
from fleetlake.operators.components import connected_components
from fleetlake.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
CODE_BITS = 31
_BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: each bit is the strict majority among the hashes of its word shingles."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    shingle = min(shingle, len(tokens))
    ones, total = np.zeros(64, dtype=np.int64), len(tokens) - shingle + 1
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    for start in range(0, total, _BLOCK):
        part = tokens[start:start + _BLOCK + shingle - 1]
        hashes = np.fromiter(map(digest, map(b" ".join, zip(*(part[i:] for i in range(shingle))))), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print) for every row, the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "print"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, print long")


def _flips(weight: int) -> list[list[int]]:
    """For each syndrome, the changes of at most ``weight`` bits that turn a half with it into an anchor."""
    found: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for k in range(weight + 1):
        for bits in combinations(range(1, CODE_BITS + 1), k):
            syndrome = 0
            for j in bits:
                syndrome ^= j
            found[syndrome].append(sum(1 << (j - 1) for j in bits))
    return found


def _near_anchors(half: Column, weight: int) -> Column:
    """All anchors within ``weight`` bits of a 31-bit value, as an array."""
    syndrome = sum(((F.bit_count(half.bitwiseAND(F.lit(sum(1 << (j - 1) for j in range(1, CODE_BITS + 1) if j >> k & 1))))
                     % 2) * (1 << k) for k in range(5)), F.lit(0))
    table = F.array(*[F.array(*[F.lit(x).cast("long") for x in flips]) for flips in _flips(weight)])
    return F.transform(F.get(table, syndrome.cast("int")), lambda flip: half.bitwiseXOR(flip))


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) for distinct fingerprints of column ``print`` that differ in at most ``max_bits`` bits."""
    mask = (1 << CODE_BITS) - 1
    halves = F.explode(F.array(*[F.struct(F.lit(k).alias("side"), F.shiftrightunsigned("print", 32 * k).bitwiseAND(
        F.lit(mask)).alias("half")) for k in (0, 1)]))
    split = prints.select("print", halves.alias("h")).select("print", "h.side", "h.half")
    at = lambda weight, name: split.select(F.col("print").alias(name), F.explode(F.transform(
        _near_anchors(F.col("half"), weight), lambda anchor: anchor * 2 + F.col("side"))).alias("anchor"))
    # Spark takes the copies to be as small as the fingerprints they come from and would broadcast them all.
    return (at(1, "a").join(at(1 + max_bits // 2, "b").hint("merge"), "anchor")
            .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, component_id) per row; the component is named by its smallest doc_id."""
    prints = materialize(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = connected_components(linked_fingerprints(distinct, max_bits))
    # There can be as many fingerprints as documents, so the joins shuffle them and never gather them on the driver.
    grouped = distinct.join(roots.hint("merge"), distinct["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    grouped = materialize(grouped, "fingerprints")
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(names.hint("merge"), "root").select("print", "component_id")
    return prints.join(named.hint("merge"), "print").select("doc_id", "print", "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: the document that names the group.

    Only rows that repeat a document, identifier and text, are compared with each other.
    """
    doc = key(docs, id_col, text_col)
    named = docs.select(F.struct(doc["id"].isNull().alias("unnamed"), doc["id"].alias("id"), doc["text"].alias("text"))
                        .alias("doc"), docs[f"`{text_col}`"].alias("text"))
    found = materialize(near_duplicates(named, "doc", "text", shingle, max_bits).where("doc_id = component_id")
                        .groupBy(F.col("doc_id").alias("doc")).agg(F.count("*").alias("copies")), "fingerprints")
    repeated = found.where("copies > 1").select("doc", F.col("doc").alias("kept"))
    single = attach(docs, id_col, text_col, found.where("copies = 1").select("doc")).select("row.*")
    if repeated.isEmpty():
        return single
    return single.union(attach(docs, id_col, text_col, repeated).dropDuplicates(["kept"]).select("row.*"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
