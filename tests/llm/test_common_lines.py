"""Which lines count as page furniture, on made-up hosts and with the default limits."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetlake.llm import line_rules

SCHEMA = "doc_id long, text string, source string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


def test_long_shared_text_counts_once_per_document(spark):
    rng = random.Random(11)
    frame = "\n".join(prose(rng, 100) for _ in range(3))
    rows = [(i, f"{frame}\n{prose(rng, 100)}" if i < 100 else prose(rng, 100), "h") for i in range(400)]
    kept = {r.doc_id for r in line_rules.clean(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == set(range(100, 400))


def test_edited_copies_keep_their_lines(spark):
    rng = random.Random(12)
    article = [prose(rng, 60).split() for _ in range(5)]
    rows = [(i, prose(rng, 100), "h") for i in range(300)]
    for i in range(300, 700):
        lines = [list(line) for line in article]
        lines[rng.randrange(5)][rng.randrange(60)] = f"edit{i}"
        rows.append((i, "\n".join(map(" ".join, lines)), "h"))
    kept = {r.doc_id: r.text for r in line_rules.clean(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {i: text for i, text, _ in rows}


def test_furniture_of_small_and_of_parts_of_large_hosts(spark):
    rng, banner = random.Random(13), "all about our shop"
    small = [(-i, f"{banner}\n{prose(rng, 80)}", f"small{i % 2}") for i in range(1, 34)] + [
        (-100 - i, f"{banner}\n{prose(rng, 80)}", "tiny") for i in range(3)]
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(8)), lambda k: F.hash("id", k).cast("string")), " ")
    large = spark.range(25_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 1100, F.concat(
        F.lit(banner + "\n"), words)).when(F.col("id") < 2000, F.concat(F.lit("a rarer line\n"), words)).otherwise(
        words).alias("text"), F.lit("large").alias("source"))
    found = line_rules.judge(spark.createDataFrame(small, SCHEMA).union(large)).where("removed_chars > 0")
    assert {(r.doc.id, r.removed_chars) for r in found.collect()} == {
        (i, len(banner)) for i in [*(row[0] for row in small), *range(1100)]}
