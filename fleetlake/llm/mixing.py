"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a word budget. A source whose budget exceeds its size is taken
in whole epochs first; the fraction left over is sampled: each document draws an
exponential key divided by its quality weight (Efraimidis and Spirakis), the
smallest keys win, and sizes are summed in key order until the budget is met. The
document on the edge is taken in part, so a source meets its budget to the word.

Keys come from a hash of the document, so reruns agree. Sizes are summed over
slices of the key range first; only the slice in which a budget ends is sorted, so
no source is ever ordered as a whole and its largest slice stays small.

Defined results for odd input: null texts have size zero; a null source is a
source of its own and comes last; documents of equal key are ordered by their
identifier and text; rows that repeat a document are drawn alike; an empty table
gives an empty mix; further columns are untouched whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.rows import attach, key
from fleetlake.llm.words import words
from fleetlake.session import materialize

MAX_REPEATS = 3
SLICE_DOCS = 2000
WEIGHT_CYCLE = (1, 2, 3)
SCALE = 1 << 40


def share_out(sizes: dict[str | None, int], weights: dict[str | None, float],
              max_repeats: float = MAX_REPEATS) -> dict[str | None, float]:
    """Word targets that add up to all sizes: by weight, none above ``max_repeats`` times its source.

    What a full source cannot take is shared by weight among the others, again
    and again until no target is above its limit.
    """
    left, open_sources, targets = float(sum(sizes.values())), set(sizes), {}
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / total > max_repeats * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / total for s in open_sources}
        for source in full:
            targets[source] = float(max_repeats * sizes[source])
            left -= targets[source]
        open_sources -= full
    return targets


def cycle_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, repeating, over the sources in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: float(WEIGHT_CYCLE[i % len(WEIGHT_CYCLE)]) for i, s in enumerate(ordered)}


def quality(text: Column) -> Column:
    """A plain quality weight from 0.1 to 1: the share of letters among all characters."""
    others = F.length(F.regexp_replace(text, "\\p{L}+", ""))
    return F.greatest(F.lit(0.1), 1 - F.coalesce(F.try_divide(others, F.length(text)), F.lit(1)))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: dict[str | None, float] | None = None, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(doc, source, size, source_size, target, epochs, part, taken) for every document.

    ``taken`` is ``epochs`` times the size plus ``part``, the words taken of one
    further copy. Totals per source, a row each, are shared out on the driver.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = materialize(docs.select(
        key(docs, id_col, text_col).alias("doc"), F.col(source_col).cast("string").alias("source"),
        F.col(text_col).cast("string").alias("text")).select(
        "doc", "source", F.size(words(F.col("text"))).cast("long").alias("size"), quality(text).alias("quality")), "mix")
    spark = docs.sparkSession
    totals = {r.source: (r.n, r.size) for r in sized.groupBy("source").agg(
        F.count("*").alias("n"), F.sum("size").alias("size")).collect()}
    sizes = {s: size for s, (_, size) in totals.items()}
    targets = share_out(sizes, weights or cycle_weights(list(sizes)), max_repeats)
    plan = []
    for source, size in sizes.items():
        epochs = int(targets[source] // size) if size else 0
        plan.append((source, size, targets[source], epochs, round(targets[source] - epochs * size),
                     1 + totals[source][0] // SLICE_DOCS))
    plans = spark.createDataFrame(
        plan, "source string, source_size long, target double, epochs long, budget long, slices long")

    chance = (F.pmod(F.xxhash64("doc"), F.lit(SCALE)) + 0.5) / SCALE
    keyed = sized.join(plans, sized["source"].eqNullSafe(plans["source"])).drop(plans["source"]).withColumn(
        "draw", -F.log(chance) / F.col("quality")).withColumn(
        "slice", F.floor((1 - F.exp(-F.col("draw"))) * F.col("slices")))
    slices = keyed.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words")
    starts = slices.withColumn("before", before).select("source", "slice", "before", (
        (F.col("before") < F.col("budget")) & (F.col("before") + F.col("words") > F.col("budget"))).alias("edge"))
    placed = keyed.alias("k").join(starts.alias("s"), F.col("k.source").eqNullSafe(F.col("s.source"))
                                   & (F.col("k.slice") == F.col("s.slice"))).select("k.*", "before", "edge")
    inside = placed.where("edge").withColumn("before", F.col("before") + F.sum("size").over(
        Window.partitionBy("source").orderBy("draw", "doc").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    part = F.least("size", F.greatest(F.lit(0), F.col("budget") - F.col("before")))
    return placed.where("not edge").unionByName(inside).withColumn("part", part).select(
        "doc", "source", "size", "source_size", "target", "epochs", "part",
        (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: dict[str | None, float] | None = None, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents of the mix with all their columns, ``mix_epochs`` whole copies and ``mix_part`` words of one more."""
    taken = mix(docs, id_col, text_col, source_col, weights, max_repeats).where("taken > 0").select(
        "doc", F.col("epochs").alias("mix_epochs"), F.col("part").alias("mix_part")).dropDuplicates(["doc"])
    names = [c for c in docs.columns if c not in ("mix_epochs", "mix_part")]
    return attach(docs, id_col, text_col, taken).select(*[F.col("row")[c].alias(c) for c in names],
                                                        "mix_epochs", "mix_part")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its source's word target and the words the mix takes of it."""
    return mix(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        F.col("doc.id").alias("doc_id"), "source", "size", "source_size", "target", "taken")
