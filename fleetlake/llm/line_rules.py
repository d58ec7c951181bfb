"""Quality rules: page furniture found by how many documents share a line.

A line that many documents of one host carry (a banner, a disclaimer, a list of
links) says nothing about any of them. Lines are normalised and hashed, the
distinct documents per host and line are counted, lines above the limits are
removed, and a document that loses most of its text that way is rejected.
Copies and edited copies of one document count once, so a document that was
republished a thousand times keeps its own lines. Documents that carry a common
line are told apart by the part of their text that the fewest others share, not
by the furniture itself; only the rarest eighth is passed over, as edits make
such text.

Everything here is built from DataFrame functions and stays in the JVM.

Defined results for odd input: a null text has no words and fails the base
rules; a null host is a host of its own; rows that repeat a document get equal
results; an empty table gives an empty result; further columns are untouched
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.rows import attach, key
from fleetlake.llm.words import SPACES, words
from fleetlake.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_LINE_DOCS = 50
MAX_LINE_SHARE = 0.05
# A line on over a fifth of a small host's documents, or on over 1000 of a large one's, is furniture too.
SMALL_HOST_SHARE = 0.2
MAX_LINE_DOCS = 1000
MAX_REMOVED_SHARE = 0.5
# Three-word windows that stand for a text, and the share of them that edits may have made.
SKETCH_WINDOWS = 64
EDITED_SHARE = 0.125

# Repeated windows of a text up to which looking a hash up in their list beats sorting its positions.
FEW_REPEATS = 32
NOT_SYMBOLS = "[^#*$%&|<>]+"
UNEVEN_SPACE = "[\\x20\\x09-\\x0D]{2,}|[\\x09-\\x0D]"


def _repeated_at(windows: str, repeats: str) -> Column:
    """Positions, in order, of the windows whose hash occurs twice or more in the text.

    Few repeats are looked up in their list. Otherwise (hash, position) pairs are
    sorted, which puts equal windows side by side, so time stays near linear.
    """
    few = F.filter(F.transform(windows, lambda h, i: F.when(F.array_contains(repeats, h), i)), lambda i: i.isNotNull())
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    many = F.sort_array(F.flatten(F.transform(F.array(pairs), lambda p: F.transform(F.filter(
        F.transform(p, lambda e, i: F.struct(e["i"].alias("i"), (
            F.equal_null(e["h"], F.get(p, i + 1)["h"]) | F.equal_null(e["h"], F.get(p, i - 1)["h"])).alias("twice"))),
        lambda z: z["twice"]), lambda z: z["i"]))))
    return F.when(F.size(repeats) == 0, F.array().cast("array<int>")).when(
        F.size(repeats) <= FEW_REPEATS, few).otherwise(many)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            host_col: str = "source") -> DataFrame:
    """One row per document: its counts, a sketch of its text and its lines.

    ``sketch`` holds the smallest hashes of its three-word windows, cut to 31 bits.
    ``lines`` holds (position, hash, length) of each line with a word; the hash covers
    the host, so equal lines of two hosts differ. A word is
    repeated if it lies in a three-word window that occurs twice or more; the
    positions of such windows, in order, each add as many words as the next leaves.
    """
    rows = docs.select(key(docs, id_col, text_col).alias("doc"), F.col(host_col).cast("string").alias("host"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    tokens = rows.select(
        "doc", "host", words(F.col("text")).alias("w"),
        F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct(
            i.alias("at"), x.alias("raw"), F.btrim(x, F.lit(SPACES)).alias("body"))),
            lambda e: e["body"] != "").alias("filled"),
        F.length(F.regexp_replace("text", NOT_SYMBOLS, "")).cast("long").alias("n_symbols"))
    windows = tokens.withColumn("windows", F.transform(
        F.slice("w", 1, F.greatest(F.size("w") - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get("w", i + 1), F.get("w", i + 2)))).select(
        "*", F.size("w").cast("long").alias("n_words"), F.length(F.array_join("w", "")).cast("long").alias("word_chars")
    ).drop("w")
    ordered = windows.withColumn("ordered", F.sort_array("windows"))
    repeats = ordered.withColumn("repeats", F.array_distinct(F.filter(
        "ordered", lambda h, i: F.equal_null(h, F.get("ordered", i + 1)))))
    again = repeats.withColumn("again", _repeated_at("windows", "repeats"))
    repeated = F.aggregate(
        F.transform("again", lambda at, k: F.least(F.lit(3), F.coalesce(F.get("again", k + 1) - at, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return again.select(
        "doc", "host", "n_words", "word_chars", "n_symbols",
        (F.size("filled") - F.size(F.array_distinct(F.transform("filled", lambda e: e["raw"])))).cast("long")
        .alias("n_dup_lines"), repeated.alias("n_repeat_words"),
        F.transform(F.when(F.size("ordered") == 0, F.array("doc.text")).otherwise(
            F.array_distinct(F.slice("ordered", 1, SKETCH_WINDOWS))), lambda h: h.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")).alias("sketch"),
        F.transform("filled", lambda e: F.struct(
            e["at"].alias("at"), F.xxhash64("host", F.lower(F.regexp_replace(e["body"], UNEVEN_SPACE, " "))).alias("line"),
            F.length(e["body"]).alias("size"))).alias("lines"))


def _signatures(texts: DataFrame) -> DataFrame:
    """(copy, signature) for texts (host, copy, sketch): edited copies of one document share a signature.

    Windows are ranked by how many texts of the host hold them, in powers of two.
    The signature is the smallest window of the rank that is reached once the
    share that edits may have made is passed over.
    """
    windows = texts.select("copy", F.explode("sketch").alias("h"), "host").select(
        "copy", F.xxhash64("host", "h").alias("window"))
    shared = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    ranked = windows.join(shared, "window", "left").groupBy("copy").agg(F.sort_array(F.collect_list(F.struct(
        F.floor(F.log2(F.coalesce("n", F.lit(1)))).alias("rank"), "window"))).alias("ranked"))
    rank = F.get("ranked", F.floor(F.size("ranked") * EDITED_SHARE).cast("int"))["rank"]
    return ranked.withColumn("reached", rank).select("copy", F.get(F.filter(
        "ranked", lambda e: e["rank"] == F.col("reached")), F.lit(0))["window"].alias("signature"))


def line_limit(host_docs: Column, min_docs: int = MIN_LINE_DOCS, max_share: float = MAX_LINE_SHARE) -> Column:
    """How many documents of a host may carry a line before it counts as furniture.

    ``max_share`` of them, but at least ``min_docs``. Small hosts have a lower bound,
    a fifth and two more, so that three documents are the fewest that can show
    furniture; on large hosts the limit stops at ``MAX_LINE_DOCS``.
    """
    least = F.least(F.lit(float(min_docs)), SMALL_HOST_SHARE * host_docs + 2)
    return F.least(F.greatest(max_share * host_docs, least), F.lit(float(max(min_docs, MAX_LINE_DOCS))))


def common_lines(measured: DataFrame, min_docs: int = MIN_LINE_DOCS, max_share: float = MAX_LINE_SHARE) -> DataFrame:
    """The hashes ``line`` of the lines that too many distinct documents of a host carry.

    Lines are first counted by distinct texts. Only for texts that carry a line
    above the limit does it matter which of them are edited copies.
    """
    texts = measured.select("host", F.xxhash64("host", "doc.text").alias("copy"), "sketch",
                            F.array_distinct(F.transform("lines", lambda e: e["line"])).alias("lines"))

    def above_limit(carried: DataFrame, by: str, documents: DataFrame) -> DataFrame:
        hosts = documents.groupBy("host").agg(F.count_distinct("signature").alias("host_docs"))
        counts = carried.groupBy("host", "line").agg(F.count_distinct(by).alias("docs")).where("docs > 2")
        return (counts.alias("c").join(hosts.alias("h"), F.col("c.host").eqNullSafe(F.col("h.host")))
                .where(F.col("docs") > line_limit(F.col("host_docs"), min_docs, max_share)).select("line"))

    documents = texts.select("host", "copy", F.get("sketch", F.lit(0)).cast("long").alias("signature"))
    carried = texts.select("host", "copy", F.explode("lines").alias("line"))
    carriers = materialize(carried.join(above_limit(carried, "copy", documents), "line").distinct(), "line-carriers")
    signatures = materialize(_signatures(texts.select("host", "copy", "sketch").join(
        carriers.select("copy").distinct(), "copy", "left_semi").dropDuplicates(["copy"])), "line-carriers")
    documents = documents.withColumnRenamed("signature", "first").join(signatures, "copy", "left").select(
        "host", F.coalesce("signature", "first").alias("signature"))
    return above_limit(carriers.join(signatures, "copy"), "signature", documents)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          min_docs: int = MIN_LINE_DOCS, max_share: float = MAX_LINE_SHARE,
          max_removed: float = MAX_REMOVED_SHARE) -> DataFrame:
    """The counts of every document, the positions of its removed lines and the verdict ``kept``.

    ``base_failed`` marks documents too short (under 50 words) or of which more
    than half the words lie in repeated windows. The others are kept unless the
    lines removed hold more than ``max_removed`` of their characters.
    """
    measured = materialize(measure(docs, id_col, text_col, host_col), "line-rules")
    common = common_lines(measured, min_docs, max_share)
    lines = measured.select("doc", F.explode("lines").alias("e")).select("doc", "e.*")
    removed = (lines.join(common, "line")
               .groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("at", "size"))).alias("gone")))
    size = lambda entries: F.aggregate(entries, F.lit(0).cast("long"), lambda total, e: total + e["size"])
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    gone = F.coalesce(size(F.col("gone")), F.lit(0))
    return (measured.alias("m").join(removed.alias("r"), F.col("m.doc") == F.col("r.doc"), "left")
            .select("m.*", F.transform("gone", lambda e: e["at"]).alias("removed_lines"),
                    gone.alias("removed_chars"), base_failed.alias("base_failed"),
                    (~base_failed & (gone <= max_removed * size(F.col("lines")))).alias("kept"))
            .drop("lines", "sketch"))


def clean(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          **limits: float) -> DataFrame:
    """The documents kept, with all their columns, their common lines cut out of the text."""
    verdicts = judge(docs, id_col, text_col, host_col, **limits).where("kept").select(
        "doc", "removed_lines").dropDuplicates(["doc"])
    kept = attach(docs, id_col, text_col, verdicts).withColumn("lines", F.split(F.col("row")[text_col], "\n"))
    edges = kept.withColumn("edges", F.concat(F.array(F.lit(-1)), "removed_lines", F.array(F.size("lines"))))
    between = F.transform(F.slice("edges", 2, F.size("edges")), lambda end, k: F.slice(
        "lines", F.get("edges", k) + 2, end - F.get("edges", k) - 1))
    text = F.when(F.col("removed_lines").isNull(), F.col("row")[text_col]).otherwise(
        F.array_join(F.flatten(between), "\n"))
    return edges.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def line_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its counts and whether the quality rules keep it."""
    return judge(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        F.col("doc.id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "removed_chars")
