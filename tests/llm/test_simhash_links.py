"""The links between fingerprints are found without gathering their copies in one place."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlake.llm.simhash import linked_fingerprints, near_duplicates
from fleetlake.session import materialize


def test_copies_at_the_anchors_are_shuffled_not_broadcast(spark):
    prints = materialize(spark.range(2000).select(F.xxhash64("id").alias("print")))
    near = prints.select(F.col("print").bitwiseXOR(F.lit(5)).alias("print"))
    links = linked_fingerprints(materialize(prints.union(near)))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert links.distinct().count() == 4000


def test_groups_are_tied_to_documents_without_a_broadcast(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 100).alias("text"))
    found = near_duplicates(docs)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.where("component_id <= doc_id % 100").count() == 300
