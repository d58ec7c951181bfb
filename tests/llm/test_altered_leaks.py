"""Benchmark passages of which some words were replaced, all made up."""

from __future__ import annotations

from fleetlake.llm import decontamination


def test_passages_with_replaced_words_are_near_matches(spark):
    item = "in may Ada sold nine old red boats to Boris"
    texts = ["well in may Eve sold nine old red boats to Carl then", "well in may Eve sold ten old red boats to Carl then",
             "Ada and Carl sold nothing", item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for known in (docs, docs.where("doc_id < 2")):
        found = {r.doc.id: (r.n_hit, r.near_ids) for r in decontamination.leaks(
            known, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()}
        assert found == {i: result for i, result in enumerate([(0, [7]), (0, []), (0, []), (10, [])])
                         if i in found} and len(found) == known.count()
