"""Licence notices in text without line breaks."""

from __future__ import annotations

import random

from fleetlake.llm import licences


def test_two_licences_far_apart_in_one_line(spark):
    rng = random.Random(15)
    prose = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    text = " ".join([prose(500), "Licensed under the Apache License, Version 2.0.", prose(2000),
                     "Released under the MIT License.", prose(500)])
    rows = [(0, text), *((i, prose(80)) for i in range(1, 40))]
    found = {r.doc.id: r.found for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {f.family for f in found[0]} == {"Apache", "MIT"}
