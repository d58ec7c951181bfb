"""Licences with similar names are told apart, in wordings that the classifier was not trained on."""

from __future__ import annotations

import random

from fleetlake.llm import licences


def test_similar_licences(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    stated = {"GPL": "You can copy it under the terms of the GNU General Public License, version 3.",
              "LGPL": "You can copy it under the terms of the GNU Lesser General Public License, version 3.",
              "AGPL": "You can copy it under the terms of the GNU Affero General Public License, version 3.",
              "ISC": "The code is licensed under the ISC License (see the file).",
              "EPL": "It is made available under the terms of the Eclipse Public License 2.0, see there.",
              "ODbL": "The map data is made available under the Open Database License.",
              None: "The general public may use the library and the database."}
    rows = [(i, f"{prose(80)}\n{stated[family]}\n{prose(9)}") for i, family in enumerate(list(stated) * 9)]
    found = licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc.id % 7, r.licence) for r in found} == set(enumerate(stated))
