"""Posteriors of sites against a plain computation."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from fleetlake.llm import quality_model


def strength(groups, mean):
    groups = [g for g in groups if len(g) > 1]
    total = sum(map(len, groups))
    spread = sum(len(g) * (sum(g) / len(g) - mean) ** 2 for g in groups)
    between = (spread - len(groups) * mean * (1 - mean)) / total
    return min(max(mean * (1 - mean) / between - 1, 1.0), 1e4) if between > 0 else 1e4


def test_sites_are_judged_by_their_other_documents(spark):
    rng, rows = random.Random(3), []
    for i in range(400):
        host = f"h{i % 7}" if i else "alone"
        junk = rng.random() < (0.9 if i % 7 < 3 else 0.1)
        text = " ".join(f"W{rng.randrange(9)}!! $$" if junk else f"w{rng.randrange(3000)}" for _ in range(100))
        rows.append((i, text, ["en", "de", None][i % 3], host, int(not junk)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int")
    found = {r.doc.id: r for r in quality_model.score(frame.drop("quality"), frame.where("doc_id % 2 = 0")
                                                      .select("doc_id", "quality")).collect()}
    hosts, paths = defaultdict(dict), defaultdict(dict)
    for i, _, lang, host, _ in rows:
        hosts[host][i] = paths[host, lang][i] = found[i].own
    mean = sum(r.own for r in found.values()) / len(found)
    at_host, at_path = (strength([list(g.values()) for g in level.values()], mean) for level in (hosts, paths))
    for i, _, lang, host, _ in rows:
        posterior = lambda level, weight, prior: (sum(x for k, x in level.items() if k != i) + weight * prior) / (
            len(level) - 1 + weight)
        at = posterior(hosts[host], at_host, mean)
        assert found[i].host_quality == pytest.approx(at)
        assert found[i].path_quality == pytest.approx(posterior(paths[host, lang], at_path, at))
    assert found[0].path_quality == pytest.approx(mean)
