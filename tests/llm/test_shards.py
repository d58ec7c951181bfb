"""Shuffled shards: every row once, equal shards, an order that looks random and can be repeated."""

from __future__ import annotations

from collections import Counter

import pytest

from fleetlake.llm import shards

SCHEMA = "doc_id long, text string, row string, shard string, slot string, bucket string"


def placed(frame):
    return sorted((r.shard, r.slot, r.row.doc_id, r.row.text) for r in frame.collect())


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", "x" * 100_000, "é"] + [f"text {i % 50} " * (i % 40) for i in range(2000)]
    rows = [(i, t, "r", "s", "t", "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[7]] * 1500, SCHEMA).cache()


def test_every_row_has_one_place_and_shards_are_equal(docs):
    found = placed(shards.shuffled(docs, shards=7, bucket_bytes=60_000))
    assert Counter((i, t) for *_, i, t in found) == Counter((r.doc_id, r.text) for r in docs.collect())
    sizes = Counter(shard for shard, *_ in found)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert [(shard, slot) for shard, slot, *_ in found] == [(s, k) for s in range(7) for k in range(sizes[s])]


def test_copies_of_one_row_are_spread(docs):
    found = placed(shards.shuffled(docs, shards=7, bucket_bytes=60_000))
    copies = Counter(shard for shard, _, i, _ in found if i == 7)
    assert len(copies) == 7 and max(copies.values()) < 2 * 1501 / 7


def test_order_follows_rows_and_seed_alone(docs):
    single = docs.dropDuplicates(["doc_id"])
    first = placed(shards.shuffled(single.repartition(3), bucket_bytes=120_000))
    assert first == placed(shards.shuffled(single.repartition(11, "text"), bucket_bytes=120_000))
    assert first != placed(shards.shuffled(single, seed=5, bucket_bytes=120_000))
    ids = [i for *_, i, _ in first]
    ascending = sum(a < b for a, b in zip(ids, ids[1:]))
    assert 0.45 < ascending / len(ids) < 0.55


def test_written_shards_read_back(docs, spark, tmp_path):
    shards.write_shards(docs.limit(5), f"{tmp_path}/out", shards=16)
    found = spark.read.parquet(f"{tmp_path}/out")
    assert found.count() == 5 and found.groupBy("shard").count().where("count > 1").isEmpty()


def test_no_rows_give_no_shards(docs):
    assert shards.shuffled(docs.limit(0)).isEmpty()
