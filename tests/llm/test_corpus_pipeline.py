"""Documents through all stages from crawl to training mix."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def mixed(spark, tmp_path_factory):
    """Made-up documents with planted faults, and the texts that the stages make of them."""
    folder, rng = tmp_path_factory.mktemp("corpus"), random.Random(14)
    prose = lambda n: " ".join(f"w{rng.randrange(3000):04}" for _ in range(n))
    texts = {i: prose(300) for i in range(40)}
    passage, item, line = prose(55), prose(30), prose(12)
    parts = {i: (prose(150), prose(150)) for i in range(40, 46)}
    texts |= {i: f"{a} {passage} {b}" for i, (a, b) in parts.items()}
    texts[50] = f"{prose(100)} {item} {prose(100)}"
    texts[51] = texts[0]
    texts[52] = "too short"
    texts |= {i: f"{line}\n{prose(300)}" for i in range(60, 130)}
    rows = [(i, text, "en", "h", len(text)) for i, text in texts.items()]
    spark.createDataFrame([*rows, rows[3], rows[3]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "no such words here"), (2, item)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(folder)).collect()
    kept = {r.doc_id: r.text for r in found}
    assert len(kept) == len(found)
    return texts, parts, kept


def test_clean_documents_stay_as_they_are_and_repeated_rows_once(mixed):
    texts, _, kept = mixed
    assert {i: kept.get(i) for i in range(40)} == {i: texts[i] for i in range(40)}


def test_copies_short_texts_and_benchmark_leaks_go(mixed):
    assert not {50, 51, 52} & set(mixed[2])


def test_a_passage_of_over_fifty_words_is_cut_from_all_its_documents(mixed):
    _, parts, kept = mixed
    for i, (before, after) in parts.items():
        # The words beside the passage may begin or end alike in two documents and lose those letters too.
        assert kept[i].startswith(before[:-4]) and kept[i].endswith(after[4:])
        assert len(kept[i]) <= len(before) + len(after) + 2


def test_lines_common_to_a_source_are_cut(mixed):
    texts, _, kept = mixed
    assert all(kept[i] == texts[i].split("\n")[1] for i in range(60, 130))
