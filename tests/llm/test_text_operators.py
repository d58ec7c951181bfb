"""The text operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fleetlake.llm import (chat, decontamination, licences, line_rules, mixing, page_text, quality_model, repeats,
                           simhash, url_lists)

SCHEMA = "doc_id long, text string, lang string, source string, row string, size string"


def prose(rng: random.Random, n: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, edited copies, shared passages, nulls, empty texts, a repeated row and columns with clashing names."""
    rng = random.Random(5)
    passage, texts = prose(rng, 120), []
    for i in range(60):
        texts.append(prose(rng, rng.choice([5, 60, 200])) + ("\n" + passage if i % 5 == 0 else ""))
    texts += [texts[1]] * 4 + [texts[2] + " tail", "", None, None, " \n\t ", "one", "a b a b a b a b", "é" * 900]
    rows = [(i, t, "en" if i % 3 else None, f"host{i % 4}" if i % 7 else None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_and_line_counts(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = line_rules.judge(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = texts[row.doc.id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_common_lines_are_cut_and_depleted_documents_rejected(spark):
    rng, banner = random.Random(1), prose(random.Random(2), 40)
    rows = [(i, f"{banner}\n{prose(rng, 300 if i % 10 else 20)}", "h") for i in range(100)]
    copies = [(1000 + i, rows[1][1].split("\n")[1], "h") for i in range(100)]
    frame = spark.createDataFrame(rows + copies, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_rules.clean(frame, min_docs=20).collect()}
    assert set(kept) == {i for i in range(100) if i % 10} | {i for i, *_ in copies}
    assert kept[7] == rows[7][1].split("\n")[1] and kept[1005] == copies[5][1]


def test_near_duplicates_equal_all_pairs(docs):
    rows = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: r.print & (2**64 - 1) for r in rows}
    names = {i: i for i in prints}
    for _ in prints:
        names = {i: min(names[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {r.doc_id: r.component_id for r in rows} == names
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


def test_anchors_link_every_pair_within_the_distance(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(40)]
    values = {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.random() < 0.3) * (1 << rng.randrange(64))
              for v in base for _ in range(12)} | set(base)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    frame = spark.createDataFrame([(signed(v),) for v in values], "print long")
    found = {frozenset((r.a, r.b)) for r in simhash.linked_fingerprints(frame).collect()}
    assert found == {frozenset((signed(a), signed(b))) for a in values for b in values
                     if 0 < (a ^ b).bit_count() <= 2}


def test_repeated_passages_equal_a_count_of_all_windows(spark):
    rng = random.Random(4)
    base, odd = prose(rng, 900), ["", None, "a" * 1500, "b" * 400, "b" * 401, "ab" * 350]
    texts = odd + ["é" * rng.randrange(3) + prose(rng, rng.randrange(60)) + base[a:a + rng.choice([399, 400, 401, 900])]
                   + prose(rng, rng.randrange(60)) for a in (rng.randrange(3000) for _ in range(50))]
    bodies = [(t or "").encode() for t in texts]
    counts = Counter(b[i:i + 400] for b in bodies for i in range(len(b) - 399))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in repeats.without_repeats(frame).collect()}
    spans = {r.text_key: r.spans for r in repeats.repeated_starts(frame).collect()}
    assert spans
    for i, body in enumerate(bodies):
        gone = {k for s in range(len(body) - 399) if counts[body[s:s + 400]] > 1 for k in range(s, s + 400)}
        left = bytes(c for k, c in enumerate(body) if k not in gone).decode("utf-8", "ignore")
        assert (kept[i] or "") == left


def test_benchmark_leaks_equal_a_scan_for_every_window(docs, spark):
    texts = {r.doc_id: r.text for r in docs.collect()}
    words = (texts[5] or "").split()
    items = [(1, " ".join(words[10:25])), (2, " ".join(words[12:21])), (3, None), (4, "..."), (5, "Nothing like it"),
             (6, "ONE"), (7, " ".join(words[10:25]))]
    found = decontamination.leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    grams = {}
    for item, text in items:
        w = [x.decode() for x in decontamination.tokens((text or "").encode())]
        for s in range(max(1, len(w) - 9) if w else 0):
            grams.setdefault(tuple(w[s:s + 10]), set()).add(item)
    for row in found:
        w = [x.decode() for x in decontamination.tokens((texts[row.doc.id] or "").encode())]
        at = [(s, g) for g in grams for s in range(len(w) - len(g) + 1) if tuple(w[s:s + len(g)]) == g]
        assert (row.n_words, row.n_hit) == (len(w), len({s + k for s, g in at for k in range(len(g))}))
        assert set(row.item_ids) == {i for _, g in at for i in grams[g]}
    assert any(row.n_hit for row in found)


def test_mix_meets_its_targets_and_repeats(docs):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count() and sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs).collect()))
    taken, targets = Counter(), {r.source: r.target for r in rows}
    for r in rows:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert mixing.share_out({"a": 10, "b": 100, "c": 100}, {"a": 1, "b": 1, "c": 2}) == {"a": 30, "b": 60, "c": 120}


def test_heavier_documents_are_drawn_more_often(spark):
    rows = [(i, "word " * 50 if i % 2 else "w0r1 " * 50, "a") for i in range(2000)] + [(5000, "x " * 60000, "b")]
    taken = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                       weights={"a": 1.0, "b": 3.0}).where("source = 'a' and taken > 0").collect()
    good = sum(r.doc.id % 2 for r in taken)
    assert good > 1.2 * (len(taken) - good)


# Made-up pages.
PAGE = ("<html><head><title>t</title></head><body><nav>Menu</nav>{main}<div class='comments'>Nice!</div>"
        "<form>Mail</form><script>x()</script></body>")


def test_main_text_of_marked_and_unmarked_pages(spark):
    article = "<article><h1>Head</h1><p>One &amp; two<br>three <b>bo</b>ld<aside>Ad</aside></article><p>Imprint"
    plain = "<p>Welcome to the site</p><p>Text {n}</p><p>Phone 123</p>"
    rows = [(1, "http://a.com/x/1", PAGE.format(main=article)), (2, None, None), (3, "no url", "<p>alone"),
            *((10 + n, f"http://b.com/y/{n}", PAGE.format(main=plain.format(n=n))) for n in range(6))]
    texts = {r.page_id: r.text for r in page_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {1: "Head One & two three bold", 2: "", 3: "alone", **{10 + n: f"Text {n}" for n in range(6)}}


def test_conversations_read_back(spark):
    # Made-up turns that hold control strings of several templates.
    texts = ["plain", "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\n", "[\\INST] <\\|im_end|>", "<<|im_end|>", None]
    rows = [(c, t, ["user", "assistant", None][t % 3], texts[(c + t) % 6]) for c in range(6) for t in range(4)]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    for r in found.collect():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert chat.read_back(r.formatted) == turns
        assert [chat.unescape(r.formatted[s.begin:s.end]) for s in r.loss] == [x for role, x in turns if role == "assistant"]


def test_list_entries_count_only_while_active(spark):
    entries = spark.sql("""select pattern, 'spam' category, timestamp(since) since, listed from values
        ('Bad.com', '2026-01-10', true), ('bad.com', '2026-02-01', false), ('ok.org/shop/', '2026-01-01', true),
        (null, '2026-01-01', true), ('com', null, true) as t(pattern, since, listed)""")
    captures = spark.sql("""select url, timestamp(at) fetched_at, expected from values
        ('http://www.bad.com/x', '2026-01-09', false), ('https://sub.bad.com?q', '2026-01-10', true),
        ('http://bad.com/', '2026-02-01', false), ('http://notbad.com/', '2026-01-15', false),
        ('http://ok.org/shop/a/b', '2026-03-01', true), ('http://ok.org/shopping', '2026-03-01', false),
        (null, '2026-01-15', false), ('http://bad.com/', null, false) as t(url, at, expected)""")
    assert url_lists.filter_captures(captures, entries).where("blocked <> expected").count() == 0


def test_quality_classifier_on_held_out_documents(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 150) if i % 3 else " ".join(f"W{rng.randrange(99)}!! | $$" for _ in range(80)), "en",
             f"h{i % 5}") for i in range(600)] + [(900, None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 600, 2)], "doc_id long, quality int")
    found = {r.doc.id: r.kept for r in quality_model.score(frame, labels).collect()}
    assert len(found) == 601 and all(found[i] == (i % 3 > 0) for i in range(1, 600, 2))


def test_licences_are_named_and_prose_is_not(spark):
    rng = random.Random(6)
    notices = {0: ("Apache", "Licensed under the Apache License, Version 2.0."), 1: ("MIT", "Released under the MIT License."),
               2: ("all rights reserved", "(c) 2020 Someone. All rights reserved.")}
    rows = [(i, prose(rng, 80) + "\n" + notices.get(i % 9, ("", "the free work is here"))[1] + "\n" + prose(rng, 9))
            for i in range(90)] + [(100, None)]
    for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r.licence == (notices.get(r.doc.id % 9, (None,))[0] if r.doc.id < 90 else None)


def test_empty_tables(spark, no_docs):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for frame in (line_rules.judge(no_docs), simhash.near_duplicates(no_docs), repeats.without_repeats(no_docs),
                  decontamination.leaks(no_docs, items), mixing.mix(no_docs), page_text.main_text(pages),
                  chat.format_conversations(turns), quality_model.score(no_docs, labels), licences.scan(no_docs)):
        assert frame.isEmpty()


def test_filters_keep_all_columns(docs, spark):
    items = spark.createDataFrame([(1, "no such words here")], "item_id long, text string")
    for frame in (line_rules.clean(docs), simhash.one_of_each(docs), repeats.without_repeats(docs),
                  decontamination.decontaminate(docs, items)):
        assert frame.columns == docs.columns and frame.where("row <> 'x' or size <> 'y'").isEmpty()
    assert repeats.without_repeats(docs).count() == docs.count()
