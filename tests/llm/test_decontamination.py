"""Benchmark passages in documents against a search of every window. All rows are made up."""

import random
import re

import pytest

from beanline.llm.decontamination import benchmark_hits, longest_matches, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def expected(documents, items, window):
    places = {}
    for name, text in items:
        w = words(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            places.setdefault(tuple(w[i : i + n]), set()).add(name)
    rows = []
    for doc_id, text in documents:
        w = words(text)
        covered, names = set(), set()
        for n in {len(p) for p in places}:
            for i in range(len(w) - n + 1):
                if found := places.get(tuple(w[i : i + n])):
                    names |= found
                    covered |= set(range(i, i + n))
        rows.append((doc_id, len(w), sorted(covered), sorted(names)))
    return sorted(rows)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    text = lambda kinds, n: " ".join(f"{'Word' if r.random() < 0.2 else 'word'}{r.randrange(kinds)}" for _ in range(n))
    items = [(str(i), text(3, r.randrange(1, 14))) for i in range(12)]
    items += [("90", text(900, 40)), ("91", "one, two"), ("92", ""), ("93", None), ("94", "?!"), ("95", "one, two"), ("96", "la " * 30)]
    documents = [(i, text(3, r.randrange(0, 60))) for i in range(60)]
    documents += [(100, f"{text(900, 5)} {items[12][1]}. {text(900, 5)}"), (101, "ONE\ntwo"), (102, None), (103, ""), (104, "...")]
    documents += [(105, "la " * 20_000), (101, "ONE\ntwo")]
    return documents, items


@pytest.mark.parametrize("block_bytes", [150, 10_000_000])
def test_hits_equal_a_search_of_every_window(spark, rows, block_bytes):
    documents, items = rows
    docs = spark.createDataFrame([(*d, "x") for d in documents], "doc_id bigint, text string, items string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = benchmark_hits(docs, benchmark, window=6, block_bytes=block_bytes).collect()
    got = [(r.doc_id, r.n_words, [i for s in r.spans for i in range(s.start, s.end)], r["items"]) for r in found]
    want = expected(documents, items, 6)
    assert sorted(got) == want
    clean = remove_contaminated(docs, benchmark, window=6, block_bytes=block_bytes)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [w[0] for w in want if not w[2]]


def test_longest_match_of_each_item(spark):
    passage = [f"p{i}" for i in range(50)]
    documents = [(1, " ".join(["x", *passage[10:30], "y"])), (2, " ".join(passage[5:45])), (3, "p1 p2 p3")]
    docs = spark.createDataFrame(documents, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, " ".join(passage)), (8, "never seen at all")], "item_id int, text string")
    assert [tuple(r) for r in longest_matches(docs, benchmark).collect()] == [("7", 40, 5, 2, 0)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([("1", "a b")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    assert benchmark_hits(none, items).count() == 0
    assert sorted((r.doc_id, r.n_words, r.spans) for r in benchmark_hits(docs, items.limit(0)).collect()) == [(1, 2, []), (2, 0, [])]
    assert remove_contaminated(docs, items.limit(0)).count() == 2
