"""Periodic runs against a search of every lag. All rows are made up."""

import random

import numpy as np

from beanline.llm.periodic_runs import LEAST_WORDS, collapse_runs, find_runs
from beanline.llm.word_hashes import mix


def every_run(words):
    found = {}
    n = len(words)
    for lag in range(1, n // 2 + 1):
        i = 0
        while i < n - lag:
            j = i
            while j < n - lag and words[j] == words[j + lag]:
                j += 1
            if j + lag - i >= max(LEAST_WORDS, 2 * lag):
                found.setdefault((i, j + lag), lag)
            i = max(j, i + 1)
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def check(texts):
    hashes = [mix(np.array(t, np.uint64) + np.uint64(9)) for t in texts]
    rows = find_runs(np.concatenate(hashes), np.array([len(t) for t in texts]))
    for i, text in enumerate(texts):
        assert [tuple(map(int, r[1:])) for r in rows if r[0] == i] == every_run(text)


def test_runs_of_self_similar_sequences():
    shorter, fibonacci = [0], [1]
    while len(fibonacci) < 400:
        shorter, fibonacci = fibonacci, fibonacci + shorter
    thue_morse = [i.bit_count() & 1 for i in range(400)]
    odd_block = [0, 1] * 40 + [0]
    check([fibonacci, thue_morse, odd_block * 3, [0] * 300, ([0] * 90 + [1]) * 3, [0, 1] * 90 + [1, 0] * 90, [], [7]])


def test_runs_of_random_repetitive_texts():
    r = random.Random(5)
    for _ in range(60):
        texts = []
        for _ in range(4):
            text = []
            while len(text) < 250:
                block = r.choices(range(r.choice([2, 3, 500])), k=r.choice([1, 2, 5, 17, 40, 70]))
                text += (block * r.choice([1, 2, 3, 20]))[:200]
            texts.append(text[:350])
        check(texts)


def test_texts_without_their_repeats(spark):
    chorus = " ".join(f"w{i}" for i in range(8))
    rows = [
        (1, f"intro {chorus} {chorus}\n{chorus} end", "x"),
        (2, None, "x"), (3, "", "x"), (4, " \t\n ", "x"), (5, "Ha ha Ha ha", None),
        (6, "no " * 100_000 + "yes", "x"), (7, "é\u00a0é é\u00a0é", "x"), (7, "é\u00a0é é\u00a0é", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert got[1].collapsed == f"intro {chorus} end" and [tuple(r) for r in got[1].runs] == [(1, 24, 8)]
    assert [(got[i].n_words, got[i].runs, got[i].collapsed) for i in (2, 3, 4)] == [(0, [], "")] * 3
    assert got[5].collapsed == "Ha ha Ha ha"
    assert got[6].collapsed == "no yes" and [tuple(r) for r in got[6].runs] == [(0, 100_000, 1)]
    # A no-break space does not part words.
    assert got[7].n_words == 2 and collapse_runs(docs).count() == 8
    assert collapse_runs(docs.limit(0)).count() == 0
