"""Aligned tokens against a merge by hand, on real vocabularies. All texts are made up."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from beanline.llm import token_alignment as alignment

TEXTS = [
    (1, "Unbelievable! The the  naïve café costs 12,50 €."), (2, "Unbelievable! The the  naïve café costs 12,50 €."),
    (3, None), (4, ""), (5, " "), (6, "<|endoftext|> <s> </s> <0x41> ▁"), (7, "日本語のテキスト 🙂🙂\n\n\tend"), (8, "a" * 3000),
    (9, "no more " * 4000), (9, "once"), (10, "x"),
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, alignment.BYTE_TOKENIZER), os.path.join(folder, alignment.PIECE_TOKENIZER)


def by_hand(text, files):
    """Groups and links of one text, token by token, with the tokenizers' own libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    if not text:
        return [], []
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    letters = alignment._letter_bytes()
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    b = [(i, piece(i)) for i in second.encode(text)]
    whole = (" " + text).encode()
    if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
        return [], []

    def spans(tokens):
        at = 0
        for i, t in tokens:
            yield i, at, at + len(t)
            at += len(t)

    a, b = list(spans(a)), list(spans(b))
    cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
    groups, links, begin = [], [], 0
    for end in cuts:
        left, right = ([t for t in side if begin <= t[1] < end] for side in (a, b))
        groups.append(",".join(str(t[0]) for t in left) + "|" + ",".join(str(t[0]) for t in right))
        links += [(x[0], y[0]) for x in left for y in right if x[1] < y[2] and y[1] < x[2]]
        begin = end
    return groups, links


def test_alignment_equals_a_merge_by_hand(spark, files):
    docs = spark.createDataFrame([(*t, "x") for t in TEXTS], "doc_id bigint, text string, groups string")
    found = alignment.align_documents(docs, *files).withColumn("row", F.monotonically_increasing_id()).cache()
    rows = found.collect()
    assert len(rows) == len(TEXTS)
    sizes = alignment._PieceTokens(files[1]).size
    expected = {}
    for doc_id, text in TEXTS:
        if text != "no more " * 4000:
            expected.setdefault((doc_id, text), by_hand(text, files))
    got = {r.groups: r for r in rows}
    for groups, links in expected.values():
        r = got[";".join(groups)]
        assert (r.n_groups, r.n_links) == (len(groups), len(links))
    # The long text has as many links as tokens beyond its groups.
    long = max(rows, key=lambda r: r.n_a)
    assert long.n_links == long.n_a + long.n_b - long.n_groups and long.n_groups == len(long.groups.split(";"))
    found_long = by_hand("no more " * 40, files)
    assert long.groups.startswith(";".join(found_long[0][:-2]))
    # Counts over all documents, from the documents' own lists of pairs.
    import numpy as np

    unpack = lambda r: dict(zip(np.frombuffer(r.pairs, "<u4").tolist(), np.frombuffer(r.times, "<u4").tolist()))
    counts = Counter(p for r in rows for p in unpack(r))
    top = {}
    for p, n in counts.items():
        top[p // sizes] = max(n, top.get(p // sizes, 0))
    for block in (7, 1_000_000):
        scores = {r.row: (r.n_best, r.count_sum) for r in alignment.score_links(found, sizes, block).collect()}
        for r in rows:
            pairs = unpack(r)
            best = sum(n for p, n in pairs.items() if counts[p] == top[p // sizes])
            assert scores[r.row] == (best, sum(n * counts[p] for p, n in pairs.items()))
    assert alignment.align_documents(docs.limit(0), *files).count() == 0
