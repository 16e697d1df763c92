"""Operators on pages, chats and vectors against brute force and round trips. All rows are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from beanline.llm import chat_format, metric_tree, neighbours, page_text, vector_blocks

FOOTER = "All rights reserved by the owner of this site since the first day"


def test_blocks_of_a_page():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body class="has-sidebar">
    <header>Site</header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">We <div>use</div> cookies</div>
    <article><h1>Title&amp;more</h1><p><b>One<br>two<p class="ad">Buy<p>a < b &copy;
    x</p><section id="comments"><p>First!</p></section></article><footer>Bye</footer></body></html>"""
    assert [t for t, _ in page_text.page_blocks(page)] == ["Title&more", "One two", "a < b © x"]
    assert page_text.page_blocks("") == [] and page_text.page_blocks("plain") == [("plain", False)]


@pytest.mark.parametrize(
    "element",
    [
        'section id="binary-search"', 'section id="search"', 'h2 id="related-work"', 'h3 id="comments"', 'p id="login"',
        'p class="notice"', 'div class="social-history"', 'div class="with-sidebar"', 'span class="token comment"',
    ],
)
def test_names_of_topics_are_no_furniture(element):
    tag = element.split()[0]
    inner = f"<{element}>kept</{tag}><p>more</p>"
    for page in (f"<article>{inner}</article>", f"<body>{inner}</body>"):
        assert [t for t, _ in page_text.page_blocks(page)] == ["kept", "more"]


@pytest.mark.parametrize("name", ["ad", "ad wide", "share-buttons", "related-posts", "comment-list", "ad-300x250", "cookie_notice"])
def test_furniture_within_an_article_goes(name):
    page = f'<article><p>kept</p><div class="{name}">Buy</div><div role="search">Find</div></article>'
    assert page_text.page_blocks(page) == [("kept", True)]


def test_articles_that_are_comments_go():
    page = '<article class="commentary">kept</article><article id="div-comment-5" class="comment-body">First!</article>'
    assert page_text.page_blocks(page) == [("kept", True)]


@pytest.mark.parametrize("start", ["<nav>", "<aside>", "<form>", '<div class="ad">'])
def test_furniture_without_an_end_tag(start):
    def texts(page):
        return [t for t, _ in page_text.page_blocks(page)]

    assert texts(f"{start}Menu<article><p>kept</p></article>") == ["kept"]
    assert texts(f"<div>{start}Menu<article><p>kept</p></article></div>") == ["kept"]
    assert texts(f"<article>kept{start}Menu</article><article>more</article>") == ["kept", "more"]
    assert texts(f"{start}Menu<p>kept</p>")[-1] == "kept"
    assert texts("<aside><article>Teaser</article></aside><div>kept</div>") == ["kept"]


def test_repeated_runs_of_a_host_go_and_unique_ones_stay(spark):
    rows = [(i, f"http://a.example/{i}", f"<div>a story is told here only by {i}</div><div>{FOOTER}</div>") for i in range(5)]
    rows += [(10, "http://b.example/", f"<div>{FOOTER}</div>"), (11, None, None), (12, "http://a.example/x", "")]
    rows += [(20 + i, "http://c.example/", f"<article><p>{FOOTER}</p></article>") for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("text", F.lit("clash"))
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert all(got[i] == f"a story is told here only by {i}" for i in range(5))
    assert got[10] == FOOTER and got[11] == "" and got[12] == "" and got[22] == FOOTER
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_near_copies_of_a_page_keep_their_text(spark):
    story = [f"word{i}" for i in range(120)]
    versions = [" ".join([*story[:60], f"edit{k}", *story[61:]]) for k in range(4)]
    others = [" ".join(f"page{k}word{i}" for i in range(30)) for k in range(3)]
    rows = [(k, "http://a.example/", f"<div>{t}</div><div>{FOOTER}</div>") for k, t in enumerate(versions + others)]
    rows += [(10 + k, "http://b.example/", f"<div>{t}</div>") for k, t in enumerate(versions)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert [got[k] for k in range(7)] == versions + others
    assert [got[10 + k] for k in range(4)] == versions


def test_chats_round_trip(spark):
    turns = [
        (1, 1, "user", "a <|end|> \\ [INST] [\\INST"), (1, 2, "user", "<"), (1, 3, "assistant", "é</s>"), (1, 4, "assistant", None),
        (1, 5, None, "x\n"), (2, None, "assistant", "<\\|"), (2, None, "assistant", "<\\|"), (3, 1, "user", ""),
    ]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    formatted = chat_format.format_conversations(table.withColumn("formatted", F.lit("clash")))
    got = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    for conv in (1, 2, 3):
        said = [(r or "none", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in got[conv].turns] == said
        assert got[conv].learned == "".join(t for r, t in said if r == "assistant")
    assert got[1].formatted.count("<|user|>") == 1
    assert chat_format.format_conversations(table.limit(0)).count() == 0


def test_a_chat_with_very_many_turns(spark):
    turns = spark.range(30_000).selectExpr("1 conv_id", "id turn", "if(id % 3 = 0, 'user', 'assistant') role", "concat('<s>', id) text")
    back = chat_format.read_back(chat_format.format_conversations(turns)).first()
    assert [t.text for t in back.turns] == [f"<s>{i}" for i in range(30_000)]
    assert back.learned == "".join(f"<s>{i}" for i in range(30_000) if i % 3)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=12) + 3 * np.eye(12)[i % 5]).tolist()) for i in range(1500)]
    # One very common vector, a zero one, and rows that take no part.
    rows += [(2000 + i, [1.0] * 12) for i in range(700)]
    rows += [(3000, [0.0] * 12), (3001, None), (3002, [float("nan")] * 12), (3003, [None] + [1.0] * 11), (3004, [])]
    table = spark.createDataFrame(rows, "id bigint, embedding array<double>")
    return vector_blocks.usable_vectors(table, "id", "embedding")


def truth(ids, scores, query, k=5):
    order = np.lexsort((ids, -scores))
    return [(int(ids[i]), scores[i]) for i in order if ids[i] != query][:k]


def by_query(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_products_are_exact(monkeypatch, vectors):
    monkeypatch.setattr(metric_tree, "NODE_VECTORS", 100)
    monkeypatch.setattr(vector_blocks, "BLOCK_VECTORS", 150)
    whole = vectors.select("id", F.transform("x", lambda v: F.floor(v * 16).cast("double")).alias("x"))
    rows = whole.collect()
    ids, x = np.array([r.id for r in rows]), np.array([r.x for r in rows])
    got = by_query(metric_tree.largest_products(whole, whole.where("id % 50 = 0")))
    assert set(got) == {int(i) for i in ids if i % 50 == 0}
    for query, found in got.items():
        assert found == truth(ids, x @ x[ids == query][0], query)
    assert metric_tree.largest_products(whole.limit(0), whole).count() == 0


def test_neighbours_are_mostly_found(monkeypatch, vectors):
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 100)
    monkeypatch.setattr(vector_blocks, "BLOCK_VECTORS", 150)
    rows = vectors.where(F.exists("x", lambda v: v != 0)).collect()
    ids, x = np.array([r.id for r in rows]), np.array([r.x for r in rows])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    got = by_query(neighbours.nearest_neighbours(vectors, vectors.where("id % 50 = 0")))
    hits = 0
    for query, found in got.items():
        scores = unit @ unit[ids == query][0]
        assert len(found) == 5 and query not in dict(found)
        hits += sum(s >= truth(ids, scores, query)[-1][1] - 1e-9 for _, s in found)
    assert hits >= 0.9 * 5 * len(got) and len(got) == sum(ids % 50 == 0)
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors).count() == 0
    assert neighbours.nearest_neighbours(vectors.where("id < 3"), vectors.where("id < 3")).count() == 6


def test_chi_square_quantile():
    assert neighbours.chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)
