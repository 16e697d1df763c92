"""Main text of web pages, without the boilerplate that a host repeats.

A page is read as a stream of blocks. What its markup declares as furniture (menus, adverts, forms,
comments and the like) is left out, and what it declares as the article is kept. For all other text
the host decides: the token streams of its pages are compared through their suffixes, sorted by
their first ``RUN_WORDS`` words, as in the leading part of a suffix array. Neighbours that agree on
that many words are a run that several pages repeat. Words covered by such runs are removed and the
unique ones stay.

Suffixes are counted per host and run before they are shuffled, so a footer on all pages of a large
host is no hot key.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.llm.near_duplicates import near_duplicate_components
from beanline.llm.word_hashes import mix, word_hashes
from beanline.operators.numbering import materialize
from beanline.sources.tables import table_path

RUN_WORDS = 8
# Different pages of a host that must share a run before it counts as boilerplate; near copies are one.
RUN_PAGES = 3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title|select|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(
    r"(?<![\w-])(?P<kind>class|id|role)\s*=\s*(?:\"(?P<a>[^\"]*)\"|'(?P<b>[^']*)'|(?P<c>[^\s>\"']+))", re.IGNORECASE
)
_BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3"
    " h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_SPACE = frozenset("br td th".split())
_FURNITURE = frozenset("nav footer aside form menu dialog button".split())
_FURNITURE_ROLES = frozenset("banner complementary contentinfo menu navigation search".split())
_COMMENT_WORDS = frozenset("comment comments disqus reply replies".split())
_FURNITURE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent newsletter subscribe popup"
    " modal nav navbar navigation menu breadcrumb breadcrumbs sidebar share sharing social related footer masthead"
    " pagination login search".split()
)
# Words that go with those in a name and do not turn it into a topic, as in "share-buttons".
_PART_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container div entry form group header icons inner item"
    " items label left links list main message notice outer overlay panel post posts primary right secondary section site"
    " slot thread top unit widget wrap wrapper".split()
)
_ARTICLES = frozenset(["article", "main"])
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_WHOLE_PAGE = frozenset(["html", "body", "main", "article"])


def _is_called(names: str, words: frozenset[str]) -> bool:
    """Whether one of the names (parted by blanks) says nothing but one of the words."""
    for name in names.lower().split():
        parts = [p for p in re.split(r"[_-]+|\d+(?:x\d+)?", name) if p]
        if not words.isdisjoint(parts) and all(p in words or p in _PART_WORDS for p in parts):
            return True
    return False


def _named_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether class, id or role make an element furniture.

    Ids of headings, sections and paragraphs, and most ids within an article, are made from titles, so
    they name a topic; there only an id for comments counts, and on headings none. Spans of the class ``comment`` are part of code.
    """
    names = {"class": "", "id": "", "role": ""}
    for found in _NAMES.finditer(attributes):
        names[found["kind"].lower()] = found["a"] or found["b"] or found["c"] or ""
    if tag == "article":
        return _is_called(f"{names['class']} {names['id']}", _COMMENT_WORDS)
    if tag in _WHOLE_PAGE or (tag not in _BLOCKS and tag != "span"):
        return False
    if not _FURNITURE_ROLES.isdisjoint(names["role"].lower().split()):
        return True
    if _is_called(names["class"], _FURNITURE_WORDS - _COMMENT_WORDS if tag == "span" else _FURNITURE_WORDS):
        return True
    if tag in _HEADINGS:
        return False
    return _is_called(names["id"], _COMMENT_WORDS if in_article or tag in ("section", "p") else _FURNITURE_WORDS)


def _end_tags(tokens: list[re.Match]) -> tuple[set[int], set[str], int]:
    """Places of start tags that have an end tag, tags that lack one, and the place of the last article tag."""
    open_at: dict[str, list[int]] = {}
    ended: set[int] = set()
    last_article = -1
    for i, token in enumerate(tokens):
        tag = (token["tag"] or "").lower()
        if tag in _ARTICLES:
            last_article = i
        if token["close"]:
            if open_at.get(tag):
                ended.add(open_at[tag].pop())
        elif tag in _BLOCKS or tag in _FURNITURE or tag == "span":
            open_at.setdefault(tag, []).append(i)
    return ended, {tag for tag, left in open_at.items() if left}, last_article


def page_blocks(page: str) -> list[tuple[str, bool]]:
    """Text blocks outside of furniture, in page order, each with whether the article holds it.

    If a page declares an article (``article``, ``main`` or the role ``main``), only that is returned.
    Furniture that lacks its end tag ends where an article begins or the one around it ends. If
    neither follows, its end is unknown and its text is kept.
    """
    blocks: list[tuple[str, bool]] = []
    parts: list[str] = []
    skipped, depth, inner = "", 0, 0
    articles = 0
    tokens = list(_TOKEN.finditer(page))
    ended, lacking, last_article = _end_tags(tokens)

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append((text, articles > 0))
            parts.clear()

    at = 0
    for i, token in enumerate(tokens):
        if token.start() > at and not skipped:
            parts.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if skipped:
            if skipped == "p" and tag in _BLOCKS:
                # A paragraph ends where the next block begins.
                skipped = ""
                if tag == "p" and token["close"]:
                    continue
            elif not token["close"] and (tag == "main" or (tag == "article" and skipped in lacking)):
                skipped = ""
            elif token["close"] and tag in _ARTICLES and tag != skipped and not inner and articles:
                skipped = ""
            elif tag == skipped:
                depth += -1 if token["close"] else 1
                if depth == 0:
                    skipped = ""
                continue
            else:
                if tag in _ARTICLES:
                    inner = max(0, inner + (-1 if token["close"] else 1))
                continue
        if tag in _SPACE:
            parts.append(" ")
        if tag in _BLOCKS:
            end_block()
        if token["close"]:
            if tag in _ARTICLES:
                articles = max(0, articles - 1)
            continue
        if tag in _VOID:
            continue
        named = "=" in token["attributes"] and _named_furniture(tag, token["attributes"], articles > 0)
        if tag in _FURNITURE or named or (tag == "header" and not articles):
            if i in ended or i < last_article or tag == "p":
                skipped, depth, inner = tag, 1, 0
        elif tag in _ARTICLES:
            articles += 1
    if not skipped:
        parts.append(page[at:])
    end_block()
    inside = [b for b in blocks if b[1]]
    return inside or blocks


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = pa.list_(pa.string())
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            found = [page_blocks(p or "") for p in batch.column("html").to_pylist()]
            declared = [bool(b) and b[0][1] for b in found]
            texts = ["\n".join(t for t, _ in b) if d else None for b, d in zip(found, declared)]
            loose = [None if d else [t for t, _ in b] for b, d in zip(found, declared)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(loose, block)],
                ["page_id", "url", "text", "loose"],
            )


def _suffixes(blocks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``RUN_WORDS`` words from each position of a page on, and the words per block."""
    words, counts = word_hashes(pa.array(blocks, pa.string()))
    n = max(0, len(words) - RUN_WORDS + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(RUN_WORDS):
        runs = mix(runs + words[k : k + n] + np.uint64(k + 1))
    return runs.view(np.int64), counts


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, host, copies, blocks in zip(*(batch.column(c).to_pylist() for c in ("row", "host", "copies", "loose"))):
            runs = np.unique(_suffixes(blocks)[0])
            n = len(runs)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row] * n, pa.int64()), pa.array([host] * n, pa.string()), pa.array(runs), pa.array([copies] * n, pa.int64())],
                ["row", "host", "run", "copies"],
            )


def _unique_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for blocks, repeated in zip(batch.column("loose").to_pylist(), batch.column("repeated").to_pylist()):
            runs, counts = _suffixes(blocks)
            covered = np.zeros(int(counts.sum()) + 1, np.int64)
            begins = np.flatnonzero(np.isin(runs, np.array(repeated or [], np.int64)))
            np.add.at(covered, begins, 1)
            np.add.at(covered, begins + RUN_WORDS, -1)
            unique = np.cumsum(covered)[:-1] == 0
            kept, at = [], 0
            for text, n in zip(blocks, counts):
                left = unique[at : at + n]
                at += n
                if left.all():
                    kept.append(text)
                elif left.any():
                    kept.append(" ".join(w for w, u in zip(re.findall(r"[^\x20\x09-\x0D]+", text), left) if u))
            texts.append("\n".join(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` (blocks joined by line breaks, empty if none) of each page.

    Null pages are empty, pages without a host are compared with each other, and near copies of a
    page count as one when runs are looked for, so a text published in several versions is kept. So
    is the boilerplate of a host whose pages consist of hardly anything else. Repeated rows are all
    returned. An empty table gives an empty result.
    """
    parsed = pages.select("page_id", "url", "html").mapInArrow(
        _parse, "page_id bigint, url string, text string, loose array<string>"
    )
    parsed = materialize(parsed.withColumn("row", F.monotonically_increasing_id()), "page-blocks")
    declared = parsed.where("text is not null").select("page_id", "url", "text")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    loose = parsed.where("text is null").withColumn("host", host)
    texts = loose.select(F.col("row").alias("doc_id"), F.array_join("loose", "\n").alias("text"))
    copies = near_duplicate_components(texts).select(F.col("doc_id").alias("row"), F.col("component_id").alias("copies"))
    runs = loose.join(copies, "row").select("row", "host", "copies", "loose")
    runs = runs.mapInArrow(_runs, "row bigint, host string, run bigint, copies bigint")
    runs = materialize(runs, "page-runs")
    repeated = runs.groupBy("host", "run", "copies").agg(F.lit(1).alias("one")).groupBy("host", "run").count()
    repeated = repeated.where(F.col("count") >= RUN_PAGES).drop("count")
    by_page = runs.join(repeated, ["host", "run"]).groupBy("row").agg(F.collect_list("run").alias("repeated"))
    unique = loose.join(by_page, "row", "left").select("page_id", "url", "loose", "repeated")
    return declared.unionByName(unique.mapInArrow(_unique_text, "page_id bigint, url string, text string"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
