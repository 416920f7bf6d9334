"""Extracts the main text of web pages by a maximum-scoring subsequence.

A page is read as a row of words and tags. Words score above zero and tags
below, by weights learned from pages whose authors marked the article; one scan
finds the stretch with the greatest sum, which is the article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.tables import text_slices
from erario.sources.tables import Tables

# Pages with a marked article that fitting uses at most.
SAMPLE_PAGES = 2000
# A tag up to its closing bracket; the possessive repeats never go back over what they have read.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[a-z]+")
# Elements whose content is text up to the closing tag, none of it shown as part of the page.
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var",
           "wbr"}
# Elements, and names in class, id or role, that hold something beside the article.
_ASIDE_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu", "button", "select"}
_ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "cookie", "cookies",
                "consent", "notice", "banner", "popup", "modal", "comment", "comments", "disqus", "replies", "sidebar",
                "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "share", "sharing",
                "social", "related", "newsletter", "subscribe", "masthead"}
# Words that such names are joined with; with any other word (has-sidebar, related-work) they tell nothing.
_LAYOUT_NAMES = {"area", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "head", "header",
                 "inner", "item", "items", "left", "links", "list", "main", "outer", "page", "panel", "post", "posts",
                 "reader", "readers", "right", "section", "site", "slot", "thread", "top", "user", "users", "widget", "wrap", "wrapper"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words in elements named so score this much of what others do.
_ASIDE_SCORE = 0.1
_ARTICLE = {"article", "main"}
_DEFAULTS = {"word": 1.0, "link word": 0.2, "": -0.5}


def _pieces(page: str) -> Iterator[tuple[str, str, str]]:
    """The page's texts and tags: (kind, name or text, attributes), kind being text, open or close."""
    at, last = 0, page.rfind(">")
    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            start = len(page)
        if start > at:
            yield "text", page[at:start], ""
        if start == len(page):
            return
        if page.startswith(("<!", "<?"), start):
            closing = "-->" if page.startswith("<!--", start) else ">"
            end = page.find(closing, start + 2)
            at = end + len(closing) if end >= 0 else len(page)
            continue
        tag = _TAG.match(page, start) if start < last else None
        if not tag:
            yield "text", "<", ""
            at = start + 1
            continue
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        at = tag.end()
        if not page.startswith(">", at):  # a quote is left open: the tag ends at the next bracket
            at = page.find(">", tag.start(3))
            attributes = page[tag.start(3):at]
        at += 1
        yield ("close" if closing else "open"), name, attributes
        if name in _RAW and not closing and not attributes.endswith("/"):
            end = re.compile(f"</{re.escape(name)}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)


def _is_named_aside(name: str, attributes: str) -> bool:
    """Whether a name in class, id or role says that the element lies beside the article."""
    if name in ("body", "html", *_ARTICLE, *_HEADINGS) or not attributes:
        return False
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)).lower().split()
    parts = (set(_NAME_PARTS.findall(one)) for one in names)
    return any(own & _ASIDE_NAMES and own <= _ASIDE_NAMES | _LAYOUT_NAMES for own in parts)


def read_page(page: str) -> list[tuple[str, int, int, str, bool]]:
    """The page as rows of (feature, count, block, text, inside a marked article).

    Features are ``word`` and ``link word`` with their number, and tags by name.
    What lies in menus, forms and other elements beside the article counts as
    its tags alone. Words in elements that are only named like such ones have
    ``aside`` before their feature. An element that holds a marked article is
    none of these from there on.
    """
    rows, block, links, article = [], 0, 0, 0
    # The open element beside the article, by its tag and by its names, and how deep it is nested in its like.
    tagged, named = ["", 0], ["", 0]
    for kind, name, attributes in _pieces(page):
        if kind == "text":
            if not tagged[0]:
                feature = ("aside " if named[0] else "") + ("link word" if links else "word")
                rows.append((feature, len(name.split()), block, name, article > 0))
            continue
        opens = kind == "open" and not attributes.endswith("/") and name not in _EMPTY
        if opens and name in _ARTICLE and not article:
            tagged[0] = named[0] = ""
        for around, starts in ((tagged, lambda: name in _ASIDE_TAGS or name == "header" and not article),
                               (named, lambda: _is_named_aside(name, attributes))):
            if around[0] == "p" and name not in _INLINE | _EMPTY:  # the next block ends a paragraph, closed or not
                around[0] = ""
                if kind == "close":
                    continue
            if around[0]:
                if name == around[0]:
                    around[1] += 1 if opens else -1 if kind == "close" else 0
                    if not around[1]:
                        around[0] = ""
            elif opens and starts():
                around[:] = name, 1
        if name == "a":
            links = max(0, links + (1 if opens else -1))
        if name in _ARTICLE:
            article = max(0, article + (1 if opens else -1))
            block += 1
        elif name == "br":
            rows.append(("word", 0, block, " ", article > 0))
        else:
            block += name not in _INLINE
            if name not in _INLINE or name == "a":
                rows.append((name, 1, block, "", article > 0))
    return rows


def _best_stretch(rows: list[tuple[str, int, int, str, bool]], weights: dict[str, float]) -> tuple[float, int, int]:
    """The greatest sum of any stretch of rows, with its first row and the one after its last."""
    total, start, best = 0.0, 0, (0.0, 0, 0)
    for i, (feature, count, _, _, _) in enumerate(rows):
        if total <= 0:
            total, start = 0.0, i
        total += count * weights.get(feature, weights[""])
        if total > best[0]:
            best = total, start, i + 1
    return best


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the page's best-scoring stretch, whole blocks joined by two line feeds.

    The words of elements named like something beside the article are left out,
    unless they outweigh all others even at their lower score.
    """
    everything = read_page(page or "")
    rows = [row for row in everything if not row[0].startswith("aside ")]
    best, start, stop = _best_stretch(rows, weights)
    if len(rows) < len(everything):
        inner = [(row[0].removeprefix("aside "), *row[1:]) for row in everything if row[0] not in ("word", "link word")]
        inner_best, *span = _best_stretch(inner, weights)
        if inner_best * _ASIDE_SCORE > best:
            rows, best, (start, stop) = inner, inner_best, span
    if not best:
        return ""
    blocks: dict[int, list[str]] = {}
    first, last = rows[start][2], rows[stop - 1][2]
    for _, _, block, text, _ in rows:
        if text and first <= block <= last:
            blocks.setdefault(block, []).append(text)
    texts = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(text for text in texts if text)


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        inside, outside = Counter(), Counter()
        for page in batch.column("html").to_pylist():
            for feature, count, _, _, marked in read_page(page):
                if not feature.startswith("aside "):
                    (inside if marked else outside)[feature] += count
        names = list(inside | outside)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([inside[n] for n in names], pa.int64()),
                                          pa.array([outside[n] for n in names], pa.int64())],
                                         ["feature", "inside", "outside"])


def fit_weights(pages: DataFrame, sample: int = SAMPLE_PAGES) -> dict[str, float]:
    """Log-odds of each feature to lie in an article, from at most ``sample`` pages that mark theirs.

    Words never weigh less than a little above zero, and tags never more than a
    little below.
    """
    marked = pages.where(F.lower("html").contains("<article")).select("html", F.xxhash64("html").alias("pick"))
    last = marked.select("pick").distinct().orderBy("pick").limit(sample).agg(F.max("pick")).first()[0]
    marked = marked.where(F.col("pick") <= F.lit(last))  # read where they lie; no page is moved
    counts = marked.select("html").mapInArrow(_feature_counts, "feature string, inside bigint, outside bigint").groupBy(
        "feature").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()
    if not counts:
        return _DEFAULTS
    all_inside, all_outside = (1 + sum(row[c] for row in counts) for c in ("inside", "outside"))
    odds = {row.feature: math.log((row.inside + 1) / all_inside) - math.log((row.outside + 1) / all_outside)
            for row in counts}
    return _DEFAULTS | {name: max(0.2, value) if name.endswith("word") else min(-0.01, value)
                        for name, value in odds.items()}


def extract_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for each page.

    Character references are decoded and white space within a block is one
    space. Null and empty pages, and those without words, give an empty text.
    Unclosed elements end with the page. Repeated rows give a row each.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "html"):
                texts = [main_text(page, weights) for page in rows.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"),
                                                  pa.array(texts, pa.string())], ["page_id", "url", "text"])
    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    pages = Tables(spark, tables_dir).read("pages")
    return extract_text(pages, fit_weights(pages)).withColumn("n_chars", F.length("text").cast("bigint"))
