"""The main text of web pages: the best-scoring stretch of words and tags.

A page is read as a row of words and tags.  Words score by the part of the page they stand in,
tags by how seldom they occur in main text, both learned from pages whose authors marked the
article.  One scan finds the stretch with the highest sum; what stands in it but belongs to a
menu, an advert, a form or the readers' comments is left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Comments, elements without readable text, tags, declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|iframe|object|svg|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
#: What opens no tag where no ">" follows.
NO_TAG = re.compile("<(?!!--)")
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
#: Elements that hold the article, whatever their class says.
WHOLE = ARTICLE | {"html", "body"}
#: Parts of a page that are not its article: their elements, and names in class, id or role.
PARTS = {
    "head": ["head", "title"],
    "menu": ["nav", "menu", "navigation", "navbar", "breadcrumb", "breadcrumbs", "pagination", "pager", "toc", "menubar", "toolbar"],
    "header": ["header", "masthead", "topbar"],
    "footer": ["footer", "copyright", "contentinfo", "colophon"],
    "sidebar": ["aside", "sidebar", "widget", "related", "recommended", "complementary", "trending"],
    "notice": ["dialog", "notice", "cookie", "cookies", "consent", "gdpr", "alert", "popup", "modal", "paywall", "disclaimer"],
    "advert": ["ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner"],
    "form": ["form", "button", "fieldset", "newsletter", "subscribe", "subscription", "signup", "login", "search"],
    "share": ["share", "sharing", "social"],
    "comments": ["comment", "comments", "commentlist", "disqus", "respond", "reply", "replies"],
}
PART_OF = {word: part for part, words in PARTS.items() for word in words}
#: Words that may stand with those in a compound name such as site-footer.  Others change what it
#: says: has-sidebar and comments-open tell of a page that has such a part.
BESIDE = set(
    "site page main global primary secondary top bottom sub mobile desktop sticky fixed floating blog post posts article articles entry story news author user "
    "area bar block body box buttons button card cell column container content group holder icons inner item items label link links list message outer overlay "
    "panel placeholder row section slot text title thread unit wrap wrapper google dfp email bottombar leaderboard skyscraper rectangle".split()
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""\bhidden\b|display\s*:\s*none""", re.I)


def _named_part(name: str) -> str | None:
    """The part that a whole name in class, id or role stands for, if any."""
    if name in PART_OF:
        return PART_OF[name]
    words = [word for piece in re.split(r"[-_:]+", name) if (word := piece.rstrip("0123456789")) and not word[0].isdigit()]
    parts = [PART_OF[word] for word in words if word in PART_OF]
    return parts[0] if parts and all(word in PART_OF or word in BESIDE for word in words) else None


def _part(tag: str, attributes: str, around: str) -> str:
    """The part of the page that an element opens, or the one around it.

    No name makes the whole page or its article another part; only an article inside an article can
    be named as a reader's comment.
    """
    if attributes:
        for value in ATTRIBUTE.findall(attributes):
            for name in value.lower().strip("\"'").split():
                part = _named_part(name)
                if tag in WHOLE and not (tag == "article" and around == "article" and part == "comments"):
                    continue
                if part and not (around == "article" and part == "header"):
                    return part
        if HIDDEN.search(re.sub(r"\"[^\"]*\"|'[^']*'", lambda m: m[0] if "display" in m[0] else "", attributes)):
            return "notice"
    if tag in ARTICLE:
        return around if around == "comments" else "article"
    if tag == "header" and around == "article":
        return around
    return PART_OF.get(tag, around) if tag in ("head", "title", "nav", "menu", "header", "footer", "aside", "dialog", "form", "button", "fieldset") else around


def items(page: str) -> Iterator[tuple[str, str, str | None]]:
    """``part, tag, text`` in page order: tags with text None, and the words between with tag ''.

    Parts nested in an article are written ``article/part``; on a page with an article, what stands
    in no named part is ``outside``.
    """
    last = page.rfind(">") + 1
    page = page[:last] + NO_TAG.sub("&lt;", page[last:])
    lower = page.lower()
    plain = "outside" if "<article" in lower or "<main" in lower else "body"
    stack: list[tuple[str, str]] = []
    opened: Counter = Counter()  # names in the stack
    part, at = plain, 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            yield part, "", page[at : m.start()]
        at = m.end()
        closing, tag, attributes = (m[2], m[3], m[4]) if m[3] else (m[5], m[6], m[7])
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            yield part, tag, None
            before = opened[tag]
            while before and opened[tag] == before:  # closes what was left open inside, too
                name, part = stack.pop()
                opened[name] -= 1
            continue
        if tag in ("p", "li") and stack and stack[-1][0] == tag:
            part = stack.pop()[1]  # its end tag may be left out
            opened[tag] -= 1
        if tag not in VOID and not attributes.endswith("/"):
            stack.append((tag, part))
            opened[tag] += 1
            inner = _part(tag, attributes, part.removeprefix("article/"))
            if inner != part.removeprefix("article/"):
                part = f"article/{inner}" if part.startswith("article") and inner != "article" else inner
        yield part, tag, None
    if at < len(page):
        yield part, "", page[at:]


def count_marked(page: str) -> Counter:
    """Words by part and tags by name, in and out of the article the page's author marked.

    Words also count as they would on a page without the mark.
    """
    counts: Counter = Counter()
    for part, tag, text in items(page):
        inside = part == "article"
        if text is None:
            counts["tag", tag, inside] += 1
        elif n := len(text.split()):
            counts["word", part, inside] += n
            if inside:
                counts["word", "body", True] += n
    return counts


def learn_weights(pages: DataFrame, html_col: str = "html", id_col: str = "page_id", most_pages: int = 2_000) -> dict[tuple[str, str], float]:
    """Weights of words by part and of tags by name, from pages that mark one article.

    At most ``most_pages`` of those are read, chosen by a hash of their id.  Where they show nothing,
    words count for the article outside all named parts, and against it in them.
    """
    marked = F.regexp_count(F.lower(html_col), F.lit("<article[ >]")) == 1
    chosen = [r[0] for r in pages.where(F.col(id_col).isNotNull() & marked).select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(most_pages).collect()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                counts.update(count_marked(page))
        rows = [(*key, n) for key, n in counts.items()]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.bool_(), pa.int64()), strict=True)], ["kind", "name", "inside", "n"])

    seen: Counter = Counter({("word", part, False): 20 for part in PARTS} | {("word", "outside", False): 20, ("word", "body", True): 20, ("word", "article", True): 20})
    if chosen:
        learned = pages.where(F.col(id_col).isin(chosen) & marked).select(html_col).mapInArrow(count, "kind string, name string, inside boolean, n bigint")
        for kind, name, inside, n in learned.groupBy("kind", "name", "inside").agg(F.sum("n")).orderBy(F.sum("n").desc()).limit(2_000).collect():
            seen[kind, name, inside] += n
    weights = {}
    for kind, name in {key[:2] for key in seen}:
        inside, outside = seen[kind, name, True] + 1, seen[kind, name, False] + 1
        weights[kind, name] = log(inside / outside) if kind == "word" else log(inside / (inside + outside))
    return weights


def best_region(page: str, weights: dict[tuple[str, str], float]) -> str:
    """The text of the stretch of words and tags with the highest sum."""
    runs = list(items(page))
    total = best = 0.0
    start = first = last = 0
    scores = []
    for i, (part, tag, text) in enumerate(runs):
        nested = part.startswith("article/")  # left out below, but no reason to end the article
        if text is None:
            score = 0.0 if nested else max(weights.get(("tag", tag), 0.0), -4.0) / 4
        else:
            weight, n = weights.get(("word", part), -1.0), len(text.split())
            score = 0.0 if nested else weight * (n if weight > 0 else min(n, 1))  # a long advert ends an article no more than a short one
        scores.append(score)
        total += score
        if total <= 0:
            total, start = 0.0, i + 1
        elif total >= best:
            best, first, last = total, start, i + 1
    pieces = []
    for (_, tag, text), score in zip(runs[first:last], scores[first:last], strict=True):
        if text is None:
            pieces.append("" if tag in INLINE else " ")
        elif score > 0:
            pieces.append(html.unescape(text))
        elif not text.strip():
            pieces.append(" ")
    return " ".join("".join(pieces).split())


def main_text(page: Column, weights: dict[tuple[str, str], float]) -> Column:
    """The main text of each page, white space as single spaces; empty for a null page or one
    without any.  Character references are decoded; unclosed and broken markup is read as far as it
    goes.  Pages are read whole."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([best_region(p or "", weights) for p in pages.to_pylist()], pa.string())

    return extract(page)
