"""Main text of web pages: differences between neighbouring pages, checked against declared roles.

Every page is compared with the pages of its host whose URL paths come next to
its own: the lines of each pair are aligned by longest common subsequence, and
lines that both have are the template of the site and go.

Markup often says what a part of a page is: an article, a menu, a footer, an
advert. Menus and adverts go even if no neighbour has the same. Shared lines of a
declared article stay, as articles quote each other and have copies; for the
same reason two pages with hardly any text of their own are copies, and say
nothing about their template. A heading or lead beside the declared article is
part of the text if the comparison tells it from the template.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import row_sequence
from ..operators.facts import HOT_SHARE, skew_aware_join
from ..sources.storage import stage
from .common import map_arrays, map_texts

#: Pages of which one has less than this share of text beside the shared lines are copies.
OWN_SHARE = 0.2

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>|<[a-zA-Z/!?][^>]*+(?:>|\Z)", re.S
)
_ATTRIBUTE = re.compile(r"([^\s=\"'/]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+))")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")

#: Elements whose content is no markup: everything up to the closing tag belongs to them.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that start and end a line of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hgroup", "hr",
    "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
    "th", "thead", "tr", "ul",
}
#: Elements that an opening tag of the same kind ends.
SIBLINGS = {
    "p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
#: Elements that are never part of an article.
ASIDE = {
    "aside", "button", "canvas", "dialog", "footer", "head", "menu", "nav", "noscript", "object", "select", "svg", "template",
}
#: Words of a class, id or role that say the same.
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "nav", "navbar",
    "navigation", "newsletter", "notice", "pagination", "popup", "promo", "search", "share", "sharing", "sidebar", "sponsor",
    "sponsored", "subscribe", "toolbar",
}

_OPEN, _ARTICLE, _FORM, _ASIDE = range(4)


def _role(name: str, attributes: str, outer: int) -> int:
    """What an element is, inside an element of role ``outer``.

    A form can wrap a whole page, so an article inside counts; nothing inside an aside does.
    A header inside an article holds its heading, any other one is the site's.
    """
    if outer == _ASIDE or name in ASIDE:
        return _ASIDE
    tokens = []
    if "=" in attributes:
        for key, *values in _ATTRIBUTE.findall(attributes):
            if key.lower() in ("class", "id", "role"):
                tokens += "".join(values).split()
    if name == "article" or "article" in tokens:
        return _ASIDE if ASIDE_WORDS.intersection(t.lower() for t in tokens) else _ARTICLE
    if name not in ("html", "body", "main"):
        for token in tokens:
            words = [w.lower() for w in _WORD.findall(token)]
            # no-sidebar or with-menu tell of a layout, not of this element
            if words and words[0] not in ("no", "has", "with", "without") and not ASIDE_WORDS.isdisjoint(words):
                return _ASIDE
            if "header" in words and outer != _ARTICLE:
                return _ASIDE
    if name == "header" and outer != _ARTICLE:
        return _ASIDE
    return _FORM if name in ("form", "fieldset") else outer


def lines(page: str) -> tuple[bool, list[str]]:
    """Lines of text of a page, and whether they are those of a declared article.

    Without an article with text, they are all lines of ``marked_lines``.
    """
    found = marked_lines(page)
    article = [text for inside, text in found if inside]
    return bool(article), article or [text for _, text in found]


def marked_lines(page: str) -> list[tuple[bool, str]]:
    """Lines of text outside menus, adverts and the like, each with whether it is in a declared article.

    Character references are decoded, white space is one space, and empty lines
    are left out. Elements left open end with the element around them.
    """
    found: list[tuple[bool, str]] = []
    stack: list[tuple[str, int]] = []
    depth: Counter = Counter()
    role, line, at = _OPEN, [], 0

    def end_line() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(line))).strip()
        if text and role in (_OPEN, _ARTICLE):
            found.append((role == _ARTICLE, text))
        line.clear()

    def close(name: str) -> None:
        while depth[name]:
            last, _ = stack.pop()
            depth[last] -= 1
            if last == name:
                break

    while match := _TAG.search(page, at):
        line.append(page[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        name = match[2].lower()
        if name in BLOCKS:
            end_line()
        elif name == "br":
            line.append(" ")
        if match[1]:
            close(name)
        elif name in RAW:
            end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not (match[3].endswith("/") and name not in BLOCKS):
            if stack and stack[-1][0] in SIBLINGS.get(name, ()) or name == "p" and depth["p"]:
                close("p" if name == "p" else stack[-1][0])
            stack.append((name, _role(name, match[3], stack[-1][1] if stack else _OPEN)))
            depth[name] += 1
        role = stack[-1][1] if stack else _OPEN
    line.append(page[at:])
    end_line()
    return found


def common_lines(a: list, b: list) -> tuple[list[int], list[int]]:
    """Places of a longest common subsequence in both lists.

    The k-th copy of a line can only match the k-th copy in the other list, so
    each line has one partner at most, and the longest increasing run of
    partners is found in n log n steps.
    """

    def told_apart(items: list) -> list[tuple]:
        seen: Counter = Counter()
        named = []
        for x in items:
            named.append((x, seen[x]))
            seen[x] += 1
        return named

    where = {x: j for j, x in enumerate(told_apart(b))}
    tails, chain = [], []
    for i, x in enumerate(told_apart(a)):
        j = where.get(x)
        if j is None:
            continue
        k = bisect_left(tails, j, key=lambda link: link[1])
        link = (i, j, tails[k - 1] if k else None)
        tails[k : k + 1] = [link]
    link = tails[-1] if tails else None
    while link:
        chain.append(link[:2])
        link = link[2]
    return [i for i, _ in reversed(chain)], [j for _, j in reversed(chain)]


def template_lines(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Places of the lines (hash, length) that two pages share as their template; none if the pages are copies."""
    in_a, in_b = common_lines([h for h, _ in a], [h for h, _ in b])
    for page, shared in ((a, in_a), (b, in_b)):
        total = sum(n for _, n in page)
        if total - sum(page[i][1] for i in shared) < OWN_SHARE * total:
            return [], []
    return in_a, in_b


def _templates(found: DataFrame) -> tuple[DataFrame, list]:
    """Places of template lines (``shared``) for each digest of host and lines, and the digests of many pages."""
    hashed = F.transform("lines", lambda x: F.struct(F.xxhash64(x).alias("h"), F.length(x).alias("n")))
    versions = stage(
        found.where(F.col("host").isNotNull() & (F.size("lines") > 0))
        .select("host", "digest", "path", hashed.alias("lines"))
        .groupBy("host", "digest").agg(F.min("path").alias("path"), F.first("lines").alias("lines"), F.count("*").alias("copies")),
        "page-lines",
    )
    total = versions.agg(F.sum("copies")).first()[0] or 0
    copied = [r["digest"] for r in versions.where(F.col("copies") > max(1.0, HOT_SHARE * total)).select("digest").collect()]
    placed = stage(row_sequence(versions, ["host", "path", "digest"], "n", rows_per_range=20_000), "page-order")
    before = placed.select((F.col("n") + 1).alias("n"), "host", F.struct("digest", "lines").alias("a"))
    pairs = placed.select("n", "host", F.struct("digest", "lines").alias("b")).join(before, ["n", "host"])
    pairs = pairs.select(F.col("a.digest").alias("da"), F.col("b.digest").alias("db"), F.array("a.lines", "b.lines").alias("pair"))

    def align(rows) -> list:
        made = [template_lines(*([(x["h"], x["n"]) for x in page] for page in pair)) for pair in rows.to_pylist()]
        return [[a for a, _ in made], [b for _, b in made]]

    places = T.ArrayType(T.IntegerType())
    aligned = map_arrays(pairs, "pair", align, [("in_a", places), ("in_b", places)])
    sides = F.array(F.struct(F.col("da").alias("digest"), F.col("in_a").alias("at")), F.struct(F.col("db").alias("digest"), F.col("in_b").alias("at")))
    found = aligned.select(F.explode(sides).alias("s")).where(F.size("s.at") > 0)
    return found.groupBy("s.digest").agg(F.array_distinct(F.flatten(F.collect_list("s.at"))).alias("shared")), copied


def main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Replace column ``page`` by ``text``, the main text of each page; all other columns stay.

    Null and empty pages, and pages without text, give an empty text. A page that
    shares no template with a neighbour keeps its declared article, or without one
    all lines that no markup marks as aside. Pages of a host with the same lines
    are one page when neighbours are sought.
    """
    rows = pages.select(F.struct(*(c for c in pages.columns if c not in (page, "text"))).alias("row"), F.col(url).alias("url"), F.col(page).alias("page"))

    def extract(texts: list) -> list:
        made = [marked_lines(t or "") for t in texts]
        return [[[text for _, text in x] for x in made], [[inside for inside, _ in x] for x in made]]

    found = map_texts(rows, "page", extract, [("lines", T.ArrayType(T.StringType())), ("inside", T.ArrayType(T.BooleanType()))])
    parts = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)([^?#]*)"
    host = F.lower(F.regexp_extract("url", parts, 1))
    found = stage(
        found.select("row", "lines", "inside", F.when(host != "", host).alias("host"), F.regexp_extract("url", parts, 2).alias("path"),
                     F.when(host != "", F.sha2(F.concat_ws("\n", host, "lines"), 256)).alias("digest")),
        "page-text",
    )
    templates, copied = _templates(found)
    # lines of an article stay whatever neighbours have, so only pages with others are joined
    beside = F.exists("inside", lambda x: ~x)
    compared = skew_aware_join(found.where(beside).select("row", "lines", "inside", "digest"), templates, "digest", hot=copied, how="left")
    alone = F.col("shared").isNull() & F.array_contains("inside", True)
    own = F.filter("lines", lambda x, i: F.col("inside")[i] | ~(alone | F.coalesce(F.array_contains("shared", i), F.lit(False))))
    texts = compared.select("row", F.array_join(own, "\n").alias("text"))
    return texts.unionByName(found.where(~beside).select("row", F.array_join("lines", "\n").alias("text"))).select("row.*", "text")
