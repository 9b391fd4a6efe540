"""Main text of web pages, found by the template that pages of one host share.

The tokens of a page are its elements and its blocks of text, each with its
place.  Tokens that occur equally often on the same pages of a host form an
equivalence class.  Classes on most pages are the host's template: its elements
name the slot that holds the article, and its texts are cut out of that slot.
Occurrence vectors are compared by a hash that Spark sums up over all pages, so
a host of any size needs no task of its own.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.text_arrays import ROW, SHARES, keeps_names, share, small_batches, with_row

# A comment, an element whose content is no text, or a tag with its attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|object|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements that make up a page's structure, and others that start a new block of text.
STRUCTURE = {"html", "head", "body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form",
             "ul", "ol", "dl", "table", "figure", "details", "dialog", "menu", "button", "fieldset"}
BLOCKS = STRUCTURE | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "caption", "figcaption",
                      "blockquote", "pre", "address", "hr", "summary", "center"}
SPACED = {"br", "td", "th", "img", "option", "label"}
# Elements, and words of class, id and role names, that hint at what is not the article.
SIDE_ELEMENTS = {"head", "nav", "footer", "aside", "form", "dialog", "menu", "button", "fieldset"}
SIDE_NAMES = {"ad", "ads", "adsense", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb",
              "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "copyright", "disclaimer", "disqus",
              "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
              "pagination", "popup", "promo", "related", "replies", "respond", "share", "sharing", "sidebar", "signup",
              "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget", "widgets", "complementary",
              "contentinfo", "search"}
PAGE_TOP_NAMES = {"header", "masthead", "topbar"}
# These are not the article even if they have most of a page's text, as below a short article.
NEVER_ARTICLE = {"head", "nav", "footer", "menu", "button"}
READER_NAMES = {"comment", "comments", "disqus", "replies", "respond"}
ARTICLE = re.compile(r"/article[^/]*$")
IN_ARTICLE = re.compile(r"/article(?:\.[^/]*)?(?:/|$)")
MAIN = re.compile(r"/(?:main[^/]*|[^/]*\.main)$")
# Fewer pages can have a text in common by chance, as copies of one article do.
TEMPLATE_PAGES = 3


class Element(NamedTuple):
    path: str
    parent: int
    side: bool


class Block(NamedTuple):
    at: int
    text: str
    headline: bool


class Hint(NamedTuple):
    """What an element's tag and names say: it may be, is likely to be, or surely is beside the article."""

    maybe: bool
    likely: bool
    surely: bool


def hint(tag: str, names: list[str], in_article: bool) -> Hint:
    words = [set(re.split(r"[^a-z]+", name)) for name in names]
    top = not in_article and (tag == "header" or any(own & PAGE_TOP_NAMES for own in words))
    surely = tag in NEVER_ARTICLE or not READER_NAMES.isdisjoint(names)
    # In "content has-sidebar" a listed word says what is inside; a "sidebar" is one.
    likely = surely or tag == "aside" or (not SIDE_NAMES.isdisjoint(names) and all(own & SIDE_NAMES for own in words))
    return Hint(likely or top or tag in SIDE_ELEMENTS or any(own & SIDE_NAMES for own in words), likely, surely)


def mark_sides(elements: list[Element], hints: list[Hint], blocks: list[Block]) -> list[Element]:
    """Marks what is beside the article: hinted elements, unless they hold the article or most of the page's text."""
    chars, likely = [0] * len(elements), [False] * len(elements)
    for at, block, _ in blocks:
        chars[at] += len(block)
    for i in range(len(elements) - 1, 0, -1):
        chars[elements[i].parent] += chars[i]
    for i in range(1, len(elements)):
        likely[i] = likely[elements[i].parent] or hints[i].likely
    holders: set[int] = set()
    main = 0
    for kind in (MAIN, ARTICLE):
        found = [i for i in range(1, len(elements)) if kind.search(elements[i].path)
                 and (not likely[i] or 2 * chars[i] > chars[0]) and main in _upwards(elements, i)]
        if found:
            main = max(found, key=lambda i: (chars[i], -i))
            holders.update(_upwards(elements, main))
    marked = elements[:1]
    for i in range(1, len(elements)):
        path, parent, _ = elements[i]
        most = 2 * chars[i] > chars[0] and not hints[i].surely
        marked.append(Element(path, parent, marked[parent].side or hints[i].maybe and i not in holders and not most))
    return marked


def _upwards(elements: list[Element], at: int) -> Iterator[int]:
    while at >= 0:
        yield at
        at = elements[at].parent


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """The structural elements of a page, and its blocks of text with the element each is in."""
    elements, hints, at = [Element("", -1, False)], [Hint(False, False, False)], 0
    blocks: list[Block] = []
    text: list[str] = []

    def close_block(headline: bool = False) -> None:
        if block := " ".join(html.unescape("".join(text)).split()):
            blocks.append(Block(at, block, headline))
        text.clear()

    end = 0
    for found in MARKUP.finditer(page):
        text.append(page[end:found.start()])
        end = found.end()
        closing, tag = found[2], (found[3] or "").lower()
        if tag in BLOCKS:
            close_block(headline=bool(closing) and tag == "h1")
            if elements[at].path.rpartition("/")[2].startswith("p."):  # a paragraph ends where any block begins
                at = elements[at].parent
        elif tag in SPACED:
            text.append(" ")
        if tag not in STRUCTURE and (tag != "p" or closing or not NAMES.search(found[4])):
            continue
        if closing:
            above = at
            while above > 0 and elements[above].path.rpartition("/")[2].split(".")[0] != tag:
                above = elements[above].parent
            at = elements[above].parent if above > 0 else at
        else:
            names = [name.lower() for _, *values in NAMES.findall(found[4]) for name in "".join(values).split()]
            path = f"{elements[at].path}/{'.'.join([tag, *names]).replace('/', '')}"
            own = hint(tag, names, "/article" in path or "/main" in path)
            hints.append(own if tag not in ("html", "body", "article") else hints[0])
            elements.append(Element(path, at, False))
            at = len(elements) - 1
    text.append(page[end:])
    close_block()
    return mark_sides(elements, hints, blocks), blocks


def main_path(paths: dict[str, int]) -> str:
    """The element that holds the article: an article, a main part, or else the innermost with most of the text."""
    for kind in (ARTICLE, MAIN):
        if named := [path for path in paths if kind.search(path)]:
            return max(named, key=lambda path: (paths[path], -len(path)))
    most = max(paths.values(), default=0)
    return max((path for path in paths if 2 * paths[path] > most), key=lambda path: (path.count("/"), path), default="")


def text_token(path: str, block: str) -> str:
    """A block of text at its place, which a line break tells from a path."""
    return f"{path}\n{hashlib.blake2b(block.encode('utf-8', 'replace'), digest_size=8).hexdigest()}"


def text_under(elements: list[Element], blocks: list[Block]) -> Counter:
    """Characters of text below each path, without what is beside the article."""
    below: Counter = Counter({element.path: 0 for element in elements if not element.side})
    for at, block, _ in blocks:
        while at >= 0 and not elements[at].side:
            below[elements[at].path] += len(block)
            at = elements[at].parent
    return below


def extract(page: str, slot: str | None, texts: frozenset[str] = frozenset()) -> str:
    """The blocks of the page's own slot but for the template's ``texts``, one a line.

    A page without that slot falls back on its own elements.
    """
    elements, blocks = parse(page)
    own = [block for block in blocks if block.headline or text_token(elements[block.at].path, block.text) not in texts
           ] if texts else blocks
    if slot is None or all(element.path != slot for element in elements):
        slot = main_path(text_under(elements, own))
    inside = f"{slot}/"
    return "\n".join(block for at, block, _ in own
                     if not elements[at].side and f"{elements[at].path}/".startswith(inside))


def page_tokens(pages: DataFrame) -> DataFrame:
    """(host, row, token, times, chars, content) of each token on each page; pages of equal text have equal ``content``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            found = []
            for host, row, page in zip(*(batch.column(c).to_pylist() for c in ("host", ROW, "html")), strict=True):
                elements, blocks = parse(page or "")
                blocks = [block for block in blocks if not elements[block.at].side]
                times = Counter(element.path for element in elements if not element.side)
                chars = text_under(elements, blocks)
                for at, block, headline in blocks:
                    # An article's own, even if others have the same.
                    if headline or IN_ARTICLE.search(elements[at].path):
                        continue
                    token = text_token(elements[at].path, block)
                    times[token] += 1
                    chars[token] += len(block)
                content = text_token("", "\n".join(block.text for block in blocks))
                found += [(host, row, token, n, chars[token], content) for token, n in times.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*found, strict=True),
                (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                ["host", ROW, "token", "times", "chars", "content"])

    return pages.select("host", ROW, "html").mapInArrow(
        count, f"host string, {ROW} long, token string, times long, chars long, content string")


def template(tokens: list[dict], all_pages: int) -> tuple[str, list[str]]:
    """The slot for the article, and the texts that belong to the template, from the tokens on most pages of a host."""
    classes = defaultdict(list)
    for token in tokens:
        classes[token["pages"], token["times"], token["occurrences"]].append(token)
    chars = {token["token"]: token["chars"] for token in tokens if "\n" not in token["token"]}
    everything = chars.get("", 0)
    texts = []
    for (pages, _, _), members in classes.items():
        own = [token for token in members if "\n" in token["token"] and token["differ"]]
        # Most of the text on only some pages is an article with copies, not a template.
        if pages >= TEMPLATE_PAGES and (pages == all_pages or 2 * sum(token["chars"] for token in own) <= everything):
            texts += own
    for text in texts:
        path = text["token"].partition("\n")[0]
        while True:
            if path in chars:
                chars[path] -= text["chars"]
            if not path:
                break
            path = path.rpartition("/")[0]
    once = {token["token"] for token in tokens if token["times"] == token["pages"]}
    return main_path({path: n for path, n in chars.items() if path in once}), sorted(text["token"] for text in texts)


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, slot, texts): the path of the template's slot for the article, and the template's texts, for each host."""
    tokens = page_tokens(pages).groupBy("host", "token").agg(
        F.count("*").alias("pages"), F.sum("times").alias("times"), F.sum("chars").alias("chars"),
        F.bit_xor(F.xxhash64(ROW, "times")).alias("occurrences"), (F.min("content") != F.max("content")).alias("differ"))
    hosts = pages.groupBy("host").agg(F.count("*").alias("all_pages"))
    # Tokens on most pages of a host are at most twice as many as an average page has.
    common = (tokens.join(hosts, "host").where("2 * pages > all_pages").groupBy("host", "all_pages")
              .agg(F.collect_list(F.struct("token", "pages", "times", "chars", "occurrences", "differ")).alias("tokens")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [template(row["tokens"], row["all_pages"]) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), pa.array([slot for slot, _ in found], pa.string()),
                 pa.array([texts for _, texts in found], pa.list_(pa.string()))], ["host", "slot", "texts"])

    return common.mapInArrow(build, "host string, slot string, texts array<string>")


@keeps_names
def extract_articles(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``: the article of each page, one block a line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out, and so is text that most pages of a host
    have at the same place, from three pages on; what an ``<article>`` element
    holds only goes if its markup says that it is one of these.  A null or empty page gives an empty text.
    Pages without a url, or with a repeated one, count like any other.  Other
    columns pass through, but for ``text``, which is replaced.
    """
    pages = pages.drop("text")
    names = pages.columns
    hosted = with_row(pages, *names).withColumns({
        "__host": F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit("")), "__share": share(ROW)})
    # A host may have most of the pages, so each of its shares gets a copy of the template, which is smaller than a page.
    slots = host_templates(hosted.select(F.col("__host").alias("host"), ROW, "html")).select(
        F.col("host").alias("__host"), F.col("slot").alias("__slot"), F.col("texts").alias("__texts"),
        F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("__share"))
    slotted = hosted.join(slots, ["__host", "__share"], "left")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            texts = [extract(page or "", slot, frozenset(known or ())) for page, slot, known in zip(
                *(batch.column(c).to_pylist() for c in ("html", "__slot", "__texts")), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(texts, pa.string())],
                                             [*names, "text"])

    return slotted.mapInArrow(add, pages.withColumn("text", F.lit("")).schema)


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every crawled page, and its length."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_articles(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
