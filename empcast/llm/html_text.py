"""Main text of web pages, with each site's template deduced from its own pages.

Pages of one site come from a common template. A token is a tag or a piece of text together with the
elements around it. Tokens that occur equally often on every page of a site form an equivalence
class; a class that many pages share and that holds both tags and text is part of the template, and
as tokens carry their enclosing elements, classes nest as the elements do. Text that belongs to a
template is the same on every page and is no content. What remains fills the template's slots. Slots
that hold mostly links on the site's pages are menus; slots for adverts, forms and the like are told by
their elements. The rest is main text.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from empcast.llm.frames import checkpointed, slices, texts
from empcast.session import read_table

# Elements that never hold main text.
ASIDE = set("""head nav header footer aside form script style noscript template button select textarea option
svg iframe object dialog menu""".split())
# Words in a class, id or role that tell the same of any element.
ASIDE_NAMES = set("""ad ads advert adverts advertisement sponsor sponsored promo promotion banner nav navbar navigation
menu breadcrumb breadcrumbs sidebar aside footer header masthead cookie cookies consent notice notices alert popup modal
newsletter subscribe subscription signup login search share sharing social related recommended comment comments
respond replies disqus pagination pager toolbar widget complementary contentinfo""".split())
MAIN = {"article", "main"}
# Elements whose names tell what stands in or beside them, as "has-sidebar" does, not what they are.
NOT_NAMED = MAIN | {"html", "body"}
# Elements that start a new block of text. The others continue the line they stand in.
BLOCKS = ASIDE | MAIN | set("""html body section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr
td th blockquote pre figure figcaption address details summary fieldset hr br center""".split())
EMPTY = {"br", "hr"}
# Elements whose content is no markup, and those that the next one of the same kind closes.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe"}
CLOSES_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
# Elements that end an open paragraph.
ENDS_PARAGRAPH = BLOCKS - {"br", "td", "th", "tr"}

#: Share of characters in links above which a slot or a block is a menu.
MENU_LINKS = 0.6

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>", re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME_WORD = re.compile(r"[a-z]+")


class Element:
    """An open block element: its path as a number, and whether it is aside or main text.

    An article or main element is not aside by the names of elements around it. Articles within such
    names are ``doubted``: they may be comments or teasers, or the page's article in an oddly named wrapper.
    """

    __slots__ = ("tag", "path", "hidden", "named", "aside", "main", "article", "doubted")

    def __init__(self, tag: str, names: str, parent: Element | None):
        self.tag = tag
        self.path = xxhash.xxh64_intdigest(f"{tag} {names}", parent.path if parent else 0)
        self.main = tag in MAIN or bool(parent and parent.main)
        inside_main = self.main and tag == "header"  # an article's own header holds its title
        self.hidden = bool(parent and parent.hidden or tag in ASIDE and not inside_main)
        self.named = bool(tag not in MAIN and parent and parent.named
                          or tag not in NOT_NAMED and ASIDE_NAMES.intersection(_NAME_WORD.findall(names)))
        self.aside = self.hidden or self.named
        self.article = tag == "article" or bool(parent and parent.article)
        self.doubted = bool(tag != "main" and parent and (parent.doubted or tag == "article" and parent.named))


def blocks(page: str) -> Iterator[tuple[Element, str, int]]:
    """The page's elements and texts in order: ``(element, text, characters in links)``.

    An element's opening gives an empty text. Character references are decoded and white space within a
    block is one space. Markup that breaks off or is never closed ends with the page.
    """
    stack = [Element("", "", None)]
    text: list[str] = []
    links, in_link, at = 0, False, 0

    def flush() -> Iterator[tuple[Element, str, int]]:
        nonlocal links
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            yield stack[-1], joined, links
        text.clear()
        links = 0

    while True:
        m = _TAG.search(page, at)
        piece = page[at:m.start() if m else len(page)]
        text.append(piece)
        links += len(piece) * in_link
        if not m:
            break
        at, tag = m.end(), (m[2] or "").lower()
        if tag == "a":
            in_link = not m[1]
        if tag in RAW and not m[1]:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
            continue
        if tag not in BLOCKS:
            continue
        yield from flush()
        if tag in EMPTY:
            continue
        if m[1]:
            deep = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if deep:
                del stack[deep:]
            continue
        if tag in ENDS_PARAGRAPH and stack[-1].tag == "p" or tag in CLOSES_ITSELF and stack[-1].tag == tag:
            stack.pop()
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[3])).lower()
        stack.append(Element(tag, names, stack[-1]))
        yield stack[-1], "", 0
    yield from flush()


def _token(element: Element, text: str) -> int:
    """A signed 64-bit number for a tag, or for a text with the elements around it."""
    return (xxhash.xxh64_intdigest(text, element.path) if text else element.path) - 2 ** 63


#: What a page counts for where no other page of its site has the same content. Copies share it.
WHOLE_PAGE = 2 ** 32
#: Copies of pages whose shares are sent to every task; with more, pages and shares meet in a shuffle.
BROADCAST_COPIES = 1_000_000


@F.arrow_udf(LongType())
def content_key(page: pa.Array) -> pa.Array:
    """A number for the main text that each page has without a template."""
    return pa.array([xxhash.xxh64_intdigest(main_text(p or "", set())) - 2 ** 63 for p in page.to_pylist()], pa.int64())


def _with_shares(named: DataFrame) -> DataFrame:
    """Pages ``(site, key, html)`` with the ``share`` that each has in its content's one count."""
    contents = checkpointed(named.select("site", "key", content_key("html").alias("content")))
    copies = contents.groupBy("site", "content").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = checkpointed(contents.join(copies, ["site", "content"]).groupBy("key").agg(F.max("n").alias("n")))
    if copies.count() <= BROADCAST_COPIES:
        copies = F.broadcast(copies)
    share = F.ceil(F.lit(WHOLE_PAGE) / F.coalesce("n", F.lit(1)))
    return named.join(copies, "key", "left").select("site", "key", "html", share.alias("share"))


def merged_vectors(vector: str) -> Column:
    """Sum of 52-bit numbers modulo 2 ** 52; decimals hold it however many batches a site has."""
    return (F.sum(F.col(vector).cast("decimal(16, 0)")) % F.lit(2 ** 52).cast("decimal(16, 0)")).cast("long")


def site_templates(pages: DataFrame, site: str, min_pages: int = 8) -> DataFrame:
    """``(site, template)``: the tokens of each site's template that hold no content.

    These are texts of valid classes, and elements of the template whose slots are mostly links.

    A token's occurrence vector, its count on each page, is kept as a sum of page numbers times counts,
    so tokens of one class have equal sums and a site of any size is summed in parts. Classes on
    fewer than ``min_pages`` pages are not valid. Pages with the same content, such as one article under
    many URLs, count as one, or their article would pass for a template.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            sums: dict[tuple[str, int, bool], list[int]] = defaultdict(lambda: [0, 0, 0, 0])
            for name, page_key, share, page in zip(*(batch.column(c).to_pylist() for c in ("site", "key", "share")),
                                                   texts(batch, "html")):
                counts: dict[tuple[int, bool], int] = defaultdict(int)
                for element, text, links in blocks(page):
                    counts[_token(element, text), bool(text)] += 1
                    if text:
                        slot = sums[name, _token(element, ""), False]
                        slot[2] += len(text)
                        slot[3] += links
                for (token, is_text), n in counts.items():
                    entry = sums[name, token, is_text]
                    entry[0] += page_key * n
                    entry[1] += share
            rows = [(*token, v % 2 ** 52, *rest) for token, (v, *rest) in sums.items()]
            kinds = [pa.string(), pa.int64(), pa.bool_(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["site", "token", "is_text", "vector", "pages", "chars", "links"])

    named = pages.where(F.col(site).isNotNull()).select(
        F.col(site).alias("site"), F.shiftrightunsigned(F.xxhash64("page_id", "url"), 12).alias("key"), "html")
    tokens = _with_shares(named).mapInArrow(run, "site string, token long, is_text boolean, vector long, pages long,"
                              "chars long, links long")
    tokens = (tokens.groupBy("site", "token", "is_text")
              .agg(merged_vectors("vector").alias("vector"),
                   *(F.sum(c).alias(c) for c in ("pages", "chars", "links")))
              .where(F.col("pages") >= min_pages * WHOLE_PAGE))
    menu = ~F.col("is_text") & (F.col("links") > MENU_LINKS * F.col("chars"))
    classes = tokens.groupBy("site", "vector", "pages").agg(
        F.count_if(~F.col("is_text")).alias("tags"),
        F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"),
        F.collect_list(F.when(menu, F.col("token"))).alias("menus")).where("tags > 0")
    empty = F.concat("texts", "menus")
    return classes.where(F.size(empty) > 0).groupBy("site").agg(F.flatten(F.collect_list(empty)).alias("template"))


def main_text(page: str, template: set[int]) -> str:
    """The texts in content slots of a page, joined by single spaces.

    Where a page has an article or main element, only texts within one count. Elsewhere a block that is
    mostly links is a menu. Doubted articles count where there is no other article and they hold more
    text than the rest.
    """
    kept = [(e, text, links) for e, text, links in blocks(page)
            if text and not e.aside and _token(e, "") not in template and _token(e, text) not in template]
    sure = [x for x in kept if not x[0].doubted]
    if any(e.main for e, _, _ in sure):
        found = " ".join(text for e, text, _ in sure if e.main)
    else:
        found = " ".join(text for _, text, links in sure if links <= MENU_LINKS * len(text))
    if len(sure) < len(kept) and not any(e.article for e, _, _ in sure):
        if sum(len(text) for e, text, _ in kept if e.doubted) > len(found):
            return " ".join(text for e, text, _ in kept if e.main)
    return found


@F.arrow_udf(StringType())
def slot_text(page: pa.Array, template: pa.Array) -> pa.Array:
    """``main_text`` of a column of pages, each with its site's template."""
    known: dict[tuple[int, ...], set[int]] = {}
    found = []
    for text, tokens in zip(page.to_pylist(), template.to_pylist()):
        tokens = tuple(tokens or ())
        found.append(main_text(text or "", known.setdefault(tokens, set(tokens))))
    return pa.array(found, pa.string())


def host(url: Column) -> Column:
    """The host of a URL in lower case; null where there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


#: Sites whose templates are sent to every task; with more, pages and templates meet in a shuffle.
BROADCAST_SITES = 20_000


def extract_text(pages: DataFrame, min_pages: int = 8) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``.

    Null and empty pages have an empty text. Pages without a host, and those of sites with fewer than
    ``min_pages`` pages, are read without a template. Repeated rows stay; only ``page_id``, ``url`` and
    ``html`` are read.
    """
    pages = pages.select("page_id", "url", F.col("html").cast("string"), host(F.col("url")).alias("site"))
    templates = checkpointed(site_templates(pages, "site", min_pages))
    if templates.count() <= BROADCAST_SITES:
        templates = F.broadcast(templates)
    text = slot_text("html", "template")
    return (pages.join(templates, "site", "left").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def corpus_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(read_table(spark, tables_dir, "pages"))
